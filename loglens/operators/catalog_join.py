"""The log joined to the repository catalog by short name.

The join ignores the owner: a record for ``a/x`` matches a catalog row for
``b/x``, and a name listed k times gives k joined rows per record; the catalog
is not deduplicated. Names compare exactly (case-sensitive, no trimming).

Only :func:`log_catalog_join` produces the pairs themselves. Every count is
computed from per-name aggregates instead: the log side is reduced to one row
per short name before any shuffle of the join, so a name mentioned by a third
of all records costs one row per map task, and the catalog side to one row
per name. The sizes of both sides are left to Spark's planner, which
broadcasts a side only when its measured size is under the broadcast
threshold and otherwise shuffles both, with adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.messages import failed_anywhere
from loglens.operators.ingest import unique_records
from loglens.operators.ranking import add_rank, top_rows
from loglens.operators.records import with_repo_name


def _named(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("name").isNotNull())


def _listings_per_name(catalog: DataFrame) -> DataFrame:
    return _named(catalog).groupBy("name").agg(F.count(F.lit(1)).alias("listings"))


def _records_per_name(rows: DataFrame) -> DataFrame:
    """``repo_name, records, failures`` over records that name a repository."""
    recs = unique_records(with_repo_name(rows, short=True)
                          .select("line_id", "repo_name",
                                  failed_anywhere(F.col("rest")).alias("failed")))
    return recs.groupBy("repo_name").agg(F.count(F.lit(1)).alias("records"),
                                         F.count_if("failed").alias("failures"))


def log_catalog_join(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (record, catalog row) pair whose short names are equal."""
    named = unique_records(with_repo_name(rows, short=True)
                           .select("line_id", "download_id", "retrieval_stage", "rest",
                                   "repo", "repo_name"))
    cat = _named(catalog).select(F.col("name"), F.col("line_id").alias("catalog_line_id"),
                                 F.col("id").alias("catalog_id"), "owner_id", "language")
    return (named.join(cat, named["repo_name"] == cat["name"], "inner")
            .select("line_id", "download_id", "retrieval_stage", "rest", "repo", "repo_name",
                    "catalog_line_id", "catalog_id", "owner_id", "language"))


def _pairs_per_name(rows: DataFrame, catalog: DataFrame, failed_only: bool) -> DataFrame:
    per_name = _records_per_name(rows)
    count_col = "failures" if failed_only else "records"
    joined = per_name.join(_listings_per_name(catalog),
                           per_name["repo_name"] == F.col("name"), "inner")
    return (joined.select("repo_name", (F.col(count_col) * F.col("listings")).alias("n"))
            .where(F.col("n") > F.lit(0)))


def log_catalog_join_count(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row ``n``: the number of joined pairs."""
    pairs = _pairs_per_name(rows, catalog, failed_only=False)
    return pairs.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))


def log_records_in_catalog(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row ``n``: records whose short name is listed, each record once."""
    per_name = _records_per_name(rows)
    names = _named(catalog).select("name").distinct()
    matched = per_name.join(names, per_name["repo_name"] == names["name"], "left_semi")
    return matched.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("n"))


def catalog_name_failure_counts(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """``repo_name, n``: joined rows whose message contains ``Failed``."""
    return _pairs_per_name(rows, catalog, failed_only=True)


def _by_count() -> list:
    return [F.col("n").desc(), F.col("repo_name").asc()]


def top_failing_catalog_repo(rows: DataFrame, catalog: DataFrame, k: int = 1) -> DataFrame:
    return top_rows(catalog_name_failure_counts(rows, catalog), _by_count(), k)


def catalog_name_failure_ranking(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    return add_rank(catalog_name_failure_counts(rows, catalog), _by_count())


def catalog_repo_activity(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every named catalog row with the records and failures its name matches."""
    per_name = _records_per_name(rows)
    cat = _named(catalog).select(F.col("line_id").alias("catalog_line_id"), "id", "name")
    joined = cat.join(per_name, cat["name"] == per_name["repo_name"], "left")
    return joined.select("catalog_line_id", "id", "name",
                         F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
                         F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"))


def catalog_repos_without_activity(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Named catalog rows whose short name no record mentions."""
    mentioned = (with_repo_name(rows, short=True)
                 .select("repo_name").distinct())
    cat = _named(catalog).select(F.col("line_id").alias("catalog_line_id"), "id", "name", "url")
    return cat.join(mentioned, cat["name"] == mentioned["repo_name"], "left_anti")
