"""Counts, distinct counts, rankings and top answers over log rows.

Rows may hold copies of a ``line_id``; a record is counted once by counting
distinct ``line_id`` after the query's own filters, so copies are removed in
the same shuffle that groups the keys. Spark plans these as a partial
aggregate per map task, one exchange on (key, line_id), then a second partial
/ final pair on the key, so a key holding a third of all rows is still spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.messages import failed_prefix
from loglens.operators.ingest import unique_records
from loglens.operators.ranking import add_rank, top_rows
from loglens.operators.records import API_STAGE, with_access_key, with_named_repo, with_repo


def n_records() -> Column:
    """Number of records: distinct ``line_id``, so copies count once."""
    return F.count_distinct("line_id").cast("bigint").alias("n")


def distinct_with_missing(col: str, count_missing: bool = True) -> Column:
    """Distinct non-null values of ``col``, plus one when some row has null.

    "No repository" is then one more repository, as the classic crawler
    report counts it; pass ``count_missing=False`` for the plain count.
    """
    distinct = F.count_distinct(col)
    if not count_missing:
        return distinct.cast("bigint")
    missing = F.coalesce(F.max(F.col(col).isNull().cast("int")), F.lit(0))
    return (distinct + missing).cast("bigint")


def _stage(rows: DataFrame, stage: str) -> DataFrame:
    return rows.where(F.col("retrieval_stage") == F.lit(stage))


def _client(rows: DataFrame, client: int) -> DataFrame:
    return rows.where(F.col("download_id") == F.lit(int(client)).cast("int"))


def hour_of(ts: str = "timestamp") -> Column:
    """Hour field of the wall-clock time as written (no zone applied)."""
    return F.hour(F.col(ts)).cast("int")


def hour_start(ts: str = "timestamp") -> Column:
    """The timestamp with minutes, seconds and fraction set to zero."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


# --- scalar answers -------------------------------------------------------

def log_count(rows: DataFrame) -> DataFrame:
    """One row ``n``: the number of records."""
    return rows.agg(n_records())


def warn_count(rows: DataFrame, level: str = "WARN") -> DataFrame:
    """One row ``n``: records whose level equals ``level`` exactly."""
    return rows.where(F.col("debug_level") == F.lit(level)).agg(n_records())


def distinct_repos_by_stage(rows: DataFrame, stage: str = API_STAGE,
                            count_missing: bool = True) -> DataFrame:
    """One row ``n``: distinct repositories requested in one stage."""
    return with_repo(_stage(rows, stage)).agg(
        distinct_with_missing("repo", count_missing).alias("n"))


def distinct_repos_by_client(rows: DataFrame, client: int = 22,
                             count_missing: bool = True) -> DataFrame:
    """One row ``n``: distinct repositories of one client, any stage, full scan."""
    return with_repo(_client(rows, client)).agg(
        distinct_with_missing("repo", count_missing).alias("n"))


def distinct_repos_per_client(rows: DataFrame, count_missing: bool = True) -> DataFrame:
    """``download_id, n`` for every client with records."""
    return with_repo(rows).groupBy("download_id").agg(
        distinct_with_missing("repo", count_missing).alias("n"))


# --- grouped counts ---------------------------------------------------------

def count_records_by(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Records per key combination: ``*keys, n``."""
    return rows.groupBy(*keys).agg(n_records())


def level_counts(rows: DataFrame) -> DataFrame:
    return count_records_by(rows, "debug_level")


def stage_level_counts(rows: DataFrame) -> DataFrame:
    return count_records_by(rows, "retrieval_stage", "debug_level")


def client_hour_counts(rows: DataFrame) -> DataFrame:
    return count_records_by(rows, "download_id", hour_of().alias("hour"))


def hourly_level_counts(rows: DataFrame) -> DataFrame:
    return count_records_by(rows, hour_start().alias("hour_start"), "debug_level")


def hourly_failure_share(rows: DataFrame) -> DataFrame:
    """Per hour of day: records, failed requests (prefix test) and their share."""
    recs = unique_records(rows.select("line_id", hour_of().alias("hour"),
                                      failed_prefix(F.col("rest")).alias("failed")))
    return (recs.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if("failed").alias("failures"))
            .withColumn("share", (F.col("failures") / F.col("records")).cast("double")))


# --- the counts behind the top answers --------------------------------------

def client_request_counts(rows: DataFrame, stage: str = API_STAGE) -> DataFrame:
    return count_records_by(_stage(rows, stage), "download_id")


def client_failure_counts(rows: DataFrame, stage: str = API_STAGE) -> DataFrame:
    return count_records_by(_stage(rows, stage).where(failed_prefix(F.col("rest"))),
                            "download_id")


def hour_counts(rows: DataFrame) -> DataFrame:
    return count_records_by(rows, hour_of().alias("hour"))


def repo_counts(rows: DataFrame, stage: str = API_STAGE) -> DataFrame:
    named = with_named_repo(_stage(rows, stage))
    return count_records_by(named, "repo")


def access_key_counts(rows: DataFrame) -> DataFrame:
    return count_records_by(with_access_key(rows), "access_key")


def _by_count(key: str) -> list[Column]:
    return [F.col("n").desc(), F.col(key).asc_nulls_last()]


# --- rankings -----------------------------------------------------------------

def rank_by_count(rows: DataFrame, column: str = "retrieval_stage") -> DataFrame:
    """Full frequency ranking of one record column: ``value, n, rank``.

    Values are ranked as their own type (ties by ascending value, null last)
    and shown as text.
    """
    counts = count_records_by(rows, F.col(column).alias("_value"))
    ranked = add_rank(counts, _by_count("_value"))
    return ranked.select(F.col("_value").cast("string").alias("value"), "n", "rank")


def client_request_ranking(rows: DataFrame, stage: str = API_STAGE) -> DataFrame:
    return add_rank(client_request_counts(rows, stage), _by_count("download_id"))


def client_failure_ranking(rows: DataFrame, stage: str = API_STAGE) -> DataFrame:
    return add_rank(client_failure_counts(rows, stage), _by_count("download_id"))


def hour_ranking(rows: DataFrame) -> DataFrame:
    # At most 24 rows, so a single window is the cheapest way to number them.
    return add_rank(hour_counts(rows), _by_count("hour"), bounded=True)


def repo_ranking(rows: DataFrame, stage: str = API_STAGE) -> DataFrame:
    return add_rank(repo_counts(rows, stage), _by_count("repo"))


def access_key_failure_ranking(rows: DataFrame) -> DataFrame:
    return add_rank(access_key_counts(rows), _by_count("access_key"))


# --- top answers ----------------------------------------------------------------

def top_client_by_requests(rows: DataFrame, stage: str = API_STAGE, k: int = 1) -> DataFrame:
    return top_rows(client_request_counts(rows, stage), _by_count("download_id"), k)


def top_client_by_failures(rows: DataFrame, stage: str = API_STAGE, k: int = 1) -> DataFrame:
    return top_rows(client_failure_counts(rows, stage), _by_count("download_id"), k)


def busiest_hour(rows: DataFrame, k: int = 1) -> DataFrame:
    return top_rows(hour_counts(rows), _by_count("hour"), k)


def busiest_repo(rows: DataFrame, stage: str = API_STAGE, k: int = 1) -> DataFrame:
    return top_rows(repo_counts(rows, stage), _by_count("repo"), k)


def top_failing_access_key(rows: DataFrame, k: int = 1) -> DataFrame:
    return top_rows(access_key_counts(rows), _by_count("access_key"), k)
