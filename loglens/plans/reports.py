"""The three classic crawler-log reports, each end to end from raw tables.

* :func:`crawl_log_report`    - records, warnings, repositories, busiest client,
  hour, repository and failing access key (questions 1a-1f)
* :func:`client_repos_report` - one client's distinct repositories, by full
  scan and through the stored client index (questions 2b, 2c)
* :func:`catalog_join_report` - catalog rows, joined pairs and the most-failing
  catalog repository (questions 3a-3c)

Each report stores the typed records once in the work folder and computes
its answers from that table, instead of parsing the raw lines per answer.
Every answer row is ``question, answer, n``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators import catalog_join, metrics
from loglens.operators.catalog import catalog_count


def scalar_answer(question: str, df: DataFrame) -> DataFrame:
    """A one-row count as an answer row with a null ``answer``."""
    return df.select(F.lit(question).alias("question"), F.lit(None).cast("string").alias("answer"),
                     F.col("n").cast("bigint").alias("n"))


def top_answer(question: str, top: DataFrame, key: str) -> DataFrame:
    """The winner of a top-1 ranking as text with its count; no winner gives null, 0."""
    return top.agg(F.lit(question).alias("question"),
                   F.max(F.col(key).cast("string")).alias("answer"),
                   F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("n"))


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def crawl_log_report(records: DataFrame) -> DataFrame:
    """Eight answers over typed records (``records`` may be the stored table)."""
    return union_all([
        scalar_answer("1a", metrics.log_count(records)),
        scalar_answer("1b", metrics.warn_count(records)),
        scalar_answer("1c", metrics.distinct_repos_by_stage(records)),
        top_answer("1d_requests", metrics.top_client_by_requests(records), "download_id"),
        top_answer("1d_failures", metrics.top_client_by_failures(records), "download_id"),
        top_answer("1e_hour", metrics.busiest_hour(records), "hour"),
        top_answer("1e_repo", metrics.busiest_repo(records), "repo"),
        top_answer("1f", metrics.top_failing_access_key(records), "access_key"),
    ])


def client_repos_answers(by_scan: DataFrame, via_index: DataFrame) -> DataFrame:
    return union_all([
        by_scan.select(F.lit("2b").alias("question"), F.col("n").cast("bigint").alias("n")),
        via_index.select(F.lit("2c").alias("question"), F.col("n").cast("bigint").alias("n")),
    ])


def catalog_join_report(records: DataFrame, csv_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    return union_all([
        scalar_answer("3a", catalog_count(csv_lines)),
        scalar_answer("3b", catalog_join.log_catalog_join_count(records, catalog)),
        top_answer("3c", catalog_join.top_failing_catalog_repo(records, catalog), "repo_name"),
    ])
