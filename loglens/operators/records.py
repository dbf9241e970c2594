"""Derived columns and selections over typed log rows.

All functions accept rows that may still hold copies of a ``line_id`` (as
produced by :func:`loglens.operators.ingest.log_rows`) or the stored record
table; the selections return one row per ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.layout import RECORD_COLUMNS
from loglens.functions.messages import (
    access_key,
    failed_anywhere,
    failed_prefix,
    named_repo,
    names_access_key,
    names_repo,
    repo_from_message,
    short_name,
)
from loglens.operators.ingest import unique_records

API_STAGE = "api_client.rb"


def with_repo(rows: DataFrame) -> DataFrame:
    """Add ``repo``: the ``owner/name`` of the request URL in ``rest``, or null."""
    return rows.withColumn("repo", repo_from_message(F.col("rest")))


def log_repos(rows: DataFrame) -> DataFrame:
    """``line_id, download_id, retrieval_stage, repo`` for every record."""
    return unique_records(
        with_repo(rows).select("line_id", "download_id", "retrieval_stage", "repo"))


def with_named_repo(rows: DataFrame, short: bool = False) -> DataFrame:
    """Only the records that name a repository, with ``repo``."""
    return rows.where(names_repo(F.col("rest"), short)).withColumn("repo", named_repo(F.col("rest")))


def with_repo_name(rows: DataFrame, short: bool = False) -> DataFrame:
    """Records naming a repository, with ``repo`` and its short ``repo_name``.

    The short name may be null, unless ``short`` leaves such records out.
    """
    return with_named_repo(rows, short).withColumn("repo_name", short_name(F.col("repo")))


def log_repo_names(rows: DataFrame) -> DataFrame:
    """``line_id, download_id, retrieval_stage, rest, repo, repo_name``."""
    return unique_records(with_repo_name(rows).select(
        "line_id", "download_id", "retrieval_stage", "rest", "repo", "repo_name"))


def with_access_key(rows: DataFrame) -> DataFrame:
    """Failed requests that quote a key, in any stage, with ``access_key``."""
    return (rows.where(names_access_key(F.col("rest")))
            .withColumn("access_key", access_key(F.col("rest"))))


def failed_access_keys(rows: DataFrame) -> DataFrame:
    """``line_id, download_id, retrieval_stage, access_key`` per failed request."""
    return unique_records(with_access_key(rows).select(
        "line_id", "download_id", "retrieval_stage", "access_key"))


def logs_by_stage(rows: DataFrame, stage: str = API_STAGE) -> DataFrame:
    """Records of one retrieval stage, compared exactly."""
    return unique_records(rows.where(F.col("retrieval_stage") == F.lit(stage))
                          .select(*RECORD_COLUMNS))


def logs_by_client(rows: DataFrame, client: int = 22) -> DataFrame:
    """All records of one client, by a full scan."""
    return unique_records(rows.where(F.col("download_id") == F.lit(int(client)).cast("int"))
                          .select(*RECORD_COLUMNS))


def failed_requests_prefix(rows: DataFrame) -> DataFrame:
    """Records whose message starts with ``Failed``."""
    return unique_records(rows.where(failed_prefix(F.col("rest"))).select(*RECORD_COLUMNS))


def failed_requests_contains(rows: DataFrame) -> DataFrame:
    """Records whose message contains ``Failed`` anywhere."""
    return unique_records(rows.where(failed_anywhere(F.col("rest"))).select(*RECORD_COLUMNS))
