"""Streaming jobs over ``crawl_lines`` of a folder, run to the end of the input.

Each job streams the table's Parquet file(s) with an available-now trigger,
into sinks and a checkpoint under a fresh folder of the session's checkpoint
folder.
The result returned is the sink, or the running totals, read as a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.functions.layout import RECORD_COLUMNS
from loglens.operators.index import index_schema
from loglens.session import work_path
from loglens.sources.tables import CRAWL_LINES_SCHEMA, table_path
from loglens.streaming import counts, ingest, silence


# A backlog is read in micro-batches of at most this many files, so a large
# backlog never becomes one giant batch.
FILES_PER_BATCH = 1000


def _run(start, spark: SparkSession, folder: str, name: str) -> str:
    """Run a stream over the table to its end; returns the folder with its output."""
    base = work_path(spark, name)
    # As a pattern, the path stands for the table's one file as well as for its folder of files.
    source = table_path(folder, "crawl_lines")[:-1] + "[t]"
    start(ingest.read_line_stream(spark, source, FILES_PER_BATCH), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return f"{base}/out"


def log_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = _run(ingest.start_record_ingest, spark, folder, "stream-log")
    return ingest.read_sink(spark, out, index_schema("line_id")).select(*RECORD_COLUMNS)


def stream_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    out = _run(ingest.start_reject_quarantine, spark, folder, "stream-rejects")
    return ingest.read_sink(spark, out, CRAWL_LINES_SCHEMA).select("line_id", "host", "path", "line_no", "line")


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = _run(counts.start_hourly_counts, spark, folder, "stream-hourly")
    return counts.running_totals(spark, out, counts.HOURLY_KEYS, counts.HOURLY_COUNTS,
                                 counts.HOURLY_SCHEMA)


def stream_client_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = _run(counts.start_client_counts, spark, folder, "stream-clients")
    return counts.running_totals(spark, out, counts.CLIENT_KEYS, counts.CLIENT_COUNTS,
                                 counts.CLIENT_SCHEMA)


def stream_access_key_failures(spark: SparkSession, folder: str) -> DataFrame:
    out = _run(counts.start_access_key_failures, spark, folder, "stream-keys")
    return counts.running_totals(spark, out, counts.KEY_KEYS, counts.KEY_COUNTS,
                                 counts.KEY_SCHEMA)


def silent_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Every time that a client sent nothing for over an hour."""
    return silence.silences(spark, _run(silence.start_silence_watch, spark, folder, "stream-silence"))


__all__ = ["log_ingest_stream", "stream_log_rejects", "stream_hourly_counts",
           "stream_client_counts", "stream_access_key_failures", "silent_clients"]
