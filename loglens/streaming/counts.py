"""Running counters over the log stream, exact across restarts.

Each micro-batch first stores its new lines (see :mod:`loglens.streaming.ingest`),
then counts them into a folder ``batch_id=<n>``. A batch that runs
again after a failure replaces both. The totals are the sum of all folders; late
lines add to their hour whenever they arrive, as no window is ever closed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.messages import access_key, failed_prefix, names_access_key
from loglens.operators.metrics import hour_start
from loglens.operators.records import API_STAGE
from loglens.streaming.ingest import records_with_arrival, store_once

BATCH_COL = "batch_id"


def _start_partials(rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame],
                    partials_path: str, checkpoint_path: str) -> StreamingQuery:
    def count(stored: DataFrame, batch_id: int) -> None:
        aggregate(stored).write.mode("overwrite").parquet(f"{partials_path}/{BATCH_COL}={batch_id}")

    return store_once(rows, f"{checkpoint_path}-lines", checkpoint_path, then=count)


def running_totals(spark: SparkSession, partials_path: str, keys: list[str],
                   counts: list[str], schema: T.StructType) -> DataFrame:
    """Sum the per-batch partial counts into the current totals."""
    partials = spark.read.schema(schema).parquet(partials_path)
    return partials.groupBy(*keys).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts])


# --- per clock hour -------------------------------------------------------------

HOURLY_KEYS, HOURLY_COUNTS = ["hour_start"], ["n"]
HOURLY_SCHEMA = T.StructType([T.StructField("hour_start", T.TimestampNTZType()),
                              T.StructField("n", T.LongType())])


def _hourly(batch: DataFrame) -> DataFrame:
    return batch.groupBy(hour_start().alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))


def start_hourly_counts(lines: DataFrame, partials_path: str, checkpoint_path: str) -> StreamingQuery:
    stream = records_with_arrival(lines).select("line_id", "received_at", "timestamp")
    return _start_partials(stream, _hourly, partials_path, checkpoint_path)


# --- per client -------------------------------------------------------------------

CLIENT_KEYS, CLIENT_COUNTS = ["download_id"], ["records", "api_requests", "api_failures"]
CLIENT_SCHEMA = T.StructType([T.StructField("download_id", T.IntegerType()),
                              *[T.StructField(c, T.LongType()) for c in CLIENT_COUNTS]])


def _per_client(batch: DataFrame) -> DataFrame:
    api = F.col("retrieval_stage") == F.lit(API_STAGE)
    return batch.groupBy("download_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(api).alias("api_requests"),
        F.count_if(api & failed_prefix(F.col("rest"))).alias("api_failures"))


def start_client_counts(lines: DataFrame, partials_path: str, checkpoint_path: str) -> StreamingQuery:
    stream = records_with_arrival(lines).select("line_id", "received_at", "download_id", "retrieval_stage", "rest")
    return _start_partials(stream, _per_client, partials_path, checkpoint_path)


# --- per access key ------------------------------------------------------------------

KEY_KEYS, KEY_COUNTS = ["access_key"], ["n"]
KEY_SCHEMA = T.StructType([T.StructField("access_key", T.StringType()),
                           T.StructField("n", T.LongType())])


def _per_key(batch: DataFrame) -> DataFrame:
    return batch.groupBy("access_key").agg(F.count(F.lit(1)).alias("n"))


def start_access_key_failures(lines: DataFrame, partials_path: str, checkpoint_path: str) -> StreamingQuery:
    failed = records_with_arrival(lines).where(names_access_key(F.col("rest")))
    stream = failed.select("line_id", "received_at", access_key(F.col("rest")).alias("access_key"))
    return _start_partials(stream, _per_key, partials_path, checkpoint_path)
