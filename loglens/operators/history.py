"""Merging newly ingested records into the stored typed history table.

The merge is insert-only by ``line_id``: rows already in the history are
never changed, and a record is appended only when its ``line_id`` is absent.
Running it again on the same input therefore appends nothing. Spark's file
commit makes each append all-or-nothing, so a failed run leaves the history
as it was and can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.layout import RECORD_COLUMNS
from loglens.sources.tables import LOG_HISTORY_SCHEMA

HISTORY_COLUMNS = [*RECORD_COLUMNS, "loaded_at"]


def new_history_rows(history: DataFrame, records: DataFrame,
                     loaded_at: Column | None = None) -> DataFrame:
    """Records whose ``line_id`` the history lacks, stamped with ``loaded_at``."""
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    return (records.select(*RECORD_COLUMNS)
            .join(history.select("line_id"), "line_id", "left_anti")
            .select(*RECORD_COLUMNS, stamp.cast("timestamp").alias("loaded_at")))


def merge_into_history(spark: SparkSession, history_path: str, records: DataFrame) -> None:
    """Append to the Parquet history at ``history_path`` the records it lacks."""
    history = spark.read.schema(LOG_HISTORY_SCHEMA).parquet(history_path)
    new_history_rows(history, records).write.mode("append").parquet(history_path)
