"""Streaming ingest of shipped log lines, each line once.

A re-sent copy of a line keeps its ``line_id`` and arrives within ``copy_hours``
of the first. Every micro-batch is reduced to one row per line, and lines that an
earlier batch stored are left out. Only ids that arrived in the neighbouring
hours are compared, as the sink is stored by hour of arrival. Nothing depends on
the order in which files are read, and no line is too late.

In each hour a batch has a folder of its own, which it replaces when it runs again
after a failure, so a stopped stream resumes without loss or copies. As the hour
comes first in the path, a batch opens the folders of few hours, however long the
stream has been running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loglens.operators.ingest import log_rows, not_record
from loglens.sources.tables import CRAWL_LINES_SCHEMA

COPY_HOURS = 2
_STORED_BY = [T.StructField("arrival_hour", T.LongType()), T.StructField("batch_id", T.LongType())]


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     file_pattern: str | None = None) -> DataFrame:
    """A stream of ``crawl_lines`` rows from Parquet files arriving in folder ``path``.

    ``file_pattern`` restricts the stream to the files of that folder whose
    name matches the glob, e.g. one table's file among several.
    """
    reader = spark.readStream.schema(CRAWL_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(path)


def records_with_arrival(lines: DataFrame) -> DataFrame:
    """Typed record columns plus ``received_at`` for every valid line copy."""
    return log_rows(lines, carry=("received_at",))


def _stored_ids(spark: SparkSession, sink_path: str, hours: set[int], batch_id: int) -> DataFrame:
    """The ids of lines that earlier batches stored under these hours of arrival."""
    folders = f"{sink_path}/arrival_hour={{{','.join(map(str, sorted(hours)))}}}"
    schema = T.StructType([T.StructField("line_id", T.LongType()), *_STORED_BY])
    try:
        stored = spark.read.schema(schema).option("basePath", sink_path).parquet(folders)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "line_id long")
    return stored.where(F.col("batch_id") < batch_id).select("line_id")


def store_once(rows: DataFrame, sink_path: str, checkpoint_path: str, copy_hours: int = COPY_HOURS,
               then: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Store each ``line_id`` of a stream once, up to the end of the present input.

    Copies of a line must agree in every column but ``received_at``, which is not
    stored. ``then`` gets the rows that a batch has stored and its number, and
    must replace what it wrote for that number before.
    """
    hour = F.coalesce(F.floor(F.unix_timestamp("received_at") / 3600).cast("long"), F.lit(0))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        columns = [c for c in batch.columns if c != "received_at"]
        # Read and parsed once; an executor lost later costs only its part.
        lines = batch.groupBy(*columns).agg(F.min(hour).alias("arrival_hour")).persist()
        new = lines
        if batch_id:
            arrived = {r.arrival_hour + k for r in lines.select("arrival_hour").distinct().collect() for k in range(-copy_hours, copy_hours + 1)}
            new = lines.join(_stored_ids(batch.sparkSession, sink_path, arrived, batch_id), "line_id", "left_anti")
        (new.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "arrival_hour").write.partitionBy("arrival_hour", "batch_id")
         .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(sink_path))
        if then:
            then(new.select(*columns), batch_id)
        lines.unpersist()

    return (rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True).start())


def start_record_ingest(lines: DataFrame, sink_path: str, checkpoint_path: str) -> StreamingQuery:
    """Write each valid line once to the typed log table at ``sink_path``."""
    return store_once(records_with_arrival(lines), sink_path, checkpoint_path)


def start_reject_quarantine(lines: DataFrame, sink_path: str, checkpoint_path: str) -> StreamingQuery:
    """Write each rejected line once to the quarantine at ``sink_path``."""
    return store_once(lines.where(not_record(F.col("line"))), sink_path, checkpoint_path)


def read_sink(spark: SparkSession, sink_path: str, schema: T.StructType) -> DataFrame:
    """The stored rows of a stream with the columns of ``schema``."""
    return spark.read.schema(schema).parquet(sink_path)
