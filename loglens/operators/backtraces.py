"""Log events of several lines: a record and the backtrace that follows it in its file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.ingest import log_rows, not_record, unique_records

BLOCK_LINES = 100_000  # lines of one file that one task puts in order


def error_backtraces(lines: DataFrame) -> DataFrame:
    """Each record that backtrace lines follow, with those lines in file order as ``trace``.

    A backtrace line starts with a tab and belongs to the nearest record above it
    in its file (``host`` and ``path``); backtrace lines above the first record
    are left out. Files are handled in blocks of lines, so one huge file is spread
    over many tasks. What a block needs from those before it is their last record.
    """
    is_trace = F.col("line").startswith("\t")
    marked = (lines.where(is_trace | ~not_record(F.col("line")))
              .select("host", "path", F.floor(F.col("line_no") / F.lit(BLOCK_LINES)).alias("block"),
                      F.struct("line_no", "line_id").alias("place"), F.when(is_trace, F.col("line")).alias("trace"))
              .distinct())
    record = F.when(F.col("trace").isNull(), F.col("place"))
    earlier = Window.partitionBy("host", "path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    above = marked.groupBy("host", "path", "block").agg(F.max(record).alias("last")) \
        .select("host", "path", "block", F.max("last").over(earlier).alias("above"))
    so_far = Window.partitionBy("host", "path", "block").orderBy("place")
    traces = (marked.withColumn("owner", F.max(record).over(so_far)).where("trace is not null")
              .join(above, ["host", "path", "block"])
              .select(F.coalesce("owner", "above")["line_id"].alias("line_id"), "place", "trace")
              .where("line_id is not null")
              .groupBy("line_id").agg(F.sort_array(F.collect_list(F.struct("place", "trace")))["trace"].alias("trace")))
    records = unique_records(log_rows(lines, ("host", "path", "line_no")))
    return records.join(traces, "line_id").select(
        "host", "path", "line_no", "line_id", "debug_level", "timestamp", "download_id", "retrieval_stage", "rest", "trace")
