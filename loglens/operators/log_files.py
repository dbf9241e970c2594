"""Loading plain log files, whose lines carry no ids, into a typed history.

A line is known by its file and its position there. Large files are read in blocks by
many tasks, and only a line's place in its block is known at once. The lines of all
blocks are counted, and a running sum over the blocks of a file gives each block the
number of lines before it.

The id of a line puts the number of its file above the position. Files get their
numbers when their first records are stored, and the history itself tells which number
a file has and how far it was read. So a file can be loaded again, with other files or
after it has grown, and only its new lines are added.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.layout import RECORD_COLUMNS
from loglens.operators.ingest import log_rows
from loglens.operators.ranking import add_rank
from loglens.session import materialize

FILE_HISTORY_COLUMNS = ["host", "path", "line_no", *RECORD_COLUMNS]
_LINE_BITS = 36  # of an id; 2**36 lines a file and 2**27 files
_HISTORY = ("host string, path string, line_no long, line_id long, debug_level string, timestamp timestamp_ntz, "
            "download_id int, retrieval_stage string, rest string")


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``host, path, line_no, line`` of every line of log files, positions from 1.

    The files lie in folders ``host=<name>/path=<path on that host>``, one file in
    each, with characters such as ``/`` escaped as Spark does in folder names.
    """
    lines = spark.read.schema("value string, host string, path string").text(folder).select(
        "host", "path", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"), F.monotonically_increasing_id().alias("place"))
    lines = materialize(lines, "file-lines")  # places must not change between the two uses
    blocks = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(blocks, ["file", "block"]).select("host", "path", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_file_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The stored records of all files; none if nothing was loaded yet."""
    try:
        return spark.read.schema(_HISTORY).parquet(history_path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _HISTORY)


def load_log_files(spark: SparkSession, folder: str, history_path: str) -> None:
    """Add the records of the files in ``folder`` that the history at ``history_path`` lacks.

    Lines that are no records are left out but keep their positions. Equal lines at
    different positions are different records. Files may only grow at their end.
    Loads into one history must follow one another.
    """
    lines = read_numbered_lines(spark, folder)
    records = log_rows(lines.withColumn("line_id", F.col("line_no")), carry=("host", "path", "line_no")).drop("line_id")
    known = materialize(read_file_history(spark, history_path).groupBy("host", "path").agg(F.max("line_id").alias("last")), "known-files")
    top = F.lit(known.agg(F.coalesce(F.max(F.shiftright("last", _LINE_BITS)), F.lit(-1))).first()[0])
    new = add_rank(records.select("host", "path").distinct().join(known, ["host", "path"], "left_anti"), [F.col("host"), F.col("path")])
    files = known.select("host", "path", F.shiftright("last", _LINE_BITS).alias("number"),
                         F.col("last").bitwiseAND(F.lit((1 << _LINE_BITS) - 1)).alias("read")).unionByName(
        new.select("host", "path", (top + F.col("rank")).cast("long").alias("number"), F.lit(0).cast("long").alias("read")))
    (records.join(files, ["host", "path"]).where(F.col("line_no") > F.col("read"))
     .withColumn("line_id", F.shiftleft("number", _LINE_BITS) + F.col("line_no"))
     .select(*FILE_HISTORY_COLUMNS).write.mode("append").parquet(history_path))
