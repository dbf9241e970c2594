"""The three stored tables of a crawler fleet, read as Parquet.

* ``crawl_lines``    - raw log lines as the log shipper delivers them; a
  re-sent line keeps its ``line_id`` and text, so copies are removed by id.
* ``repo_csv_lines`` - raw lines of repository-catalog CSV exports.
* ``log_history``    - typed log records loaded by earlier runs.

Each reader takes the folder holding the tables; nothing here names a fixed
location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CRAWL_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

REPO_CSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LOG_HISTORY_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("debug_level", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("download_id", T.IntegerType()),
    T.StructField("retrieval_stage", T.StringType()),
    T.StructField("rest", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_crawl_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(CRAWL_LINES_SCHEMA).parquet(table_path(folder, "crawl_lines"))


def read_repo_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(REPO_CSV_LINES_SCHEMA).parquet(table_path(folder, "repo_csv_lines"))


def read_log_history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LOG_HISTORY_SCHEMA).parquet(table_path(folder, "log_history"))
