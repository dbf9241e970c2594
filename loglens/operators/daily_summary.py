"""A stored daily summary of the log, kept up to date load by load.

The stored table has one row per date, stage and client, so that a client seen both
before and in a new load counts once. A refresh reads the dates that the load touches,
adds the load, and writes those dates anew; all others stay as they were.

Each refresh writes to a folder of its own and is recorded last, in ``loads``. So one
that was stopped midway is never read, and one that is applied again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loglens.functions.messages import failed_prefix

WHOLE_EVERY = 32  # every so many loads all dates are written, so that a reader opens few folders

_KEYS = ["date", "retrieval_stage", "download_id"]
_ROWS = "date date, retrieval_stage string, download_id int, records long, failures long"
_LOADS = "number int, folder string, whole boolean, n long, ids long"


def _loads(spark: SparkSession, path: str) -> list[Row]:
    """The refreshes applied so far, in order: one row each."""
    try:
        return spark.read.schema(_LOADS).parquet(f"{path}/loads").orderBy("number").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _current(spark: SparkSession, path: str, loads: list[Row]) -> DataFrame:
    """The rows per client of every date, from the last refresh that wrote the date."""
    first = max((k for k, load in enumerate(loads) if load.whole), default=0)
    rows = spark.createDataFrame([], _ROWS + ", number int")
    for load in loads[first:]:
        rows = rows.unionByName(spark.read.schema(_ROWS).parquet(f"{path}/{load.folder}").withColumn("number", F.lit(load.number)))
    last = rows.groupBy("date").agg(F.max("number").alias("number"))
    return rows.join(last, ["date", "number"], "left_semi").drop("number")


def refresh_daily_summary(spark: SparkSession, path: str, records: DataFrame) -> None:
    """Add a load of new records to the summary stored at ``path``; the first load makes it.

    A load is known by its ``line_id`` values, so applying it again adds nothing.
    Different loads must not share records.
    """
    loads = _loads(spark, path)
    load = records.agg(F.count("*").alias("n"), F.coalesce(F.bit_xor(F.xxhash64("line_id")), F.lit(0)).alias("ids")).first()
    if load.n == 0 and loads or any((done.n, done.ids) == (load.n, load.ids) for done in loads):
        return
    added = records.groupBy(F.to_date("timestamp").alias("date"), "retrieval_stage", "download_id").agg(
        F.count("*").alias("records"), F.count_if(failed_prefix(F.col("rest"))).alias("failures"))
    before, whole = _current(spark, path, loads), len(loads) % WHOLE_EVERY == 0
    if not whole:
        before = before.join(added.select("date").distinct(), "date", "left_semi")
    folder = f"dates-{uuid.uuid4().hex}"
    (before.unionByName(added).groupBy(*_KEYS).agg(F.sum("records").alias("records"), F.sum("failures").alias("failures"))
     .write.parquet(f"{path}/{folder}"))
    spark.createDataFrame([(len(loads), folder, whole, load.n, load.ids)], _LOADS).write.mode("append").parquet(f"{path}/loads")


def read_daily_summary(spark: SparkSession, path: str) -> DataFrame:
    """``date, retrieval_stage, records, failures, clients``, one row per date and stage that has records."""
    return _current(spark, path, _loads(spark, path)).groupBy("date", "retrieval_stage").agg(
        F.sum("records").alias("records"), F.sum("failures").alias("failures"), F.count("*").alias("clients"))
