"""Alarms for clients that have stopped sending lines, while the stream runs.

A sign of life is the arrival of a valid line. Each micro-batch keeps, for every client,
its first and last sign in each stretch of ``limit`` length, as no silence fits in there.
These few rows are compared with the last signs that the batch before has stored. The
clock of the stream is the latest arrival of any line: a client that is behind it by more
than the limit is silent, and the alarm is completed when the client is back.

A batch stores its alarms and the last signs in folders of its own, which it replaces when
it runs again after a failure, so a restart neither loses nor repeats an alarm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.layout import parse_fields
from loglens.operators.ingest import not_record

_SIGNS = "download_id int, last long"
_ALARMS = "download_id int, silent_from long, silent_until long"


def _signs(batch: DataFrame, limit: int) -> DataFrame:
    """The first and last sign of life of each client in each stretch; the clock is client null."""
    return (batch.groupBy("download_id", F.floor(F.col("at") / limit).alias("stretch"))
            .agg(F.min("at").alias("first"), F.max("at").alias("last")).select("download_id", "first", "last"))


def start_silence_watch(lines: DataFrame, alarms_path: str, checkpoint_path: str, limit_minutes: int = 60) -> StreamingQuery:
    """Write an alarm for every silence of more than ``limit_minutes`` to ``alarms_path``.

    ``lines`` must arrive in order of ``received_at``. The time before a client's
    first line is no silence.
    """
    limit = limit_minutes * 60_000_000
    client = F.when(~not_record(F.col("line")), parse_fields(F.col("line"))["download_id"])
    arrivals = lines.select(client.alias("download_id"), F.unix_micros("received_at").alias("at")).where("at is not null")

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.createDataFrame([], _SIGNS)
        if batch_id:
            before = spark.read.schema(_SIGNS).parquet(f"{checkpoint_path}-signs/batch_id={batch_id - 1}")
        clocks = batch.agg(F.max("at").alias("now")).join(before.where("download_id is null").agg(F.max("last").alias("then")))
        signs = _signs(batch.where("download_id is not null"), limit).unionByName(
            before.where("download_id is not null").select("download_id", F.col("last").alias("first"), "last")).persist()
        earlier = Window.partitionBy("download_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
        ended = signs.select("download_id", F.max("last").over(earlier).alias("silent_from"), F.col("first").alias("silent_until")) \
            .where(F.col("silent_until") - F.col("silent_from") > limit)
        last = signs.groupBy("download_id").agg(F.max("last").alias("last"))
        clock = clocks.select(F.greatest("now", "then").alias("now"), "then")
        # A silence that had passed the limit by the clock of the batch before was reported then.
        begun = (last.join(before.withColumnRenamed("last", "seen"), "download_id", "left").join(F.broadcast(clock))  # one row
                 .where((F.col("now") - F.col("last") > limit)
                        & ~F.coalesce((F.col("seen") == F.col("last")) & (F.col("then") - F.col("last") > limit), F.lit(False)))
                 .select("download_id", F.col("last").alias("silent_from"), F.lit(None).cast("long").alias("silent_until")))
        ended.unionByName(begun).write.mode("overwrite").parquet(f"{alarms_path}/batch_id={batch_id}")
        (last.unionByName(clock.select(F.lit(None).cast("int").alias("download_id"), F.col("now").alias("last")))
         .write.mode("overwrite").parquet(f"{checkpoint_path}-signs/batch_id={batch_id}"))
        signs.unpersist()

    return (arrivals.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True).start())


def silences(spark: SparkSession, alarms_path: str) -> DataFrame:
    """``download_id, silent_from, silent_until``, one row per silence; the last is null while it lasts."""
    return spark.read.schema(_ALARMS).parquet(alarms_path).groupBy("download_id", F.timestamp_micros("silent_from").alias("silent_from")).agg(
        F.timestamp_micros(F.max("silent_until")).alias("silent_until"))
