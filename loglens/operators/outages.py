"""Each client's worst outage, as the run of requests with the most failures beyond a tolerated share.

With ``P`` the excess of all requests up to one, the excess of a run is the ``P`` at its
end less the ``P`` before its start. So the best run to each request starts where the
``P`` before it is lowest. Both the sums and the lowest values are worked out within
each client's hours first, and then carried over the hours, so that a client with a
large share of the log is spread over many tasks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.metrics import hour_start


def client_outages(requests: DataFrame, tolerated: str = "0.1") -> DataFrame:
    """``download_id, started_at, ended_at, requests, failures`` for every client with a failure.

    ``requests`` has one row per request with ``download_id, timestamp, line_id`` and
    ``succeeded``. Excess is counted in whole numbers, so equal runs are equal: the one
    that starts first counts, then the one that ends first.
    """
    share = Fraction(tolerated)
    rows = requests.select(
        "download_id", hour_start().alias("hour"), F.struct("timestamp", "line_id").alias("at"),
        (~F.col("succeeded")).cast("long").alias("failed"))
    own = Window.partitionBy("download_id", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("download_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)

    hours = rows.groupBy("download_id", "hour").agg(F.count("*").alias("n"), F.sum("failed").alias("failures"))
    hours = hours.select("download_id", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                         F.coalesce(F.sum("failures").over(earlier), F.lit(0)).alias("failures_before"))
    counted = (rows.withColumn("n", F.count("*").over(own)).withColumn("failures", F.sum("failed").over(own))
               .join(hours, ["download_id", "hour"])
               .select("download_id", "hour", "at", "failed", (F.col("n") + F.col("n_before")).alias("n"),
                       (F.col("failures") + F.col("failures_before")).alias("failures")))

    def excess(failures, n):
        return F.lit(share.denominator) * failures - F.lit(share.numerator) * n

    # A run may start at each request; the least excess before it is best, then the first.
    start = F.struct(excess(F.col("failures") - F.col("failed"), F.col("n") - 1).alias("before"), "at",
                     (F.col("n") - 1).alias("n"), (F.col("failures") - F.col("failed")).alias("failures"))
    starts = counted.withColumn("start", start)
    carried = (starts.groupBy("download_id", "hour").agg(F.min("start").alias("least"))
               .select("download_id", "hour", F.min("least").over(earlier).alias("carried")))
    runs = (starts.withColumn("own_start", F.min("start").over(own)).join(carried, ["download_id", "hour"])
            .withColumn("best", F.least("own_start", "carried")))
    run = F.struct(
        (F.col("best.before") - excess(F.col("failures"), F.col("n"))).alias("missing"), F.col("best.at").alias("start"), F.col("at").alias("end"),
        (F.col("n") - F.col("best.n")).alias("requests"), (F.col("failures") - F.col("best.failures")).alias("failures"))
    return (runs.groupBy("download_id").agg(F.min(run).alias("run"), F.max("failures").alias("all")).where("all > 0")
            .select("download_id", F.col("run.start.timestamp").alias("started_at"), F.col("run.end.timestamp").alias("ended_at"),
                    "run.requests", "run.failures"))
