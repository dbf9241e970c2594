"""Distinct repositories of any range of days, from small summaries of each day.

A day's summary is a HyperLogLog sketch of at most 16 KB, whatever the size of the log.
Sketches merge without loss, so a repository seen on several days counts once. The
standard error is under 1 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.records import with_repo

SKETCH_BITS = 14


def daily_repo_sketches(records: DataFrame) -> DataFrame:
    """``date, repos``: one sketch for each date with records that name a repository. Copies of records change nothing."""
    return (with_repo(records).where("repo is not null").groupBy(F.to_date("timestamp").alias("date"))
            .agg(F.hll_sketch_agg("repo", SKETCH_BITS).alias("repos")))


def distinct_repos_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """One row ``n_est``: distinct repositories from one date to another, both included."""
    days = sketches.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("repos")), F.lit(0)).cast("double").alias("n_est"))


def rolling_distinct_repos(sketches: DataFrame, days: tuple[int, ...] = (7, 30)) -> DataFrame:
    """For each date of ``sketches``, distinct repositories of the last ``days`` that end with it: ``repos_7d, repos_30d``.

    Dates without a sketch add nothing, but count as days.
    """
    until = sketches.select("date", F.explode(F.sequence(F.lit(0), F.lit(max(days) - 1))).alias("ago")).select(
        F.col("date").alias("until"), "ago", F.date_sub("date", F.col("ago")).alias("date"))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("repos")))).cast("double").alias(f"repos_{n}d") for n in days]
    return until.join(sketches, "date").groupBy(F.col("until").alias("date")).agg(*counts)
