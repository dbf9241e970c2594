"""Bounded-memory estimates for logs too large for exact answers.

* distinct repositories: HyperLogLog++ (``approx_count_distinct``), one
  fixed-size register array per group, merged across tasks.
* heavy repositories: counted exactly, as one row a repository is little next
  to the log, and listed from a share of the total on.
* hourly shares: a Bernoulli sample decided by a seeded hash of ``line_id``,
  so every copy of a line is kept or dropped together and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.ingest import unique_records
from loglens.operators.metrics import hour_of
from loglens.operators.records import API_STAGE, with_named_repo, with_repo


def _approx_distinct_with_missing(col: str, rsd: float):
    est = F.approx_count_distinct(col, rsd)
    missing = F.coalesce(F.max(F.col(col).isNull().cast("int")), F.lit(0))
    return (est + missing).cast("double")


def approx_distinct_repos_by_stage(rows: DataFrame, stage: str = API_STAGE,
                                   rsd: float = 0.01) -> DataFrame:
    """One row ``n_est``: estimated distinct repositories of one stage."""
    staged = with_repo(rows.where(F.col("retrieval_stage") == F.lit(stage)))
    return staged.agg(_approx_distinct_with_missing("repo", rsd).alias("n_est"))


def approx_distinct_repos_per_client(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``download_id, n_est`` for every client with records."""
    return with_repo(rows).groupBy("download_id").agg(
        _approx_distinct_with_missing("repo", rsd).alias("n_est"))


def approx_repo_counts(rows: DataFrame, stage: str = API_STAGE, support: float = 0.001) -> DataFrame:
    """Repositories named by at least ``support`` of the API-client records that name one.

    One partial count per repository, kept where it reaches the share of the
    total. So each reported ``n_est`` is the true count.
    """
    named = with_named_repo(rows.where(F.col("retrieval_stage") == F.lit(stage)))
    counts = unique_records(named.select("line_id", "repo")).groupBy("repo").agg(F.count(F.lit(1)).alias("n_est"))
    total = counts.agg(F.sum("n_est").alias("total"))
    return (counts.join(F.broadcast(total))  # one row
            .where(F.col("n_est") >= F.lit(support) * F.col("total")).select("repo", "n_est"))


def sampled(line_id, fraction: float, seed: int) -> F.Column:
    """Bernoulli inclusion decided by a seeded 64-bit hash of the line id."""
    scale = 1 << 30
    return F.pmod(F.xxhash64(F.lit(seed), line_id), F.lit(scale)) < F.lit(int(fraction * scale))


def approx_busiest_hour_sample(rows: DataFrame, fraction: float = 0.01,
                               seed: int = 17) -> DataFrame:
    """``hour, share_est``: each hour's share of the sampled records."""
    keep = sampled(F.col("line_id"), fraction, seed)
    per_hour = rows.groupBy(hour_of().alias("hour")).agg(
        F.count_distinct(F.when(keep, F.col("line_id"))).alias("k"))
    total = F.sum("k").over(Window.partitionBy())  # at most 24 rows
    return per_hour.select("hour", F.coalesce(F.try_divide(F.col("k"), total), F.lit(0.0))
                           .cast("double").alias("share_est"))
