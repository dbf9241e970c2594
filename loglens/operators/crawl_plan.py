"""Dividing the repositories of a crawl among the clients of the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.messages import repo_from_message

BUCKETS = 4096  # ranges of the order of repositories that are summed apart


def crawl_plan(requests: DataFrame) -> DataFrame:
    """``repo, cost, download_id``: the one client that is to fetch each repository.

    The cost is the number of distinct URLs fetched for it with success. All
    repositories are laid end to end by cost, in a fixed order, and the line is cut
    into one equal piece per client; a repository goes to the client in whose piece
    it starts. So no client gets more than the mean and one repository's cost.
    """
    fetched = (requests.where("succeeded").select("download_id", "url", repo_from_message(F.col("url")).alias("repo"))
               .where("repo is not null"))
    costs = (fetched.select("repo", "url").distinct().groupBy("repo").agg(F.count("*").alias("cost"))
             .withColumn("bucket", F.pmod(F.xxhash64("repo"), F.lit(BUCKETS))))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = costs.groupBy("bucket").agg(F.sum("cost").alias("total")).select(
        "bucket", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    # One row: the fleet's clients in order, and the sum of all costs.
    fleet = fetched.agg(F.sort_array(F.collect_set("download_id")).alias("clients")).crossJoin(
        costs.agg(F.sum("cost").alias("all_costs")))
    within = Window.partitionBy("bucket").orderBy("repo")
    start = F.col("offset") + F.sum("cost").over(within) - F.col("cost")
    return (costs.join(starts, "bucket").withColumn("start", start).crossJoin(F.broadcast(fleet))
            .select("repo", "cost", F.get("clients", F.expr("int(start * size(clients) div all_costs)")).alias("download_id")))


def write_crawl_plan(plan: DataFrame, path: str) -> None:
    """Store a plan in one folder per client, so that each client reads its part alone."""
    plan.hint("rebalance", "download_id").write.partitionBy("download_id").mode("errorifexists").parquet(path)


def read_crawl_plan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("repo string, cost bigint, download_id int").parquet(path)
