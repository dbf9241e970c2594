"""Forks rolled up to the repository that they come from.

Each step doubles the distance that every fork looks up: its ancestor so far is replaced
by that ancestor's own. So a family of depth ``d`` needs about ``log2(d)`` joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.messages import repo_from_message
from loglens.session import materialize


def fork_origins(catalog: DataFrame) -> DataFrame:
    """``id, origin, steps``: the original of every repository and how many forks lie between.

    ``catalog`` has one row per ``id``. A repository whose ``forked_from`` is not
    listed is an original. Forks that form a circle have no original and are left out.
    """
    listed = catalog.select("id", F.trim("forked_from").alias("forked_from"))
    parents = listed.select(F.col("id").alias("forked_from"), F.col("id").alias("parent"))
    found = materialize(listed.join(parents, "forked_from", "left").select(
        "id", F.coalesce("parent", "id").alias("origin"), F.col("parent").isNotNull().cast("long").alias("steps")), "fork-parents")
    rounds = found.count().bit_length() + 1  # enough for a single chain of all rows
    for _ in range(rounds):
        above = found.select(F.col("id").alias("origin"), F.col("origin").alias("next"), F.col("steps").alias("more"))
        if above.where("more > 0").join(found.where("steps > 0"), "origin", "left_semi").isEmpty():
            return found
        found = materialize(found.join(above, "origin").select(
            "id", F.col("next").alias("origin"), (F.col("steps") + F.col("more")).alias("steps")), "fork-ancestors")
    originals = found.where("steps = 0").select(F.col("id").alias("origin"))
    return found.join(originals, "origin", "left_semi")


def fork_family_activity(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """``id, repos, depth, own_requests, requests`` for every original repository.

    Requests belong to a repository by the owner and name in their URL.
    """
    counts = requests.select(repo_from_message(F.col("url")).alias("repo")).where("repo is not null").groupBy("repo").agg(F.count("*").alias("n"))
    members = (catalog.select("id", repo_from_message(F.col("url")).alias("repo")).join(fork_origins(catalog), "id")
               .join(counts, "repo", "left").withColumn("n", F.coalesce("n", F.lit(0))))
    return members.groupBy(F.col("origin").alias("id")).agg(
        F.count("*").alias("repos"), F.max("steps").cast("int").alias("depth"),
        F.sum(F.when(F.col("steps") == 0, F.col("n")).otherwise(0)).alias("own_requests"), F.sum("n").alias("requests"))
