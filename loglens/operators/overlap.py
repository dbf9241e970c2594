"""Clients that crawl much the same repositories.

The repositories that two clients share are counted exactly, by joining the clients of
each repository. Pairs too different in size to be similar are dropped in that join, and
the rest are counted before they are exchanged, so traffic grows with the pairs of
clients and not with what they share.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.records import with_named_repo
from loglens.session import materialize


def client_overlap(rows: DataFrame, min_similarity: str = "0.2") -> DataFrame:
    """``client_a, client_b, shared, similarity`` of clients whose repositories overlap that much.

    ``similarity`` is ``shared`` divided by the repositories that either client has.
    The limit is compared exactly.
    """
    least = Fraction(min_similarity)
    held = materialize(with_named_repo(rows).select("download_id", "repo").distinct(), "client-repos")
    sizes = materialize(held.groupBy("download_id").agg(F.count("*").alias("n")), "client-sizes")
    sized = held.join(sizes, "download_id")
    a, b = (sized.select("repo", F.col("download_id").alias(f"client_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    size_fits = F.least("n_a", "n_b") * least.denominator >= F.greatest("n_a", "n_b") * least.numerator
    both = (a.join(b, "repo").where((F.col("client_a") < F.col("client_b")) & size_fits)
            .groupBy("client_a", "client_b", "n_a", "n_b").agg(F.count("*").alias("shared")))
    either = F.col("n_a") + F.col("n_b") - F.col("shared")
    return both.where(F.col("shared") * least.denominator >= either * least.numerator).select(
        "client_a", "client_b", "shared", (F.col("shared") / either).alias("similarity"))
