"""Connected components of a table of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (long columns ``a``, ``b``).

    ``component`` is the smallest node reachable. Each step ties a node's
    neighbours to the smallest of them, so long chains shrink fast; a node with
    very many links is only ever aggregated and joined, never held as one list.
    Nodes without a link to another node are absent.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.select("node", F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")) \
            .select("node", F.least("node", "least").alias("least"))
        large = both.where("other > node").join(least, "node") \
            .select(F.col("other").alias("node"), F.col("least").alias("low")).distinct()
        lowest = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(lowest, "node").where("low != least") \
            .select(F.col("low").alias("node"), F.col("least").alias("low"))
        edges = stored(small.unionByName(lowest.withColumnRenamed("least", "low")).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.withColumnRenamed("low", "component")
