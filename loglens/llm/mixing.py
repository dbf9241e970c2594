"""Mixing of sources to target weights by Poisson replication.

A document of a source that should grow r-fold gets a Poisson number of copies
with mean r: the inverse distribution function at a number in [0, 1) hashed from
its id. That needs no counting across documents and gives the same mix on every
run. All copies are then shuffled over the whole output. Everything is built-in
column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.storage import stored


def flattened_rates(documents: DataFrame, group: str, power: float, volume: float = 1.0) -> DataFrame:
    """``name, rate``: repetition rates that make each group's share of the text its present share to ``power``.

    1 keeps the shares and 0 makes all equal. ``volume`` is the size of the mix
    as a multiple of the input. A null name is a group of its own, and a group
    without text keeps its documents at rate 1.
    """
    sizes = stored(documents.groupBy(F.col(group).alias("name")).agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("double")).alias("size")), "group-sizes")
    totals = sizes.agg(F.sum("size").alias("total"), F.sum(F.pow("size", F.lit(power))).alias("weights"))
    rate = F.lit(volume) * F.pow("size", F.lit(power)) / F.col("weights") * F.col("total") / F.col("size")
    return sizes.join(F.broadcast(totals)).select(  # one row
        "name", F.when(F.col("size") > 0, rate).otherwise(F.lit(1.0)).alias("rate"))


def _distributions(rates: DataFrame) -> DataFrame:
    """``name, at_most``: Poisson probabilities of at most 0, 1, 2, ... copies, until the rest is below double precision."""
    rate, k = F.col("rate"), F.col("k")
    upto = Window.partitionBy("name").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    last = F.ceil(rate + 12 * F.sqrt(rate) + 12).cast("int")
    chances = (rates.where("rate > 0").select("name", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
               .withColumn("log_factorial", F.sum(F.ln(F.greatest(k, F.lit(1)))).over(upto))
               .withColumn("at_most", F.sum(F.exp(k * F.ln(rate) - rate - F.col("log_factorial"))).over(upto)))
    return chances.groupBy("name").agg(F.sort_array(F.collect_list("at_most")).alias("at_most"))


def replicate(documents: DataFrame, rates: DataFrame, group: str, seed: int, copy: str = "copy") -> DataFrame:
    """The documents with each repeated to its group's rate, in random order; ``copy`` numbers the copies from 1.

    ``rates`` has ``name, rate``, one row a group; a group without a row, or with
    a rate of 0 or less, is left out. Repeated rows are repeated alike. A column
    named like ``copy`` is replaced.
    """
    columns = [c for c in documents.columns if c != copy]
    table = stored(_distributions(rates), "rates")
    chance = F.pmod(F.xxhash64(F.lit(seed), "d.doc_id"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    copies = F.size(F.filter("r.at_most", lambda p: p <= chance))
    mixed = (documents.alias("d").join(table.alias("r"), F.col(f"d.`{group}`").eqNullSafe(F.col("r.name")))
             .select(*[F.col(f"d.`{c}`") for c in columns],
                     F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))).alias(copy)))
    order = F.xxhash64(F.lit(seed + 1), "doc_id", copy)
    return mixed.repartition(order).sortWithinPartitions(order)
