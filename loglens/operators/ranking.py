"""Ranking and top-k over grouped counts.

Every "which key occurs most" answer is the same idiom: count per key, order
by count descending with the key as tie-break, take the first row. Top-k uses
``orderBy(...).limit(k)``, which Spark plans as a per-partition heap
(``TakeOrderedAndProject``) with no full sort.

A full ranking numbers every row of a total order. A window without a
partition would pull all rows into one task, so :func:`add_rank` sorts with a
range-partitioned shuffle, numbers rows inside each sorted partition, stores
that result in the checkpoint folder, and adds the row counts of earlier
partitions, read from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import cut_lineage

_PART_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def add_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
             bounded: bool = False) -> DataFrame:
    """Add the 1-based position of each row in ``order`` as an int column.

    ``order`` must be a total order (end it with a unique key). ``bounded``
    marks inputs whose row count has a fixed small bound, such as the 24 hours
    of a day; those are ranked with a plain window.
    """
    if bounded:
        return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    cols = df.columns
    ordered = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    ordered = cut_lineage(ordered)
    part = F.shiftright(F.col("_pos"), _PART_BITS)
    ordered = ordered.withColumn("_part", part)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted data: a bound set by the partition count.
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_pos") - F.shiftleft(F.col("_part"), _PART_BITS)
    return (ordered.join(F.broadcast(offsets), "_part")
            .select(*cols, (F.col("_offset") + local + F.lit(1)).cast("int").alias(rank_col)))


def top_rows(df: DataFrame, order: list[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows of ``order`` (no row when ``df`` is empty)."""
    return df.orderBy(*order).limit(k)
