"""Shards of equal size by k-d tree partitioning of document metadata.

The documents are split in two, again and again: each part along the metadata
dimension in which it is widest, at the weighted median, so that the bytes on
both sides match the shards they will hold. Similar documents stay together.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loglens.llm.storage import stored

_TIE_BITS = 31
_BINS = 1 << 16  # of a part's range in each pass of the median search
_NEAR = 0.001  # of a shard's bytes: how near to its goal a cut must be
_SLOT_ROWS = 10_000


@dataclass
class _Part:
    first: int  # the first of its shards
    shards: int
    dimension: int = 0
    low: int = 0
    width: int = 1  # of a bin
    before: int = 0  # bytes below ``low``
    size: int = 0
    cut: int | None = None  # rows from here on go to the right

    @property
    def goal(self) -> float:
        """Bytes for the left side."""
        return self.size * (self.shards // 2) / self.shards

    def halves(self) -> list[_Part]:
        half = self.shards // 2
        return [_Part(self.first, half), _Part(self.first + half, self.shards - half)] if half else [_Part(self.first, 1)]


def _coordinates(documents: DataFrame, dimensions: list[str]) -> DataFrame:
    """``doc_id, size, text_crc32`` and one long ``c<k>`` for each dimension.

    Numbers keep their order and other values are hashed. The low bits hold a hash
    of the document, so equal values can be split too.
    """
    numeric = [d for d in dimensions if isinstance(documents.schema[d].dataType, NumericType)]
    ends = documents.agg(F.count("*").alias("rows"), *[f(F.col(d).cast("double")).alias(f"{f.__name__}_{d}")
                                                       for d in numeric for f in (F.min, F.max)]).first()
    tie = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << _TIE_BITS))
    out = []
    for k, d in enumerate(dimensions):
        if d in numeric:
            low, high = ends[f"min_{d}"] or 0.0, ends[f"max_{d}"] or 0.0
            unit = (F.coalesce(F.col(d).cast("double"), F.lit(low)) - low) / max(high - low, 1e-300)
            place = (unit * ((1 << 30) - 1)).cast("long")
        else:
            place = F.pmod(F.xxhash64(d), F.lit(1 << 30))
        out.append((place * (1 << _TIE_BITS) + tie).alias(f"c{k}"))
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"), *out)


def _each(parts: list[_Part], value: Callable[[_Part], int]) -> Column:
    """The value of the part that a row is in; there are no more parts than shards."""
    values = ", ".join(f"{int(value(p))}L" for p in parts)
    return F.expr(f"get(array({values}), part)")


def _measure(rows: DataFrame, parts: list[_Part], dimensions: int) -> None:
    """Set each part's bytes, its widest dimension and the range of that."""
    ends = [f(f"c{k}").alias(f"{f.__name__}{k}") for k in range(dimensions) for f in (F.min, F.max)]
    for box in rows.groupBy("part").agg(F.sum("size").alias("size"), *ends).collect():
        p = parts[box.part]
        p.dimension = max(range(dimensions), key=lambda k: (box[f"max{k}"] - box[f"min{k}"]) >> _TIE_BITS)
        p.size, p.low = box["size"], box[f"min{p.dimension}"]
        p.width = -(-(box[f"max{p.dimension}"] + 1 - p.low) // _BINS)
    for p in parts:
        if p.shards == 1 or not p.size:
            p.cut = (1 << 63) - 1  # all rows stay on the left


def _narrow(rows: DataFrame, parts: list[_Part], value: Column) -> None:
    """One pass of the median search, in all parts at once: go to the bin in which the goal lies."""
    open_parts = _each(parts, lambda p: p.cut is None) == 1
    place = value - _each(parts, lambda p: p.low)
    bins = (rows.where(open_parts & (place >= 0))
            .select("part", "size", value.alias("value"), place.alias("place"), _each(parts, lambda p: p.width).alias("width"))
            .withColumn("bin", F.expr("place div width")).where(F.col("bin") < _BINS)
            .groupBy("part", "bin").agg(F.sum("size").alias("size"), F.min("value").alias("low"), F.max("value").alias("high")))
    upto = _each(parts, lambda p: p.before) + F.sum("size").over(Window.partitionBy("part").orderBy("bin"))
    reached = bins.withColumn("upto", upto).where(F.col("upto") >= _each(parts, lambda p: p.goal))
    for r in reached.groupBy("part").agg(F.min(F.struct("bin", "size", "low", "high", "upto")).alias("b")).select("part", "b.*").collect():
        p = parts[r.part]
        p.before = r.upto - r["size"]
        if r.low == r.high or r["size"] <= _NEAR * p.size / p.shards:
            p.cut = r.high + 1 if r.upto - p.goal < p.goal - p.before else r.low
        else:  # the next pass spreads its bins over the values that the bin really holds
            p.low, p.width = r.low, -(-(r.high + 1 - r.low) // _BINS)


def assign_shards(documents: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row, with shards of nearly equal bytes.

    ``size`` is the text's UTF-8 bytes and 16 more; a null text has none.
    ``slot`` numbers the rows of a shard from 0 without gaps. A cut is off its
    goal by less than one document or a thousandth of a shard, even where all
    values are equal. Nulls in a dimension count as one value.
    """
    rows = stored(_coordinates(documents, dimensions), "coordinates").withColumn("part", F.lit(0))
    parts = [_Part(0, shards)]
    while any(p.shards > 1 for p in parts):
        _measure(rows, parts, len(dimensions))
        value = F.get(F.array(*[f"c{k}" for k in range(len(dimensions))]), _each(parts, lambda p: p.dimension).cast("int"))
        while any(p.cut is None for p in parts):
            _narrow(rows, parts, value)
        halves = [p.halves() for p in parts]
        firsts = dict(zip(map(id, parts), accumulate(map(len, halves), initial=0)))
        right = (value >= _each(parts, lambda p: p.cut)).cast("int")
        # Stored, as each level would else repeat the expressions of all levels above it, several times.
        rows = stored(rows.withColumn("part", (_each(parts, lambda p: firsts[id(p)]) + right).cast("int")), "parts")
        parts = [half for both in halves for half in both]
    placed = rows.select("doc_id", "size", "text_crc32", _each(parts, lambda p: p.first).cast("int").alias("shard"))
    return _with_slots(placed, shards)


def _with_slots(placed: DataFrame, shards: int) -> DataFrame:
    """Number the rows of each shard in blocks of bounded size, so that no task sorts a whole shard."""
    blocks = placed.count() // (shards * _SLOT_ROWS) + 1
    rows = placed.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)))
    sizes = rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = sizes.select("shard", "block", (F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("place", place).join(before, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))


def write_shards(documents: DataFrame, assignment: DataFrame, folder: str) -> None:
    """Write the documents to one folder a shard, in the order of their slots.

    Every row is written once. Rows with equal ids (null is one) and equal texts
    share the first of their places. Columns named ``shard`` or ``slot`` are replaced.
    """
    first = F.min(F.struct("shard", "slot")).alias("place")
    places = assignment.groupBy("doc_id", "text_crc32", "size").agg(first)
    text = F.coalesce("d.text", F.lit(""))
    same = (F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.crc32(text) == F.col("p.text_crc32"))
            & (F.octet_length(text) + 16 == F.col("p.size")))
    placed = documents.drop("shard", "slot").alias("d").join(places.alias("p"), same).select("d.*", "p.place.*")
    (placed.repartition("shard", F.floor(F.col("slot") / _SLOT_ROWS))
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder))
