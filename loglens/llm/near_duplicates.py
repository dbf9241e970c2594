"""Near-duplicate documents by an inverted join on MinHash coordinates.

Two documents are linked when the Jaccard similarity of their sets of 5-word
shingles is 0.75 or more. The steps:

1. Each text becomes its shingle set and a MinHash signature. Texts with equal
   sets form one class, and only one document of a class goes on.
2. Classes are posted under each (coordinate, value) of their signature. Two
   classes that agree in ``MIN_MATCHES`` of the ``COORDINATES`` coordinates must
   share one of their rarest ``COORDINATES - MIN_MATCHES + 1`` postings, so only
   those are merged. Common passages make common postings, which are skipped.
3. All classes of a posting join the bucket of its most typical class, its leader,
   so any candidate pair meets in a bucket, and a group of near copies has few
   buckets. Large buckets are split into parts, and the leader joins every part.
4. Each part counts the coordinates in which two members agree, confirms the pairs
   above the threshold on the full shingle sets, and returns at most one link a
   document, never all pairs.
5. Only members that have no connection to their leader yet are compared with the
   other parts, so a group of near copies costs time and traffic in step with its size.
   The table of documents is searched for texts once; the texts found are stored for this.
6. Connected components of the links are the groups.

A pair at exactly 0.75 is missed with a probability of 1.5e-5 (binomial tail).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.storage import stored
from loglens.llm.words import NON_SPACE, mix, shingle_sets

COORDINATES = 48
MIN_MATCHES = 23
SIMILARITY_PERCENT = 75
BLOCK_SHINGLES = 1_000_000  # shingles of a bucket compared in one task

_SKETCH = "doc_id long, text_key long, n_shingles long, set_id long, signature array<long>"


def _signatures(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row for each set: for each coordinate, a hash of the coordinate and its least value."""
    out = np.empty((len(starts), COORDINATES), dtype=np.uint64)
    seeds = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))
    for k in range(COORDINATES):
        least = np.minimum.reduceat((values ^ seeds[k]) * (seeds[COORDINATES + k] | np.uint64(1)), starts)
        out[:, k] = mix(least + seeds[k])
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 512):
            batch = whole.slice(at, 512)
            values, bounds = shingle_sets(batch.column("text"), NON_SPACE)
            counts = np.diff(bounds)
            full = counts > 0
            signatures = np.empty((0, COORDINATES), np.uint64)
            ids = np.zeros(len(counts), np.uint64)
            if full.any():
                starts = bounds[:-1][full]
                signatures = _signatures(values, starts)
                ids[full] = mix(np.add.reduceat(mix(values), starts) + counts[full].astype(np.uint64))
            ends = np.concatenate([[0], np.cumsum(full * COORDINATES)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_key"), pa.array(counts.astype(np.int64)),
                pa.array(ids.view(np.int64), mask=~full),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(signatures.reshape(-1).view(np.int64))),
            ], names=["doc_id", "text_key", "n_shingles", "set_id", "signature"])


def _keyed(documents: DataFrame) -> DataFrame:
    """The id and text of each document with a hash of the text, which tells repeated ids apart."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")


def bucket_members(classes: DataFrame) -> DataFrame:
    """``leader, set_id, n_shingles``: the buckets in which every candidate pair meets.

    ``classes`` has ``set_id, n_shingles, signature``.
    """
    postings = classes.select("set_id", "n_shingles", F.explode("signature").alias("posting"))
    shared = postings.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1")
    # Postings of one class alone come first in the order by rarity and merge with nothing.
    prefix = (postings.join(shared, "posting").groupBy("set_id", "n_shingles")
              .agg(F.sort_array(F.collect_list(F.struct("n", "posting"))).alias("found"), F.sum("n").alias("typical"))
              .withColumn("kept", F.greatest(F.lit(0), F.size("found") - F.lit(MIN_MATCHES - 1)))
              .select("set_id", "n_shingles", "typical",
                      F.explode(F.slice("found", F.lit(1), F.col("kept"))["posting"]).alias("posting")))
    prefix = stored(prefix, "rarest")
    leaders = (prefix.groupBy("posting")
               .agg(F.max(F.struct("typical", "set_id"))["set_id"].alias("leader"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    return prefix.join(leaders, "posting").select("leader", "set_id", "n_shingles").distinct()


def _own_part() -> Column:
    return F.pmod(F.hash("set_id"), F.col("parts"))


def _parts(members: DataFrame) -> DataFrame:
    """``members`` of buckets that hold a pair, with their ``part`` and the number of ``parts``."""
    sizes = members.groupBy("leader").agg(
        F.count("*").alias("n"),
        F.ceil(2 * F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("parts")).where("n > 1").drop("n")
    return members.join(sizes, "leader").withColumn("part", _own_part())


def _with_leaders(parts: DataFrame) -> DataFrame:
    """``leader, parts, block, part, set_id, known``: every member in its part, the leader in all of them."""
    all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
    own = F.when(F.col("set_id") == F.col("leader"), all_parts).otherwise(F.array("part"))
    return parts.select("leader", "parts", F.lit(0).alias("block"), F.explode(own).alias("part"), "set_id",
                        F.col("set_id").alias("known"))


def _unconnected(parts: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members of buckets of several parts with their component ``known`` so far, and those
    of them that are not connected to their leader, with a ``block`` among ``blocks`` of bounded size."""
    named = groups.select(F.col("node").alias("set_id"), "component")
    members = parts.where("parts > 1").join(named, "set_id", "left") \
        .withColumn("known", F.coalesce("component", "set_id")).drop("component")
    leaders = members.where("set_id = leader").select("leader", F.col("known").alias("leading"))
    rest = members.join(leaders, "leader").where("known != leading").drop("leading")
    blocks = rest.groupBy("leader").agg(
        F.ceil(2 * F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    return members, rest.join(blocks, "leader").withColumn("block", F.pmod(F.hash("set_id", F.lit(1)), F.col("blocks")))


def _across_parts(members: DataFrame, rest: DataFrame) -> DataFrame:
    """``leader, block, part, set_id, known``: each block of ``rest`` meets every part of its bucket."""
    columns = ["leader", "block", "part", "set_id", "known"]
    moving = rest.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(columns)
    staying = members.join(rest.select("leader", "blocks").distinct(), "leader") \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(columns)
    return moving.unionByName(staying).distinct()


def _confirm(group: pa.Table) -> pa.Table:
    """Links on full sets: each member with the smallest class it is connected to in this cell.

    Members of one ``known`` component are connected already.
    """
    group = group.combine_chunks()
    names = group.column("set_id").to_numpy()
    values, bounds = shingle_sets(group.column("text").combine_chunks(), NON_SPACE)
    signatures = _signatures(values, bounds[:-1])
    sizes = np.diff(bounds)
    _, component, members = np.unique(group.column("known").to_numpy(), return_inverse=True, return_counts=True)
    # Start in the largest component with its most typical member: what it connects needs no comparison.
    _, posting, seen = np.unique(signatures, return_inverse=True, return_counts=True)
    typical = seen[posting.reshape(signatures.shape)].sum(axis=1)
    hub = int(np.lexsort((typical, members[component]))[-1])
    for i in [hub, *(i for i in range(len(names)) if i != hub)]:
        if i != hub and component[i] == component[hub]:
            continue
        matches = (signatures == signatures[i]).sum(axis=1)
        own = values[bounds[i]:bounds[i + 1]]
        for j in np.flatnonzero((matches >= MIN_MATCHES) & (component != component[i])):
            if component[j] == component[i]:
                continue
            common = len(np.intersect1d(own, values[bounds[j]:bounds[j + 1]], assume_unique=True))
            if 100 * common >= SIMILARITY_PERCENT * (sizes[i] + sizes[j] - common):
                component[component == component[j]] = component[i]
    first = np.full(len(members), np.iinfo(np.int64).max)
    np.minimum.at(first, component, names)
    least = first[component]
    return pa.table({"a": names[least != names], "b": least[least != names]})


def _with_texts(cells: DataFrame, classes: DataFrame, keyed: DataFrame) -> DataFrame:
    """``cells`` with the ``text`` that stands for each class."""
    wanted = stored(cells.join(classes.select("set_id", "doc_id", "text_key"), "set_id"), "cells").alias("w")
    texts = keyed.alias("d").join(wanted.hint("shuffle_hash"), (F.col("d.text_key") == F.col("w.text_key"))
                                  & F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")))
    return texts.select(*[f"w.{c}" for c in cells.columns], "d.text")


def _links(cells: DataFrame) -> DataFrame:
    """Confirmed links ``a, b`` between classes that share a cell (``leader, block, part``)."""
    return (cells.select("leader", "block", "part", "set_id", "known", "text")
            .groupBy("leader", "block", "part").applyInArrow(_confirm, "a long, b long"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` of the group and ``kept`` tells
    whether this is that document. A null text, or one without words, has no
    shingles and is linked with nothing. Repeated rows of one ``doc_id`` are one
    document, kept or not together; a row with a null ``doc_id`` stays, and is
    in no group. An empty table gives an empty result.
    """
    keyed = _keyed(documents)
    sketches = stored(keyed.mapInArrow(_sketch, _SKETCH), "sketches")
    classes = stored(sketches.where("set_id is not null").groupBy("set_id")
                     .agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "signature")).alias("first"))
                     .select("set_id", "first.*"), "classes")
    parts = stored(_parts(stored(bucket_members(classes), "buckets")), "parts")
    compared = stored(_with_texts(_with_leaders(parts), classes, keyed), "compared")
    links = stored(_links(compared), "confirmed")
    groups = connected_components(links)
    members, rest = _unconnected(parts, groups)
    rest = stored(rest, "rest")
    if not rest.isEmpty():
        texts = compared.where((F.col("parts") > 1) & (F.col("part") == _own_part())).select("leader", "set_id", "text")
        groups = connected_components(links.unionByName(_links(_across_parts(members, rest).join(texts, ["leader", "set_id"]))))
    groups = groups.withColumnRenamed("node", "set_id")
    rows = sketches.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    least = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id"))
    return rows.join(least, "component", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one left of each group, all columns as they were."""
    dropped = stored(near_duplicate_groups(documents).where("not kept").select("doc_id").distinct(), "dropped")
    return documents.join(dropped, "doc_id", "left_anti")
