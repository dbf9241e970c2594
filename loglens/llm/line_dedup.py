"""Removal of lines that many documents share, such as menus and notices.

How many documents hold each line is kept in runs: Parquet tables of line
hashes in sorted order. Each batch of documents is compared with the runs: lines that
enough documents hold already are settled, and only the others are counted into a run
of the batch. When a level has ``RUNS_A_LEVEL`` runs they are merged into one of the
next level. So a line reaches few runs, and a new batch never rewrites all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.storage import shared_folder, stored

RUNS_A_LEVEL = 4
BATCHES = 5  # in which a table is added
_SPACE = b" \t\n\v\f\r"


def _line_hash(line: bytes) -> bytes | None:
    """128 bits of the line without case (A-Z) and outer white space; null if nothing is left."""
    key = line.lower().strip(_SPACE)
    return xxhash.xxh3_128_digest(key) if key else None


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [list({_line_hash(x) for x in (t.as_py() or "").encode().split(b"\n")} - {None}) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(lines, pa.list_(pa.binary()))],
            names=["doc_id", "text_key", "lines"])


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")


def hashed_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, lines``: the distinct line hashes of each document, stored."""
    return stored(_keyed(documents).mapInArrow(_hash_lines, "doc_id long, text_key long, lines array<binary>"), "lines")


class LineRuns:
    """Document counts of lines, as sorted runs in levels."""

    def __init__(self, spark: SparkSession, min_documents: int, levels: list[list[str]] | None = None):
        """A line is common in ``min_documents`` documents. ``levels`` holds the folders of earlier runs, newest level first."""
        self.spark, self.min_documents, self.levels = spark, min_documents, levels or []

    def _write(self, counts: DataFrame, level: int) -> None:
        folder = shared_folder(self.spark, f"line-run-{level}")
        counts.orderBy("line").write.parquet(folder)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(folder)

    def _counts(self, folders: list[str]) -> DataFrame:
        runs = [self.spark.read.schema("line binary, documents long").parquet(f) for f in folders]
        return reduce(DataFrame.unionByName, runs)

    def add(self, lines: DataFrame) -> None:
        """Add the run of a batch (from ``hashed_lines``), without lines known to be common, and merge full levels."""
        counts = lines.select(F.explode("lines").alias("line")).groupBy("line").agg(F.count("*").alias("documents"))
        if self.levels:
            counts = counts.join(self.common().hint("merge"), "line", "left_anti")
        self._write(counts, 0)
        level = 0
        while level < len(self.levels) and len(self.levels[level]) >= RUNS_A_LEVEL:
            merged = self._counts(self.levels[level]).groupBy("line").agg(F.sum("documents").alias("documents"))
            self._write(merged, level + 1)
            self.levels[level] = []
            level += 1

    def common(self) -> DataFrame:
        """The hashes of lines in at least ``min_documents`` documents of all batches."""
        folders = [f for level in self.levels for f in level]
        counts = self._counts(folders)
        if len(folders) > 1:
            counts = counts.groupBy("line").agg(F.sum("documents").alias("documents"))
        return counts.where(F.col("documents") >= self.min_documents).select("line")


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_lines, n_dropped = [], [], []
        for text, common in zip(batch.column("text"), batch.column("common").to_pylist()):
            text = text.as_py() or ""
            n = text.count("\n") + 1
            if common:
                common = set(common)
                kept = [x for x in text.encode().split(b"\n") if _line_hash(x) not in common]
                text = b"\n".join(kept).decode()
                n_dropped.append(n - len(kept))
            else:
                n_dropped.append(0)
            texts.append(text)
            n_lines.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(texts, pa.string())],
            names=["doc_id", "n_lines", "n_dropped", "text"])


def drop_common_lines(documents: DataFrame, runs: LineRuns, batches: int = BATCHES) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` with the lines gone that are common in ``runs``.

    Adds the documents to ``runs`` first, in ``batches``, so they count too. Every occurrence of
    such a line goes, in every document; lines of white space always stay. A null
    or empty text is one empty line. Repeated rows count as documents of their own.
    """
    lines = hashed_lines(documents)
    for k in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(batches)) == k))
    common = stored(runs.common(), "common-lines")
    found = stored(lines.select("doc_id", "text_key", F.explode("lines").alias("line")).join(common, "line")
                   .groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("common")), "found-lines")
    same = (F.col("d.text_key") == F.col("f.text_key")) & F.col("d.doc_id").eqNullSafe(F.col("f.doc_id"))
    return (_keyed(documents).alias("d").join(found.alias("f").hint("shuffle_hash"), same, "left")
            .select("d.doc_id", "d.text", "f.common")
            .mapInArrow(_drop_lines, "doc_id long, n_lines long, n_dropped long, text string"))
