"""Ranked lexical search by scanning documents for the terms of all search items at once.

There is no index of the documents. The distinct terms of the items go into one
Aho-Corasick automaton, each with a guard for the term's borders on both sides, so
that one pass over a text counts every term in it. A term leads on to the items that
hold it. The first pass counts in how many documents each term occurs, and the
second scores the documents and keeps the best of each task for each item.

Items whose terms do not fit into one automaton of bounded size are searched in
blocks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.storage import stored

BLOCK_TERMS = 200_000  # expected terms of the items searched in one pass
_CELLS = 1 << 21  # scores held at once: documents times items

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # ASCII digits and letters, and every other character beyond ASCII

# Bytes of a text as the automaton reads them: A-Z in lower case, and a space for all that parts terms.
_READ = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

_DOCUMENTS, _TERMS = -1, -2  # rows of the counts that are no terms


def terms_of(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, _UPPER, _UPPER.lower()), F.lit(TERM), F.lit(0))


@dataclass(frozen=True)
class ItemTerms:
    """The terms of a block of items. ``owners`` and ``times`` list, term by term, the items that hold it and how often."""

    terms: list[str]
    first: np.ndarray  # where each term's items start, one more at the end
    owners: np.ndarray
    times: np.ndarray
    items: pa.Array

    @classmethod
    def of(cls, rows: pa.Table) -> ItemTerms:
        """From rows ``item_id, term, times``."""
        rows = rows.combine_chunks().sort_by("term")
        items, terms = rows.column("item_id").combine_chunks().dictionary_encode(), rows.column("term").to_pylist()
        new = [k for k, term in enumerate(terms) if k == 0 or terms[k - 1] != term]
        return cls([terms[k] for k in new], np.array([*new, len(terms)]), items.indices.to_numpy().astype(np.int64),
                   rows.column("times").to_numpy(), items.dictionary)


class _Scanner:
    """Counts the terms of a block in texts."""

    def __init__(self, terms: list[str]):
        self.automaton = ahocorasick.Automaton()
        for k, term in enumerate(terms):
            self.automaton.add_word(f" {term} ", k)
        self.automaton.make_automaton()

    def count(self, text: str | None) -> tuple[int, Counter]:
        """The number of all terms in the text, and that of each term of the block."""
        data = (text or "").encode().translate(_READ)
        return len(data.split()), Counter(map(itemgetter(1), self.automaton.iter(f" {data.decode()} ")))


def _count_documents(shared):
    """``term, n``: the documents that hold each term, of those with any term, and the terms in all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, found = _Scanner(shared.value.terms), Counter()
        for batch in batches:
            for text in batch.column("text"):
                n, counts = scanner.count(text.as_py())
                found.update(counts.keys())
                found[_DOCUMENTS] += n > 0
                found[_TERMS] += n
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], names=["term", "n"])
    return run


class _Best:
    """The ``k`` best documents of each item so far, equal scores by ascending id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, dtype=np.int64)
        self.items = self.scores = self.docs = np.empty(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        row, item = np.nonzero(scores >= self.least)
        items, scores = np.append(self.items, item), np.append(self.scores, scores[row, item])
        docs = np.append(self.docs, docs[row])
        order = np.lexsort((docs, -scores, items))
        items = items[order]
        place = np.arange(len(items)) - np.searchsorted(items, items)
        order = order[place < self.k]
        self.items, self.scores, self.docs = items[place < self.k], scores[order], docs[order]
        last = place == self.k - 1
        self.least[items[last]] = scores[order][(place == self.k - 1)[place < self.k]]


def _score(shared, weights, documents: int, terms: int, k: int):
    """``item, doc_id, score``: the best documents of the task for each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, scanner = shared.value, _Scanner(shared.value.terms)
        own = np.array(weights.value, dtype=np.int64)
        best, rows = _Best(len(block.items), k), max(1, min(512, _CELLS // len(block.items)))
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                place, term, value = [], [], []
                for row, text in enumerate(batch.column("text")):
                    n, counts = scanner.count(text.as_py())
                    length = 12 * (75 + 25 * n * documents // terms) if terms else 0
                    place += [row] * len(counts)
                    term += counts.keys()
                    value += [10 ** 9 * tf // (1000 * tf + length) for tf in counts.values()]
                place, term = np.array(place, np.int64), np.array(term, np.int64)
                value = np.array(value, np.int64) * own[term]
                # One entry for each item that holds the term.
                sizes = block.first[term + 1] - block.first[term]
                entry = np.arange(sizes.sum()) + np.repeat(block.first[term] - np.cumsum(sizes) + sizes, sizes)
                scores = np.zeros(batch.num_rows * len(block.items), dtype=np.int64)
                np.add.at(scores, np.repeat(place, sizes) * len(block.items) + block.owners[entry],
                          np.repeat(value, sizes) * block.times[entry])
                doc_ids = batch.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy()
                best.add(scores.reshape(batch.num_rows, -1), doc_ids)
        yield pa.RecordBatch.from_arrays(
            [block.items.take(pa.array(best.items)), pa.array(best.docs, mask=best.docs == _NO_ID), pa.array(best.scores)],
            names=["item_id", "doc_id", "score"])
    return run


_NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which comes after all others


def _search(spark: SparkSession, documents: DataFrame, block: ItemTerms, item_type: str, k: int) -> DataFrame:
    shared = spark.sparkContext.broadcast(block)
    counts = dict(documents.select("text").mapInArrow(_count_documents(shared), "term long, n long")
                  .groupBy("term").agg(F.sum("n")).toArrow().to_pandas().itertuples(index=False))  # one row a term of the block
    n_documents, n_terms = int(counts.get(_DOCUMENTS, 0)), int(counts.get(_TERMS, 0))
    weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(counts.get(t, 0)) + 1))) for t in range(len(block.terms))]
    return documents.select("doc_id", "text").mapInArrow(
        _score(shared, spark.sparkContext.broadcast(weights), n_documents, n_terms, k), f"item_id {item_type}, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each item, the best first.

    ``items`` has ``item_id`` and ``text``. A document scores for each term of the item
    that it holds, more for rare terms (by the logarithm of their share of
    documents), for repeats with diminishing gain, and in a short text; a term that
    the item repeats counts as often. Scores are whole numbers, so they do not depend
    on the order of adding.

    Equal scores go to the smaller ``doc_id``, a null one last. Repeated rows of
    documents are ranked each on its own. The texts of one ``item_id`` are one item,
    equal ones counting once. Null texts, and those without terms, hold and find
    nothing, so an item may have fewer than ``k`` rows or none.
    """
    spark = documents.sparkSession
    held = stored(items.select("item_id", "text").distinct().select("item_id", F.explode(terms_of(F.col("text"))).alias("term"))
                  .groupBy("item_id", "term").agg(F.count("*").alias("times")), "item-terms")
    blocks = -(-held.count() // BLOCK_TERMS)
    item_type = items.schema["item_id"].dataType.simpleString()
    best = spark.createDataFrame([], f"item_id {item_type}, doc_id long, score long")
    for b in range(blocks):
        rows = held.where(F.pmod(F.hash("item_id"), F.lit(blocks)) == b).toArrow()
        if rows.num_rows:
            best = best.unionByName(_search(spark, documents, ItemTerms.of(rows), item_type, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
