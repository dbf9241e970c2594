"""Benchmark passages in documents, found by winnowing.

The hashes of all 5-word runs of a text are winnowed: of every 6 in a row only
the least is kept. A passage of 10 words holds 6 such runs, so any 10 words that
a document shares with a benchmark item give both the same fingerprint. Shared
fingerprints are then extended to all 10-word windows around them, and those are
matched by hash. Items of fewer words are one window of their own length, for
which documents keep every run of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import stored
from loglens.llm.words import ALPHANUMERIC, window_hashes, word_hashes

WINDOW = 10
RUN = 5
_SLICE = 512  # rows hashed at once


def _fingerprints(hashes: np.ndarray, firsts: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed hashes of all texts, with the text's index, in order of the texts."""
    runs = np.zeros(len(hashes), dtype=np.uint64)
    values, at = window_hashes(hashes, firsts, RUN)
    runs[at] = values
    _, starts = window_hashes(hashes, firsts, WINDOW)
    least = runs[starts]
    for k in range(1, WINDOW - RUN + 1):
        least = np.minimum(least, runs[starts + k])
    owner = np.searchsorted(firsts, starts, side="right") - 1
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    found, owners = [least[new]], [owner[new]]
    for n in lengths:
        values, at = window_hashes(hashes, firsts, n)
        found.append(values)
        owners.append(np.searchsorted(firsts, at, side="right") - 1)
    order = np.argsort(np.concatenate(owners), kind="stable")
    return np.concatenate(found)[order], np.concatenate(owners)[order]


def _print_documents(lengths: tuple[int, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(k, _SLICE)
                hashes, firsts = word_hashes(batch.column("text"), ALPHANUMERIC)
                found, owner = _fingerprints(hashes, firsts, lengths)
                ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(firsts).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view(np.int64)))],
                    names=["doc_id", "text_key", "n_words", "prints"])
    return run


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's windows with the fingerprint that leads to each of them."""
    for batch in batches:
        hashes, firsts = word_hashes(batch.column("text"), ALPHANUMERIC)
        counts = np.diff(firsts)
        for n in range(1, WINDOW + 1):
            values, at = window_hashes(hashes, firsts, n)
            owner = np.searchsorted(firsts, at, side="right") - 1
            if n < WINDOW:
                these = counts[owner] == n
                values, owner = values[these], owner[these]
                prints = values
            else:
                runs = np.zeros(len(hashes), dtype=np.uint64)
                inner, place = window_hashes(hashes, firsts, RUN)
                runs[place] = inner
                prints = runs[at]
                for k in range(1, WINDOW - RUN + 1):
                    prints = np.minimum(prints, runs[at + k])
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(owner)), pa.array(np.full(len(owner), n, np.int32)),
                 pa.array(prints.view(np.int64)), pa.array(values.view(np.int64))],
                names=["item_id", "length", "print", "window"])


def _extend(lengths: tuple[int, ...]):
    """The windows of each text around its matched fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(k, _SLICE)
                hashes, firsts = word_hashes(batch.column("text"), ALPHANUMERIC)
                matched = np.unique(batch.column("matched").flatten().to_numpy()).view(np.uint64)
                runs, at = window_hashes(hashes, firsts, RUN)
                near = np.zeros(len(hashes) + WINDOW, dtype=bool)
                for back in range(WINDOW - RUN + 1):
                    near[np.maximum(at[np.isin(runs, matched)] - back, 0)] = True
                for n in (*lengths, WINDOW):
                    values, at = window_hashes(hashes, firsts, n)
                    these = near[at] if n == WINDOW else np.isin(values, matched)
                    values, at = values[these], at[these]
                    owner = np.searchsorted(firsts, at, side="right") - 1
                    rows = pa.array(owner)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                         pa.array(at - firsts[owner]), pa.array(np.full(len(at), n, np.int32)),
                         pa.array(values.view(np.int64))],
                        names=["doc_id", "text_key", "at", "length", "window"])
    return run


def _same_row(a: str, b: str):
    return ((F.col(f"{a}.text_key") == F.col(f"{b}.text_key"))
            & F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_words, n_hit, items`` for every row of ``documents``.

    ``n_hit`` counts the words inside any benchmark window and ``items`` lists
    the ids of the items found, as sorted strings. A null text has no words, and
    an item without words matches nothing. Repeated rows get equal results, and
    items that share a window are all listed.
    """
    windows = stored(benchmark.select("item_id", "text").mapInArrow(
        _item_windows, f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, length int, print long, window long")
        .distinct(), "benchmark-windows")
    lengths = tuple(sorted(r.length for r in windows.where(f"length < {WINDOW}").select("length").distinct().collect()))
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    prints = stored(keyed.mapInArrow(
        _print_documents(lengths), "doc_id long, text_key long, n_words long, prints array<long>"), "fingerprints")
    candidates = stored(
        prints.select("doc_id", "text_key", F.explode("prints").alias("print"))
        .join(windows.select("print").distinct(), "print", "left_semi")
        .groupBy("doc_id", "text_key").agg(F.collect_set("print").alias("matched")), "candidates")
    around = (keyed.alias("d").join(candidates.alias("c").hint("shuffle_hash"), _same_row("d", "c"))
              .select("d.*", "c.matched").mapInArrow(
                  _extend(lengths), "doc_id long, text_key long, at long, length int, window long"))
    spans = F.aggregate(
        F.sort_array("spans"), F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, s: F.struct(
            F.greatest(seen["end"], s["at"] + s["length"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), s["at"] + s["length"] - F.greatest(seen["end"], s["at"]))).alias("n")),
        lambda seen: seen["n"])
    hits = (around.join(windows.select("item_id", "length", "window"), ["length", "window"])
            .groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("at", "length")).alias("spans"),
                 F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
            .select("doc_id", "text_key", spans.alias("n_hit"), "items"))
    return prints.alias("p").join(hits.alias("h"), _same_row("p", "h"), "left").select(
        "p.doc_id", "p.text_key", "p.n_words", F.coalesce("h.n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("h.items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, all columns as they were."""
    found = stored(benchmark_hits(documents, benchmark).where("n_hit > 0").select("doc_id", "text_key").distinct(), "contaminated")
    same = (F.xxhash64("d.text") == F.col("f.text_key")) & F.col("d.doc_id").eqNullSafe(F.col("f.doc_id"))
    return documents.alias("d").join(found.alias("f"), same, "left_anti")
