"""Phrases whose words stand together more often than apart, by best-first growth.

With ``f`` for occurrences, cutting a phrase in two parts gives the score
``2,000,000 * f(phrase) / (f(first part) + f(second part))``, and the lowest cut
counts. A phrase that starts with ``q`` occurs at most ``f(q)`` times, so its cut
after the first word scores at most ``2,000,000 * f(q) / (f(first word) + f(q))``.
The end of a phrase gives a like bound with the last word.

Words and pairs are counted in full. Then a language's score to reach is set, and
only phrases with a bound that high, from their start or their end, grow by a word.
This counts every phrase that reaches the score, all its parts, and every longer
phrase around it. If too few phrases remain, the score is lowered and the frontier
grows again, until each language's list is settled or nothing is left to expand.

Which phrases may grow is told to the counting tasks by a bitmap of bounded size.
Two phrases with the same bit cost time and change no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.storage import stored
from loglens.llm.words import BASE, located_words, mix, pieces, text_bytes

LONGEST = 4
NO_LANGUAGE = "und"
MOST_BITS = 1 << 30  # of a bitmap; a larger frontier makes it less selective, not wrong
_COUNTED_AT_ONCE = 1 << 20
_FULL = 2_000_000

# A stop ends a piece of text, which no phrase crosses. Words are parted by spaces and tabs inside pieces.
_STOP = np.zeros(256, dtype=bool)
_STOP[[*b".,;:!?\n\v\f\r"]] = True
_WORD = ~_STOP
_WORD[[*b" \t"]] = False


class _Texts:
    """The words of a part of a batch: hash, run of words without a stop, language code and seed."""

    def __init__(self, part: np.ndarray, inner: np.ndarray, rows: np.ndarray, codes: np.ndarray, seeds: np.ndarray):
        self.part, self.inner = part, inner
        self.hashes, self.starts = located_words(part, np.concatenate([[0], inner, [len(part)]]), _WORD)
        breaks = _STOP[part]
        breaks[inner] = True
        self.runs = np.cumsum(breaks, dtype=np.int32)[self.starts]
        self.codes = codes[rows[np.searchsorted(inner, self.starts, side="right")]]
        self.seeds = seeds[self.codes]

    def keys(self, at: np.ndarray, n: int) -> np.ndarray:
        return _keys(self.seeds[at], [self.hashes[at + k] for k in range(n)])


def _keys(seeds: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """One hash for each language and phrase."""
    for word in words:
        seeds = seeds * np.uint64(BASE) + word
    return mix(seeds)


def _languages(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct names, each row's number among them, and a seed for each."""
    found = column.dictionary_encode()
    seeds = np.array([xxhash.xxh3_64_intdigest(name) for name in found.dictionary.to_pylist()], np.uint64)
    return found.dictionary, found.indices.to_numpy(), seeds


def _parts(batch: pa.RecordBatch, codes: np.ndarray, seeds: np.ndarray) -> Iterator[_Texts]:
    data, offsets = text_bytes(batch.column("text"))
    for a, b in pieces(data, offsets, ~_STOP):
        first, last = np.searchsorted(offsets, [a, b], side="right")
        inner = offsets[first:last] - a
        rows = np.arange(first - 1, last)
        yield _Texts(data[a:b], inner[inner < b - a], rows, codes, seeds)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, codes, seeds = _languages(batch.column("lang"))
        for t in _parts(batch, codes, seeds):
            _, at, n = np.unique(t.keys(np.arange(len(t.hashes)), 1), return_index=True, return_counts=True)
            gaps = np.union1d(np.append(np.flatnonzero(~_WORD[t.part]), len(t.part)), t.inner)
            ends = gaps[np.searchsorted(gaps, t.starts[at], side="right")]
            data = t.part.tobytes()
            text = [data[s:e].lower().decode() for s, e in zip(t.starts[at].tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(t.codes[at])), pa.array(t.hashes[at].view(np.int64)), pa.array(text, pa.string()), pa.array(n)],
                names=["lang", "word", "text", "n"])


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(64 * len(bits) - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0


def _count_phrases(n: int, frequent: Broadcast, starts: Broadcast | None = None, ends: Broadcast | None = None):
    """``lang, words, n`` of phrases of ``n`` words that are made of frequent parts and start or end with a phrase that may grow."""
    width = 1 if n == 2 else 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, codes, seeds = _languages(batch.column("lang"))
            keys, owners, words, size = [], [], [], 0

            def counted() -> pa.RecordBatch:
                _, at, times = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
                found = np.concatenate(words)[at]
                bounds = np.arange(0, found.size + 1, n, dtype=np.int32)
                return pa.RecordBatch.from_arrays(
                    [names.take(pa.array(np.concatenate(owners)[at])),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.reshape(-1).view(np.int64))), pa.array(times)],
                    names=["lang", "words", "n"])

            for t in _parts(batch, codes, seeds):
                at = np.arange(max(0, len(t.hashes) - n + 1))
                at = at[t.runs[at] == t.runs[at + n - 1]]
                for k in range(n - width + 1):
                    at = at[_has(frequent.value, t.keys(at + k, width))]
                if starts is not None:
                    at = at[_has(starts.value, t.keys(at, n - 1)) | _has(ends.value, t.keys(at + 1, n - 1))]
                keys.append(t.keys(at, n))
                owners.append(t.codes[at])
                words.append(np.stack([t.hashes[at + k] for k in range(n)], axis=1))
                size += len(at)
                if size >= _COUNTED_AT_ONCE:
                    yield counted()
                    keys, owners, words, size = [], [], [], 0
            if size:
                yield counted()
    return run


def _bitmap(phrases: DataFrame, n: int) -> Broadcast:
    """A bitmap with the bit of every phrase of ``n`` words set."""
    bits = min(MOST_BITS, max(1 << 12, 1 << (16 * phrases.count()).bit_length()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(bits // 64, np.uint64)
        for batch in batches:
            _, codes, seeds = _languages(batch.column("lang"))
            words = batch.column("words").flatten().to_numpy().view(np.uint64).reshape(-1, n)
            place = _keys(seeds[codes], list(words.T)) & np.uint64(bits - 1)
            np.bitwise_or.at(found, place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63)))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used].view(np.int64))], names=["at", "bits"])

    parts = phrases.select("lang", "words").mapInArrow(run, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    whole = np.zeros(bits // 64, np.uint64)
    whole[parts.column("at").to_numpy()] = parts.column("bits").to_numpy().view(np.uint64)
    return phrases.sparkSession.sparkContext.broadcast(whole)


def _score(count: Column, parts: Column) -> Column:
    """``_FULL * count / parts`` rounded down, exact also where the product passes 64 bits."""
    whole, parts = F.lit(_FULL).cast("decimal(7,0)") * count.cast("decimal(19,0)"), parts.cast("decimal(19,0)")
    return ((whole - whole % parts) / parts).cast("long")


def _scored(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases with the counts of all their starts and ends, and their lowest cut.

    ``shorter`` has the phrases with one word less; ``starts`` and ``ends`` list the
    counts of the parts before and after each cut. A phrase with a part that was not
    counted cannot reach the score in question, and is left out.
    """
    def part(name: str) -> DataFrame:
        return shorter.select("lang", F.col("words").alias(name), F.struct("n", "starts", "ends").alias(name + "_counts"))

    size = F.size("words") - 1
    rows = (counts.withColumn("head", F.slice("words", F.lit(1), size)).withColumn("tail", F.slice("words", F.lit(2), size))
            .join(part("head"), ["lang", "head"]).join(part("tail"), ["lang", "tail"])
            .select("lang", "words", "n", F.concat("head_counts.starts", F.array("head_counts.n")).alias("starts"),
                    F.concat(F.array("tail_counts.n"), "tail_counts.ends").alias("ends")))
    cuts = F.transform(F.arrays_zip("starts", "ends"), lambda c, k: F.struct(
        _score(F.col("n"), c["starts"] + c["ends"]).alias("score"), k.alias("cut"), c["starts"].alias("l"), c["ends"].alias("r")))
    return rows.withColumn("lowest", F.array_min(cuts))


def _may_grow(phrases: DataFrame, least: DataFrame, word: Column) -> DataFrame:
    """Phrases whose bound, by the count of their outer ``word``, is as high as the language's score to reach."""
    return phrases.join(least, "lang").where(_score(F.col("n"), F.col("n") + word) >= F.col("least"))


def _survivors(phrases: DataFrame, longer: DataFrame | None, least: DataFrame, share: int) -> DataFrame:
    """Phrases that reach the score and are not mostly part of a phrase with one word more."""
    found = phrases.join(least, "lang").where(F.col("lowest.score") >= F.col("least")).drop("least")
    if longer is None:
        return found
    size = F.size("words") - 1
    around = (longer.select("lang", F.slice("words", F.lit(1), size).alias("words"), "n")
              .unionByName(longer.select("lang", F.slice("words", F.lit(2), size).alias("words"), "n"))
              .groupBy("lang", "words").agg(F.max("n").alias("most")))
    covered = F.col("most").cast("decimal(19,0)") * 100 >= F.col("n").cast("decimal(19,0)") * share
    return found.join(around, ["lang", "words"], "left").where(~F.coalesce(covered, F.lit(False))).drop("most")


def collocations(documents: DataFrame, limit: int, min_count: int = 30, covered_percent: int = 80) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best ``limit`` phrases of 2 to 4 words of each language.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its lowest-scoring cut, and
    ``n`` all words of the language. Phrases of fewer than ``min_count`` occurrences
    are left out, and so are those that stand inside a longer one in
    ``covered_percent`` of all cases. Case of A-Z is ignored. Equal scores go to the
    more frequent phrase, then to the first by its bytes.

    A null language is ``und``; null texts have no words, repeated rows count each,
    and an empty table gives an empty result. Words are compared by 64-bit hashes.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")

    def counted(n: int, *filters: Broadcast) -> DataFrame:
        rows = texts.mapInArrow(_count_phrases(n, *filters), "lang string, words array<long>, n long")
        return stored(rows.groupBy("lang", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), f"phrases-{n}")

    words = stored(texts.mapInArrow(_count_words, "lang string, word long, text string, n long")
                   .groupBy("lang", "word", "text").agg(F.sum("n").alias("n")), "phrase-words")
    none = F.array().cast("array<long>")
    single = stored(words.where(F.col("n") >= min_count).select(
        "lang", F.array("word").alias("words"), "n", none.alias("starts"), none.alias("ends")), "frequent-words")
    pairs = stored(_scored(counted(2, _bitmap(single, 1)), single), "scored-pairs")
    frequent = _bitmap(pairs, 2)


    def reached(last: DataFrame, least: DataFrame) -> DataFrame:
        """All phrases that reach ``least`` and stay, grown from the pairs ``last``."""
        found = []
        for n in range(3, LONGEST + 1):
            starts = _bitmap(_may_grow(last, least, F.get("starts", F.lit(0))), n - 1)
            ends = _bitmap(_may_grow(last, least, F.element_at("ends", -1)), n - 1)
            counts = counted(n, frequent, starts, ends)
            found.append(_survivors(last, counts, least, covered_percent))
            last = stored(_scored(counts, last), f"scored-{n}")
        return stored(reduce(DataFrame.unionByName, [*found, _survivors(last, None, least, covered_percent)]), "survivors")

    found, place = [], 2 * limit
    by_score = Window.partitionBy("lang").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    while not pairs.isEmpty():
        # The score to reach is that of the pair at ``place``, or 0, which every phrase reaches. It is read from the
        # number of pairs with each score, of which there are a million at most.
        scores = pairs.groupBy("lang", F.col("lowest.score").alias("score")).agg(F.count("*").alias("pairs"))
        at = scores.withColumn("upto", F.sum("pairs").over(by_score)).where(F.col("upto") >= place).groupBy("lang").agg(F.max("score").alias("at"))
        least = stored(pairs.select("lang").distinct().join(at, "lang", "left")
                       .select("lang", F.coalesce("at", F.lit(0)).alias("least")), "least-scores")
        best = reached(pairs, least)
        settled = stored(least.join(best.groupBy("lang").count(), "lang", "left")
                         .where((F.col("count") >= limit) | (F.col("least") == 0)).select("lang"), "settled")
        found.append(best.join(settled, "lang", "left_semi"))
        pairs = stored(pairs.join(settled, "lang", "left_anti"), "open-pairs")
        place *= 8
    if not found:
        return spark.createDataFrame([], "lang string, rank int, phrase string, a long, l long, r long, n long, score long")
    best = reduce(DataFrame.unionByName, found)
    spelled = (best.select("lang", "words", F.posexplode("words").alias("place", "word"))
               .join(words.select("lang", "word", "text"), ["lang", "word"]).groupBy("lang", "words")
               .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "text"))), lambda w: w["text"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.join(spelled, ["lang", "words"]).join(words.groupBy("lang").agg(F.sum("n").alias("all")), "lang")
            .select("lang", "phrase", F.col("n").alias("a"), "lowest.l", "lowest.r", F.col("all").alias("n"), "lowest.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
