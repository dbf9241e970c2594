"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts letter pairs and triples for each language in a fixed number of
hash buckets. The model, a matrix of log probabilities of one row a bucket and
one column a language, is broadcast; its size depends on the languages alone.
A batch of texts is scored with numpy by summing the rows of all its n-grams.

The probability of the likeliest language nears 1 for any longer text, also in a
language that the model does not know. How well a text fits is told by its mean
log-likelihood for an n-gram, which does not grow with length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.words import mix

BUCKETS = 1 << 16
UNDETERMINED = "und"
LEAST_SPREAD = 1.0  # of the mean log-likelihood, for languages with few or very similar texts
_PIECE = 1 << 18  # characters scored at once
_SLICE = 512  # rows held as Python strings at once


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # BUCKETS x languages


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, _SLICE):
            yield whole.slice(at, _SLICE)


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of (row, text) of bounded size; longer texts are scored in parts."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        text = text or ""
        for at in range(0, max(len(text), 1), _PIECE):
            part = text[at:at + _PIECE].lower()
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size >= _PIECE:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


def _ngrams(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all letter pairs and triples, and the part that each belongs to.

    Everything but letters counts as a space, so n-grams also show how words
    begin and end.
    """
    codes = np.frombuffer("".join(f" {p}  " for p in parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    lengths = np.array([len(p) + 3 for p in parts])
    owner = np.repeat(np.arange(len(parts)), lengths)
    own = np.ones(len(codes), dtype=bool)
    own[np.cumsum(lengths) - 1] = own[np.cumsum(lengths) - 2] = False
    pairs = codes[:-1] << np.uint64(21) | codes[1:]
    triples = pairs[:-1] << np.uint64(21) | codes[2:]
    buckets, owners = [], []
    for grams in (pairs, triples):
        kept = np.flatnonzero(own[:len(grams)] & (grams != 0))
        buckets.append((mix(grams[kept]) % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(owner[kept])
    return np.concatenate(buckets), np.concatenate(owners)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in _slices(batches):
        languages = batch.column("lang").to_pylist()
        for rows, parts in _pieces(batch.column("text").to_pylist()):
            buckets, owner = _ngrams(parts)
            names = np.array([languages[r] for r in rows], dtype=object)
            for name in set(names.tolist()):
                found = np.bincount(buckets[(names == name)[owner]], minlength=BUCKETS)
                counts[name] = counts.get(name, 0) + found
    for name, found in counts.items():
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(found[used])],
                                         names=["lang", "bucket", "n"])


def _labelled(documents: DataFrame) -> DataFrame:
    return documents.select("text", "lang").where("text is not null and lang is not null")


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model to the columns ``text`` and ``lang`` of all rows; those without either are left out."""
    counts = (_labelled(labelled).mapInArrow(_count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counts.column("lang").to_pylist()))
    table = np.full((BUCKETS, len(languages)), 0.1)
    place = {name: k for k, name in enumerate(languages)}
    column = np.array([place[name] for name in counts.column("lang").to_pylist()], dtype=np.int64)
    table[counts.column("bucket").to_numpy(), column] += counts.column("n").to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _score(texts: pa.Array, languages: list[str], log_probability: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The likeliest language of each text, its probability, and how well the text fits it."""
    total = np.zeros((len(texts), len(languages)))
    grams = np.zeros(len(texts), dtype=np.int64)
    for rows, parts in _pieces(texts.to_pylist()):
        buckets, owner = _ngrams(parts)
        rows = np.array(rows)
        for k in range(len(languages)):
            np.add.at(total[:, k], rows, np.bincount(owner, log_probability[buckets, k], len(parts)))
        np.add.at(grams, rows, np.bincount(owner, minlength=len(parts)))
    known = (grams > 0) & (len(languages) > 0)
    names, best = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
    fit = np.zeros(len(texts))
    if known.any():
        likely = total[known] - total[known].max(axis=1, keepdims=True)
        names[known] = np.array(languages, dtype=object)[likely.argmax(axis=1)]
        best[known] = 1 / np.exp(likely).sum(axis=1)
        fit[known] = total[known].max(axis=1) / grams[known]
    return names, best, fit


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, fit``: the likeliest language and its probability for every row.

    ``fit`` is the mean log-likelihood of the text's n-grams in that language. A
    null text or one without letters is ``und`` with score and fit 0, and so is every
    text when the model knows no language. Equally likely languages go to the
    first by name. Repeated rows get equal results.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.languages, model.log_probability))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            names, best, fit = _score(batch.column("text"), *shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(best), pa.array(fit)],
                names=["doc_id", "lang_pred", "score", "fit"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {doc_id}, lang_pred string, score double, fit double")


def least_fits(held_out: DataFrame, model: LanguageModel) -> dict[str, float]:
    """For each language the fit below which a text is not in it, from all labelled rows that the model was not trained on.

    That is twice as far below the language's median as all but one in a thousand
    texts lie in the most varied language, and ``2 * LEAST_SPREAD`` at least. Fits are
    counted to three decimals, so few numbers stand for any number of texts.
    """
    labelled = _labelled(held_out).select(F.col("lang").alias("doc_id"), "text")
    counts = (identify(labelled, model).where(F.col("doc_id") == F.col("lang_pred"))
              .groupBy("lang_pred", F.round("fit", 3).alias("fit")).agg(F.count("*").alias("n")))
    at = F.percentile("fit", [0.001, 0.5], F.col("n")).alias("at")
    fits = counts.groupBy("lang_pred").agg(at).collect()  # one row a language
    spread = max([LEAST_SPREAD, *[r["at"][1] - r["at"][0] for r in fits]])
    return {r.lang_pred: r["at"][1] - 2 * spread for r in fits}


def keep_identified(documents: DataFrame, model: LanguageModel, least_fit: dict[str, float], least_score: float = 0.5) -> DataFrame:
    """The documents whose language is recognised, all columns as they were.

    Those are texts with a score of ``least_score`` or more that fit the language
    as well as ``least_fit`` asks; a language that it does not list takes any fit.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.languages, model.log_probability))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            names, best, fit = _score(batch.column("text"), *shared.value)
            least = np.array([least_fit.get(name, -np.inf) for name in names])
            yield batch.filter(pa.array((names != UNDETERMINED) & (best >= least_score) & (fit >= least)))

    return documents.mapInArrow(keep, documents.schema)
