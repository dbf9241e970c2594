"""Byte-level BPE by dynamic programming over prefixes.

A text is cut into pieces by a split pattern, and merges never cross a piece. In
a piece, the last token of the encoding of every prefix is unique: it is the one
token ending there that may follow the last token of what comes before it. So a
table of one token for each prefix holds the encodings of all prefixes. Adding
bytes at the end adds entries and changes none, and after an edit only the entries
near it differ, up to where the old ones fit again.

Two tokens may stand next to each other if merging their bytes from scratch never
joins across their border. That depends on the tokens' edges alone: the smaller
tokens that stood at the border while each of the two was being merged.
"""

from __future__ import annotations

import base64
import math
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# How texts are cut before merging: English endings, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPLIT = regex.compile(SPLIT_PATTERN)
_CUT = re.compile(r" (?=\S)")  # a space before anything but white space always starts a piece
_PART = 1 << 20  # characters cut at once
_KNOWN = 300_000  # chunks between spaces whose ids are remembered, in each of two generations
_PAIRS = 1 << 20  # pairs of tokens remembered
_ROWS = 256  # rows of a result batch


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """The vocabulary in a file of lines ``token in base64, rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class BytePairVocabulary:
    """The tokens of a vocabulary, and which of them may follow which."""

    def __init__(self, ranks: dict[bytes, int]):
        """``ranks`` numbers the tokens in the order of merging and holds every single byte."""
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the vocabulary lacks the bytes {missing}")
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # For each token its edges, from the whole token down to one byte, with the rank of the merge that ends each.
        self._left: dict[bytes, list[tuple[bytes, float]]] = {}
        self._right: dict[bytes, list[tuple[bytes, float]]] = {}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._endings = ahocorasick.Automaton()
        for token in sorted(ranks, key=ranks.__getitem__):
            if self._add(token):
                self._endings.add_word(token.decode("latin-1"), (len(token), ranks[token]))
        self._endings.make_automaton()

    def _add(self, token: bytes) -> bool:
        """Find the edges of a token; false if its bytes never merge into it."""
        rank = self.ranks[token]
        if len(token) == 1:
            self._left[token] = self._right[token] = [(token, math.inf)]
            return True
        for k in range(1, len(token)):
            a, b = token[:k], token[k:]
            if a in self._right and b in self._left and not self._joins(a, b, rank):
                self._left[token] = [(token, math.inf), (a, rank), *self._left[a][1:]]
                self._right[token] = [(token, math.inf), (b, rank), *self._right[b][1:]]
                return True
        return False

    def _joins(self, a: bytes, b: bytes, before: float = math.inf) -> bool:
        """Whether a merge of a rank below ``before`` joins the end of ``a`` with the start of ``b``."""
        for right, right_until in self._right[a]:
            for left, left_until in self._left[b]:
                rank = self.ranks.get(right + left, math.inf)
                # Of equal merges the leftmost comes first.
                if rank < right_until and rank <= left_until and rank < before:
                    return True
        return False

    def _may_follow(self, pair: tuple[int, int]) -> bool:
        if len(self._pairs) >= _PAIRS:
            self._pairs.clear()
        found = self._pairs[pair] = not self._joins(self.tokens[pair[0]], self.tokens[pair[1]])
        return found

    def extend(self, last: array, data: bytes) -> None:
        """Add to ``last``, the last tokens of the shorter prefixes of ``data``, those of all longer ones."""
        start, done, pairs = max(0, len(last) - self.longest), len(last), self._pairs
        for end, (length, token) in self._endings.iter(data[start:].decode("latin-1")):
            if start + end == done:
                before = done - length
                if before >= 0:
                    pair = last[before], token
                    fits = pairs.get(pair)
                    if not (self._may_follow(pair) if fits is None else fits):
                        continue
                last.append(token)
                done += 1

    def tokens_of(self, last: array, end: int) -> list[int]:
        """The encoding of the first ``end`` bytes, read backwards from the last tokens of their prefixes."""
        out = []
        while end > 0:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]


class PrefixEncoding:
    """The tokens of one piece for all its prefixes, kept up to date while the piece changes."""

    def __init__(self, vocabulary: BytePairVocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", array("I")
        self.append(data)

    def append(self, more: bytes) -> None:
        self.data += more
        self.vocabulary.extend(self.last, self.data)

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in the place of bytes ``start`` to ``end``; returns how many prefixes were encoded again."""
        old, shift, reach = self.last, len(new) - (end - start), self.vocabulary.longest
        self.data = self.data[:start] + new + self.data[end:]
        self.last, at = old[:start], start + len(new)
        while at < len(self.data):
            at = min(at + reach, len(self.data))
            self.vocabulary.extend(self.last, self.data[:at])
            if self.last[-reach:] == old[max(0, at - shift - reach):at - shift] and at - reach >= start + len(new):
                self.last.extend(old[at - shift:])  # no later token reaches back to a prefix that differs
                return at - start
        self.vocabulary.extend(self.last, self.data)
        return len(self.last) - start

    def ids(self, end: int | None = None) -> list[int]:
        """The tokens of the piece, or of its first ``end`` bytes."""
        return self.vocabulary.tokens_of(self.last, len(self.last) if end is None else end)


class TextEncoder:
    """Encodes texts and remembers the tokens of what stands between spaces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.vocabulary = BytePairVocabulary(ranks)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        out, vocabulary = [], self.vocabulary
        for piece in _SPLIT.findall(text):
            data = piece.encode()
            rank = vocabulary.ranks.get(data)
            if rank is None:
                last = array("I")
                vocabulary.extend(last, data)
                out += vocabulary.tokens_of(last, len(last))
            else:
                out.append(rank)
        return np.array(out, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """All ids of the text, each as four bytes, lowest first."""
        out, at, first = [], 0, True
        while at <= len(text):
            cut = _CUT.search(text, at + _PART)
            end = cut.start() if cut else len(text)
            chunks = _CUT.split(text[at:end])
            if first:  # the only chunk without a space before it
                out.append(self._encode(chunks.pop(0)))
            if len(self.known) > _KNOWN:
                self.known, self.older = {}, self.known
            for new in set(chunks).difference(self.known):
                self.known[new] = self.older.get(new) or self._encode(" " + new)
            out.extend(map(self.known.__getitem__, chunks))
            at, first = end + 1, False
        return b"".join(out)


_encoders: dict[int, TextEncoder] = {}


def _encoder(lines: bytes) -> TextEncoder:
    """One encoder for each vocabulary and Python worker."""
    key = hash(lines)
    if key not in _encoders:
        _encoders[key] = TextEncoder(read_ranks(lines))
    return _encoders[key]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row: the whole text's token ids, each as four bytes, lowest first.

    Strings of special tokens are ordinary text. A null or empty text has no
    tokens, and repeated rows get equal results.
    """
    with open(rank_file, "rb") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in _slices(batches):
            ids = [encoder.encode(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "n_tokens", "ids"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The rows of ``encode_documents`` with ``data``: the bytes that their ids stand for."""
    with open(rank_file, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(shared.value).items()}
        for batch in _slices(batches):
            data = [b"".join(map(tokens.__getitem__, np.frombuffer(ids.as_py(), "<u4").tolist())) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], names=[*batch.schema.names, "data"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("data", T.BinaryType())]))
