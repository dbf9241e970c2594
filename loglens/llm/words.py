"""Vectorised word hashing for Arrow columns of text.

Words are runs of word bytes in the UTF-8 text, with A-Z lower-cased. Each word
gets a 64-bit hash of its bytes, computed with numpy over a whole batch, so no
Python object is made for a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18  # text hashed at once; bounds memory for texts of any length

# Every byte except space, tab, newline, vertical tab, form feed, carriage return.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Digits, letters and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0"):ord("9") + 1] = True
ALPHANUMERIC[ord("a"):ord("z") + 1] = True
ALPHANUMERIC[ord("A"):ord("Z") + 1] = True
ALPHANUMERIC[0x80:] = True

BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_BYTE_VALUES = _byte_values()
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n`` at least."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, PIECE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:n]


_INVERSE = pow(BASE, -1, 1 << 64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, joined, and each text's offset; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]] if len(offsets) else data[:0], offsets - offsets[0]


def pieces(data: np.ndarray, offsets: np.ndarray, word: np.ndarray):
    """Bounds of parts of about ``PIECE_BYTES``, cut at text starts, or inside a long text at a byte that ``word`` leaves out."""
    start = 0
    while start < len(data):
        end = min(start + PIECE_BYTES, len(data))
        if end < len(data):
            whole = offsets[np.searchsorted(offsets, end, side="right") - 1]
            if whole > start:
                end = int(whole)
            else:
                stop = int(offsets[np.searchsorted(offsets, start, side="right")])
                while end < stop:
                    gap = np.flatnonzero(~word[data[end:min(end + 4096, stop)]])
                    if len(gap):
                        end += int(gap[0])
                        break
                    end = min(end + 4096, stop)
        yield start, end
        start = end


def located_words(data: np.ndarray, offsets: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``text_bytes``, in order, and where each word starts there.

    ``word`` tells for each of the 256 byte values whether it belongs to a word.
    """
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for a, b in pieces(data, offsets, word):
        part = data[a:b]
        inside = word[part]
        breaks = np.zeros(b - a + 1, dtype=bool)
        here = offsets[np.searchsorted(offsets, a):np.searchsorted(offsets, b, side="right")] - a
        breaks[here] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | breaks[1:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | breaks[1:-1]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _power_table(BASE, b - a), out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * _power_table(_INVERSE, b - a)[s]))
        starts.append(s + a)
    return np.concatenate(hashes), np.concatenate(starts)


def word_hashes(column: pa.Array, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (one more at the end)."""
    data, offsets = text_bytes(column)
    hashes, starts = located_words(data, offsets, word)
    return hashes, np.searchsorted(starts, offsets)


def window_hashes(hashes: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and the index of each run's first word."""
    if len(hashes) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + hashes[k:k + len(total)]
    counts = np.diff(firsts)
    room = np.repeat(firsts[1:], counts)[:len(total)] - np.arange(len(total)) >= n
    at = np.flatnonzero(room)
    return mix(total[at] + np.uint64(n)), at


def shingle_sets(column: pa.Array, word: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's ``n``-word shingles, joined, and each text's offset.

    A text of fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    hashes, firsts = word_hashes(column, word)
    counts = np.diff(firsts)
    values, at = window_hashes(hashes, firsts, n)
    owner = np.repeat(np.arange(len(counts)), counts)[at]
    short = (counts > 0) & (counts < n)
    if short.any():
        parts, owners = [values], [owner]
        for size in range(1, n):
            these = np.flatnonzero(counts == size)
            total = np.zeros(len(these), dtype=np.uint64)
            for k in range(size):
                total = total * np.uint64(BASE) + hashes[firsts[these] + k]
            parts.append(mix(total + np.uint64(size)))
            owners.append(these)
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        values, owner = np.concatenate(parts)[order], owner[order]
    bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]
