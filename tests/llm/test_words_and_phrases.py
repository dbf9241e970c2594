"""Byte-level tokens, lexical search and collocations against plain versions, on rows made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from loglens.llm import byte_bpe, collocations, lexical_search
from tests.llm import brute
from tests.llm.test_operators import SCHEMA, _texts, by_id


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(d, t, ["en", None][d % 2], "s", d % 5, "k", "c") for d, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(rank_file):
    with open(rank_file, "rb") as f:
        return byte_bpe.read_ranks(f.read())


def _random_texts(n):
    rng = random.Random(2)
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "aab", "etaoin ", "  \n\t'stre!?.12é東京　\xa0\x1c\x85", "01234567890"]
    return ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 60))) for _ in range(n)]


def test_tokens_equal_those_of_tiktoken_and_decode_to_the_text(spark, documents, texts, rank_file, ranks):
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.TextEncoder(ranks)
    for text in _random_texts(5000):
        assert encoder.encode(text) == np.array(known.encode_ordinary(text), "<u4").tobytes()
    got = by_id(byte_bpe.decode_documents(byte_bpe.encode_documents(documents, rank_file), rank_file), "n_tokens", "ids", "data")
    want = {d: known.encode_ordinary(t or "") for d, t in texts.items()}
    assert {d: (n, bytes(ids), bytes(data)) for d, (n, ids, data) in got.items()} == {
        d: (len(ids), np.array(ids, "<u4").tobytes(), (texts[d] or "").encode()) for d, ids in want.items()}
    empty = byte_bpe.encode_documents(spark.createDataFrame([], SCHEMA), rank_file)
    assert byte_bpe.decode_documents(empty, rank_file).count() == 0


def test_long_texts_are_encoded_in_parts(ranks, monkeypatch):
    whole = byte_bpe.TextEncoder(ranks).encode("one  two\n three" * 50)
    monkeypatch.setattr(byte_bpe, "_PART", 7)
    assert byte_bpe.TextEncoder(ranks).encode("one  two\n three" * 50) == whole


def test_tokens_follow_appends_and_edits(ranks):
    rng, vocabulary = random.Random(3), byte_bpe.BytePairVocabulary(ranks)
    for text in _random_texts(300):
        data = (text * 9).encode()
        piece = byte_bpe.PrefixEncoding(vocabulary, data[:len(data) // 3])
        piece.append(data[len(data) // 3:])
        start = rng.randint(0, len(data))
        end = min(len(data), start + rng.randint(0, 5))
        piece.replace(start, end, b"hello"[:rng.randint(0, 5)])
        fresh = byte_bpe.PrefixEncoding(vocabulary, piece.data)
        assert piece.last == fresh.last
        cut = rng.randint(0, len(piece.data))
        assert piece.ids(cut) == byte_bpe.PrefixEncoding(vocabulary, piece.data[:cut]).ids()
    words = byte_bpe.PrefixEncoding(vocabulary, b"lorem ipsum " * 1000)
    assert words.replace(100, 101, b"xy") < 1000  # prefixes far behind the edit stay


def test_a_vocabulary_must_hold_all_bytes():
    with pytest.raises(ValueError):
        byte_bpe.BytePairVocabulary({b"a": 0})


def test_search(spark, documents, texts, monkeypatch):
    words = texts[0].split()
    items = {1: " ".join(words[:9] + words[:3]), 2: "One, two THREE", 3: None, 4: "...", 5: "ÇA va a-b-b", 6: "nowhereatall"}
    rows = spark.createDataFrame([*items.items(), (2, items[2])], "item_id long, text string")  # one row twice
    want = brute.search(texts, items, 5)
    assert sorted(map(tuple, lexical_search.search(documents, rows, 5).collect())) == want
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 4)  # several passes
    monkeypatch.setattr(lexical_search, "_CELLS", 9)
    assert sorted(map(tuple, lexical_search.search(documents, rows, 5).collect())) == want
    assert lexical_search.search(documents.limit(0), rows, 5).count() == 0
    assert lexical_search.search(documents, rows.limit(0), 5).count() == 0


def test_search_ranks_rows_with_equal_or_missing_ids(spark):
    rows = spark.createDataFrame([(None, "red fox"), (7, "red fox"), (7, "red fox"), (3, "blue")], "doc_id long, text string")
    item = spark.createDataFrame([("q", "fox")], "item_id string, text string")
    assert [(r.rank, r.doc_id) for r in sorted(lexical_search.search(rows, item, 9).collect())] == [(1, 7), (2, 7), (3, None)]


@pytest.mark.parametrize("limit, at_least", [(3, 2), (40, 2), (1000, 3)])
def test_collocations(spark, documents, texts, limit, at_least):
    rows = [(t, ["en", None][d % 2]) for d, t in texts.items()]
    assert sorted(map(tuple, collocations.collocations(documents, limit, at_least).collect())) == brute.collocations(rows, limit, at_least)


def test_full_bitmaps_change_no_count(spark, texts, monkeypatch):
    monkeypatch.setattr(collocations, "MOST_BITS", 64)
    monkeypatch.setattr(collocations, "_COUNTED_AT_ONCE", 100)
    rows = [(t, "en") for t in texts.values()]
    found = collocations.collocations(spark.createDataFrame(rows, "text string, lang string"), 20, 2)
    assert sorted(map(tuple, found.collect())) == brute.collocations(rows, 20, 2)


def test_no_phrases(spark):
    rows = spark.createDataFrame([(None, "en"), ("", None), ("a b", "en")], "text string, lang string")
    assert collocations.collocations(rows, 5).count() == 0
    assert collocations.collocations(rows.limit(0), 5).count() == 0
