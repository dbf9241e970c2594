"""What each stage of the corpus pipeline keeps, on documents made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def _sentences(rng: random.Random, words: list[str], n: int = 120) -> str:
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def stage_results(spark, tmp_path_factory):
    """The documents, and the ids that each stage keeps of those kept before."""
    rng = random.Random(11)
    english = "the and that with house garden water people between through another morning little weather".split()
    german = "der und nicht haus garten wasser leute zwischen durch morgen kleine wetter straße schön".split()
    docs = [(k, _sentences(rng, english if k % 2 else german), "en" if k % 2 else "de", "big" if k < 150 else "small")
            for k in range(200)]
    passage = _sentences(rng, english, 30)
    docs += [(1000, docs[3][1] + " morning", "en", "big"), (1001, docs[3][1], None, "small"),  # copies of document 3
             (1002, f"{_sentences(rng, english)} {passage} {_sentences(rng, english)}", "en", "big"),
             (1003, "żółć gęślą jaźń " * 40, None, "big"), (1004, None, None, None), (1005, "", "en", "big"), (1006, "12 + 3", "en", "big")]
    folder = str(tmp_path_factory.mktemp("tables"))
    table = spark.createDataFrame(docs, SCHEMA)
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept, current = {}, table
    for name, stage in corpus_pipeline.STAGES:
        current = corpus_pipeline.stored(stage(spark, current, folder), "stage")
        kept[name] = current
    return table, kept


def _ids(df) -> Counter:
    return Counter(r.doc_id for r in df.select("doc_id").collect())


def test_each_stage_keeps_the_right_documents(stage_results):
    table, kept = stage_results
    languages, copies, benchmark, mixed, tokens = (_ids(df) for df in kept.values())
    assert _ids(table) - languages == Counter([1003, 1004, 1005, 1006])
    assert languages - copies == Counter([1000, 1001])
    assert copies - benchmark == Counter([1002])
    assert set(mixed) <= set(benchmark) and sum(mixed.values()) > 100
    assert tokens == mixed
    assert all(df.columns == table.columns for df in list(kept.values())[:-1])


def test_small_sources_gain_in_the_mix(stage_results):
    before, after = (Counter(r.source for r in list(stage_results[1].values())[k].select("source").collect()) for k in (2, 3))
    assert after["small"] / after["big"] > before["small"] / before["big"]
