"""Mixing, sharding, licence scans and language identification against plain versions, on rows made up for the test."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from loglens.llm import language_id, license_scan, mixing, queries, sharding
from tests.conftest import tables_folder
from tests.llm import brute


def test_copies_follow_the_inverse_distribution(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 4).alias("source"))
    rates = {"s0": 0.3, "s1": 1.0, "s2": 7.5}  # s3 is left out
    want = {}
    for doc_id, source, hashed in rows.withColumn("hashed", F.pmod(F.xxhash64(F.lit(9), "doc_id"), F.lit(1 << 53))).collect():
        if source in rates:
            copies, chance = 0, math.exp(-rates[source])
            at_most = chance
            while at_most <= hashed / 2**53:
                copies += 1
                chance *= rates[source] / copies
                at_most += chance
            want[doc_id] = copies
    mixed = mixing.replicate(rows, spark.createDataFrame(list(rates.items()), "name string, rate double"), "source", 9)
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {d: n for d, n in want.items() if n}


def _check_cuts(part: pd.DataFrame, spans: dict[str, float], first: int, shards: int) -> None:
    """A part is cut along a widest dimension, with the bytes shared out by the shards on both sides."""
    if shards == 1:
        return
    half = shards // 2
    left, right = part[part.shard < first + half], part[part.shard >= first + half]
    widths = {d: (part[d].max() - part[d].min()) / span for d, span in spans.items()}
    assert any(left[d].max() <= right[d].min() for d in spans if widths[d] >= max(widths.values()) - 1e-6)
    assert abs(left["size"].sum() - part["size"].sum() * half / shards) <= part["size"].max()
    _check_cuts(left, spans, first, half)
    _check_cuts(right, spans, first + half, shards - half)


def test_shards_are_boxes_of_equal_bytes(spark):
    rng = random.Random(4)
    table = pd.DataFrame([(k, "é" * rng.randint(0, 300), rng.randint(0, 999), rng.gauss(0, 5)) for k in range(1500)],
                         columns=["doc_id", "text", "age", "grade"])
    placed = sharding.assign_shards(spark.createDataFrame(table), ["age", "grade"], 7).toPandas()
    assert set(placed.shard) == set(range(7))
    whole = table.merge(placed, on="doc_id")
    assert (whole["size"] == whole.text.str.len() * 2 + 16).all()
    _check_cuts(whole, {d: table[d].max() - table[d].min() for d in ("age", "grade")}, 0, 7)


def test_every_row_is_written_to_its_shard_once(spark, scratch_dir):
    rows = [(k % 50 if k % 3 else None, None if k % 5 == 0 else f"text {k % 60}", k % 7, "old") for k in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, shard string")
    placed = sharding.assign_shards(documents, ["n_chars"], 4)
    folder = os.path.join(scratch_dir, "shards")
    sharding.write_shards(documents, placed, folder)
    written = spark.read.parquet(folder)
    assert Counter(tuple(r) for r in written.select("doc_id", "text", "n_chars").collect()) == Counter(r[:3] for r in rows)
    assert {r.shard for r in written.select("shard").distinct().collect()} <= set(range(4))


def test_changed_notices_are_found_by_containment(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(5000)]
    notices = {f"n{size}": " ".join(rng.sample(vocabulary, size)) for size in (9, 40, 150)}
    texts, want = {}, {}
    for k in range(150):
        name = list(notices)[k % 3]
        own = notices[name].split()
        for at in rng.sample(range(len(own)), rng.randint(0, len(own) // 12)):
            own[at] = "changed"
        around = [rng.choices(vocabulary, k=rng.randint(0, 400)) for _ in range(2)]
        texts[k] = " ".join([*around[0], *own, *around[1]])
        held = brute.shingles(notices[name])
        share = len(held & brute.shingles(texts[k])) / len(held)
        if share >= license_scan.CONTAINMENT:
            want[k, name] = share
    found = license_scan.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), notices)
    assert {(r.doc_id, r.license): r.containment for r in found.collect()} == want and 75 < len(want) < 150


def _grams(text: str) -> Counter:
    """Pairs and triples of letters, all else being spaces; runs of spaces do not count."""
    padded = "".join(c if c.isalpha() else " " for c in f" {text.lower()}  ")
    return Counter(g for n in (2, 3) for g in (padded[i:i + n] for i in range(len(padded) - 2)) if g.strip())


def test_languages_equal_those_of_exact_ngrams(spark):
    rng = random.Random(6)
    letters = {"aa": "aaaeiost", "bb": "aeeeiort", "cc": "aeiioost"}  # invented languages that differ in letter frequencies

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(letters[lang], k=rng.randint(2, 7))) for _ in range(rng.randint(3, 25)))

    labelled = [(text(lang), lang) for lang in letters for _ in range(60)]
    counts = {lang: sum((_grams(t) for t, own in labelled if own == lang), Counter()) for lang in letters}
    totals = {lang: sum(c.values()) + 0.1 * language_id.BUCKETS for lang, c in counts.items()}
    new = {k: text(rng.choice(list(letters))) for k in range(200)}
    model = language_id.train(spark.createDataFrame(labelled, "text string, lang string"))
    agreed = 0
    for r in language_id.identify(spark.createDataFrame(list(new.items()), "doc_id long, text string"), model).collect():
        fits = {lang: sum(n * math.log((counts[lang][g] + 0.1) / totals[lang]) for g, n in _grams(new[r.doc_id]).items()) for lang in letters}
        agreed += r.lang_pred == max(fits, key=fits.get)
    assert agreed >= 198  # n-grams that share a bucket may decide a close case


def test_held_out_documents_get_their_language(spark):
    folder = tables_folder("sf0.01")
    labels = queries.documents(spark, folder).where("lang is not null").select("doc_id", "lang")
    held_out = queries.language_predictions(spark, folder).where("held_out").join(labels, "doc_id")
    right = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("share")).first().share
    assert right >= 0.9


def test_language_models_count_every_text(spark):
    rows = [(f"made up {chr(97 + k % 26)}{chr(97 + k // 26 % 26)}{chr(97 + k // 676)} words", "en") for k in range(12_000)]
    labelled = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    table = np.full(language_id.BUCKETS, 0.1)
    for batch in language_id._count(iter([pa.RecordBatch.from_pydict({"text": [t for t, _ in rows], "lang": ["en"] * len(rows)})])):
        table[batch.column("bucket").to_numpy()] += batch.column("n").to_numpy()
    model = language_id.train(labelled)
    assert np.allclose(model.log_probability[:, 0], np.log(table / table.sum()))
    low, middle = np.percentile([r.fit for r in language_id.identify(labelled.withColumnRenamed("lang", "doc_id"), model).collect()], [0.1, 50])
    least = language_id.least_fits(labelled, model)["en"]
    assert abs(least - (middle - 2 * max(middle - low, language_id.LEAST_SPREAD))) < 0.01


def test_the_least_fit_counts_every_text_of_equal_fit(spark):
    schema = "doc_id string, text string, lang string"
    common = spark.createDataFrame([("en", "the cat and the dog", "en")] * 9, schema)
    rare = spark.createDataFrame([("en", text, "en") for text in ("quiz", "jazz vex")], schema)
    model = language_id.train(common.union(rare))
    middle = language_id.identify(common, model).first().fit
    lowest = min(r.fit for r in language_id.identify(rare, model).collect())
    spread = max(middle - lowest, language_id.LEAST_SPREAD)
    assert abs(language_id.least_fits(common.union(rare), model)["en"] - (middle - 2 * spread)) < 0.1
