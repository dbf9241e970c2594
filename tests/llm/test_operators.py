"""Training-text operators against plain Python versions, on rows made up for the test."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglens.llm import (decontamination, language_id, license_scan, line_dedup, mixing, near_duplicates, private_data,
                         quality_rules, sharding, token_files)
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, copy string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeimnorst", k=rng.randint(2, 9))) for _ in range(400)]
    base = [rng.choices(vocabulary, k=rng.randint(30, 200)) for _ in range(30)]
    texts = [" ".join(w) for w in base]
    for words in base[:10]:  # copies with more and more changes
        for changes in (0, 1, 2, 5):
            copy = list(words)
            for at in rng.sample(range(len(copy)), changes):
                copy[at] = "CHANGED"
            texts.append("\n".join([" ".join(copy[:20]), " ".join(copy[20:])]))
    notice = "Please read the Terms  "
    texts += [f"{notice}\n{' '.join(rng.choices(vocabulary, k=9))}\n{notice.upper()}" for _ in range(6)]
    # Invented personal data, and matches that must fail.
    texts += ["Mail ann@example.org, a@b.c%d@e.f or call +49 (30) 1234567-8. é 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111111111111112",
              None, "", " \n\t\n", "one", "one two three", "x" * 5000, "a b " * 3000, "1 " * 400, "Été là-bas, ÇA va? 東京",
              "H\u0331efa AH\u0331. T\u0308an J\u030can, W\u030aX THE \u00c9T\u0323\u0308E I\u0307I"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The columns kept and copy have names that operators give to results.
    rows = [(d, t, ["en", None][d % 2], f"s{d % 3}" if d % 7 else None, d % 5, "k", "c") for d, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def test_private_data(documents, empty, texts):
    found = private_data.find_private_data(documents).select("doc_id", F.filter("spans", lambda s: s["kind"] < 4).alias("spans"))
    assert {d: [(s.start, s.kind, s.end) for s in v[0]] for d, v in by_id(found, "spans").items()} == {
        d: brute.private_spans(t) for d, t in texts.items()}
    assert private_data.find_private_data(empty).count() == 0


def test_private_data_in_long_texts(spark):
    # Made-up numbers and addresses: 1 MB without a valid match, and 100,000 valid ones.
    texts = {1: "12, " * 250_000, 2: " ".join(f"u{k}@example.org" for k in range(100_000)), 3: "1.2.3.4 " * 700}
    found = by_id(private_data.find_private_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string")), "spans")
    assert {d: [(s.start, s.kind, s.end) for s in v[0]] for d, v in found.items()} == {d: brute.private_spans(t) for d, t in texts.items()}


def test_a_phone_number_of_single_digits_is_found(spark):
    text = "call +4  9  3  0  1  2  3  4  5  6 now"  # a made-up number
    found = private_data.find_private_data(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert [(s.start, s.kind, s.end) for s in by_id(found, "spans")[1][0]] == brute.private_spans(text) != []


def test_a_word_that_stands_only_beside_one_address_is_removed(spark):
    # An invented person; every text differs.
    rows = [(k, f"note {'abcdefgh'[k] * 5} from Quillon ann@example.org") for k in range(6)] + [
        (10 + k, f"note from somebody {k}") for k in range(30)] + [(50, "Ask Quillon about it")]
    clean = by_id(private_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")), "text")
    assert clean[50] == ("Ask [term] about it",)
    assert clean[0][0].endswith("[term] [email]") and clean[11] == ("note from somebody 1",)


def test_a_name_is_removed_wherever_it_stands_in_the_documents_of_an_address(spark):
    # Invented people; every text differs.
    rows = [(k, f"{'abcdefgh'[k] * 5} ann@example.org, Quillon wrote") for k in range(6)] + [
        (10 + k, f"Kim wrote {'and so on ' * 20} {'abcdefgh'[k] * 3} kk@example.org") for k in range(6)] + [
        (20 + k, f"somebody wrote and so on {k}") for k in range(60)] + [(90, "Ask Quillon or Kim")]
    clean = by_id(private_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")), "text")
    assert clean[90] == ("Ask [term] or [term]",) and clean[20] == ("somebody wrote and so on 0",)


def test_common_lines(spark, documents, empty, texts):
    kept = line_dedup.drop_common_lines(documents, line_dedup.LineRuns(spark, 3))
    assert by_id(kept, "n_lines", "n_dropped", "text") == dict(zip(texts, brute.drop_lines(list(texts.values()), 3)))
    assert line_dedup.drop_common_lines(empty, line_dedup.LineRuns(spark, 3)).count() == 0


def test_runs_of_batches_add_up(spark, documents):
    runs = line_dedup.LineRuns(spark, 3)
    for k in range(5):
        runs.add(line_dedup.hashed_lines(documents.where(F.col("doc_id") % 5 == k)))
    assert [len(level) for level in runs.levels] == [1, 1]
    whole = line_dedup.LineRuns(spark, 3)
    whole.add(line_dedup.hashed_lines(documents))
    assert sorted(runs.common().collect()) == sorted(whole.common().collect())


def test_quality(documents, empty, texts):
    ledger = quality_rules.quality_ledger(documents)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert by_id(ledger, *columns) == {d: brute.quality(t) for d, t in texts.items()}
    lost = {r.rule: r for r in quality_rules.ablation(ledger, "basic").collect()}
    kept = quality_rules.apply_policy(ledger, "basic").where("kept").count()
    both = len(texts) - kept - lost["few_words"].only - lost["repeated_words"].only
    assert lost["few_words"].failed == lost["few_words"].only + both
    assert quality_rules.quality_ledger(empty).count() == 0


def test_rules_hold_for_very_long_texts(spark, empty):
    schema = quality_rules.quality_ledger(empty).drop("failed").schema
    row = {"doc_id": 1, "n_words": 50_000_000, "word_chars": 300_000_000, "n_repeat_words": 30_000_000}  # a made-up measurement
    measured = spark.createDataFrame([tuple(row.get(f.name, 0) for f in schema)], schema)
    assert quality_rules.with_failures(measured).first().failed == 1 << list(quality_rules.RULES).index("repeated_words")


def test_near_duplicates(documents, empty, texts):
    want = brute.near_groups(texts)
    rows = near_duplicates.near_duplicate_groups(documents)
    assert by_id(rows, "component_id", "kept") == {d: (g, g == d) for d, g in want.items()}
    left = near_duplicates.drop_near_duplicates(documents)
    assert left.columns == documents.columns and set(by_id(left)) == set(want.values())
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_large_groups_are_compared_in_blocks(documents, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    assert {d: v[0] for d, v in by_id(near_duplicates.near_duplicate_groups(documents), "component_id").items()} == brute.near_groups(texts)


def test_a_chain_of_copies_is_found_across_parts(spark, monkeypatch):
    """Each text of the chain is close to its neighbours alone, so most are not linked with their leader."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    words = [f"w{i}" for i in range(300)]
    texts = {k: " ".join([f"new{i}" for i in range(12 * k)] + words[12 * k:]) for k in range(20)}
    chain = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {d: v[0] for d, v in by_id(near_duplicates.near_duplicate_groups(chain), "component_id").items()}
    assert got == brute.near_groups(texts) == dict.fromkeys(texts, 0)


def test_texts_are_fetched_once_for_all_comparisons(spark, monkeypatch):
    """Copies too far from their leader are compared across parts, without reading the table again."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    rng = random.Random(5)
    texts = {}
    for k in range(40):
        words = [f"w{i}" for i in range(250)]
        for _ in range(k % 10):
            words[rng.randrange(250)] = f"x{rng.random()}"
        texts[k] = " ".join(words)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = "doc_id long, text string"
    copies = spark.createDataFrame(list(texts.items()), schema).mapInArrow(counted, schema)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(copies).collect()}
    assert got == brute.near_groups(texts)
    assert read.value == 2 * len(texts)  # once for the signatures, once for the texts


def test_texts_compared_grow_with_the_group_not_its_square(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2000)
    sets = spark.range(1000).select(F.lit(0).cast("long").alias("leader"), F.col("id").alias("set_id"), F.lit(100).alias("n_shingles"))
    parts = near_duplicates._parts(sets)
    assert near_duplicates._with_leaders(parts).count() == 999 + 100
    linked = sets.select(F.col("set_id").alias("node"), F.lit(0).cast("long").alias("component"))
    members, rest = near_duplicates._unconnected(parts, linked.where("node != 7"))
    assert [r.set_id for r in rest.collect()] == [7]
    assert near_duplicates._across_parts(members, rest).count() == 999 + 100


def test_benchmark_hits(spark, documents, empty, texts):
    words = texts[0].split()
    items = {1: " ".join(words[5:25]), 2: "One, two THREE", 3: None, 4: "...", 5: " ".join(words[:9]), 6: " ".join(words[8:25])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    hits = {d: (n, hit, list(found)) for d, (n, hit, found) in by_id(
        decontamination.benchmark_hits(documents, benchmark), "n_words", "n_hit", "items").items()}
    assert hits == {d: brute.benchmark_hits(t, items) for d, t in texts.items()}
    assert decontamination.drop_contaminated(documents, benchmark).count() == sum(not v[1] for v in hits.values())
    assert decontamination.benchmark_hits(empty, benchmark).count() == 0
    assert decontamination.drop_contaminated(documents, benchmark.limit(0)).count() == len(texts)


def test_language(spark, documents, empty):
    english, german = "the cat and the dog with that house ", "der hund und die katze mit dem haus "
    rows = [(english * k, "en") for k in range(1, 9)] + [(german * k, "de") for k in range(1, 9)] + [(None, "en"), ("x", None)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    new = [(1, "THE HOUSE and that dog"), (2, "Das Haus und der Hund mit"), (3, None), (4, "12 + 3"), (5, german * 9000)]
    got = by_id(language_id.identify(spark.createDataFrame(new, "doc_id long, text string"), model), "lang_pred", "score")
    assert [got[k][0] for k in range(1, 6)] == ["en", "de", "und", "und", "de"]
    assert got[3][1] == 0 and 0.5 < got[1][1] <= 1
    untrained = language_id.train(empty)
    assert {v[0] for v in by_id(language_id.identify(documents, untrained), "lang_pred").values()} == {"und"}


def test_texts_in_unknown_languages_are_dropped(spark):
    rng = random.Random(3)
    words = {"en": "the cat and dog with that house is in our garden where they sleep all day".split(),
             "de": "der hund und die katze mit dem haus sind in unserem garten wo sie den ganzen tag schlafen".split()}
    rows = [(k, " ".join(rng.choices(words[lang], k=rng.randint(5, 60))), lang) for k, lang in enumerate(["en", "de"] * 100)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(labelled.where("doc_id < 120"))
    least = language_id.least_fits(labelled.where("doc_id >= 120"), model)
    foreign = [(1000, "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw", "en"),
               (1001, "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan", "en"),
               (1002, "Все люди рождаются свободными и равными в своем достоинстве и правах", "en"),
               (1003, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=300)), "de")]  # made-up gibberish
    kept = language_id.keep_identified(labelled.union(spark.createDataFrame(foreign, labelled.schema)), model, least)
    assert set(by_id(kept)) == set(range(200))


def test_packing():
    ids = np.random.default_rng(1).integers(0, 5000, 1000).astype(np.uint32)
    for bits in (13, 16, 17, 32):
        packed = token_files.pack(ids, bits)
        assert len(packed) == -(-1000 * bits // 8)
        assert (token_files.unpack(packed, bits, 333, 200) == ids[333:533]).all()


def test_token_files(spark, documents, texts, scratch_dir):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = os.path.join(scratch_dir, "tokens")
    token_files.write_token_files(documents, folder, file, end_id=2)
    read = token_files.read_token_files(spark, folder, "crc", pa.int64(), lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
    tokenizer, want, start = Tokenizer.from_file(file), {}, 0
    for d, text in sorted(texts.items()):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want[d] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert by_id(read, "start", "n_tokens", "crc") == want


def test_shards(documents, empty, texts):
    placed = sharding.assign_shards(documents, ["lang", "source", "n_chars"], 5).toPandas()
    assert sorted(placed.doc_id) == sorted(texts)
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert sharding.assign_shards(empty, ["lang", "n_chars"], 5).count() == 0


def test_shards_of_equal_rows_are_equal(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"), F.lit(1).alias("n_chars"))
    sizes = sharding.assign_shards(rows, ["n_chars"], 7).groupBy("shard").count().toPandas()["count"]
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 3


def test_mix(spark, documents, empty):
    rows = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"),
                                     F.when(F.col("id") % 10 > 0, "big").alias("source"))
    mixed = mixing.replicate(rows, mixing.flattened_rates(rows, "source", 0.0), "source", 1)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(9500 < counts[s] < 10500 for s in ("big", None))  # 18,000 and 2,000 before
    rare = [r["count"] for r in mixed.where("source is null").groupBy("doc_id").count().collect()]
    assert abs(np.var(rare + [0] * (2000 - len(rare))) - 5) < 0.6  # a Poisson distribution's variance is its mean
    assert [r.doc_id for r in mixed.limit(50).collect()] != sorted(r.doc_id for r in mixed.limit(50).collect())
    assert mixing.replicate(documents, mixing.flattened_rates(documents, "source", 1.0), "source", 1).columns == documents.columns
    assert mixing.replicate(empty, mixing.flattened_rates(empty, "source", 0.5), "source", 1).count() == 0


def test_mix_of_a_tiny_source(spark):
    rows = spark.createDataFrame([(1, "a", 5, 6), (2, "b", 5, 6)], "doc_id long, source string, _order int, _copies int")
    rates = spark.createDataFrame([("a", 40_000.0), ("b", 0.0)], "name string, rate double")
    mixed = mixing.replicate(rows, rates, "source", 1)
    assert mixed.columns == [*rows.columns, "copy"]
    assert abs(mixed.where("_order = 5 and _copies = 6").count() - 40_000) < 1200 and mixed.where("doc_id = 2").count() == 0


def test_licenses(spark, empty):
    header = license_scan.NOTICES["Apache-2.0/header"]
    rows = [(1, "a b c d e f " * 50 + "released UNDER the mit license. " + "g h i " * 40), (2, "Released under the new license."),
            (3, f"/* {header.replace('compliance', 'accordance')} */"), (4, None), (5, "")]
    found = {(r.doc_id, r.license): r for r in license_scan.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string"), license_scan.NOTICES).collect()}
    assert (1, "MIT") in found and found[1, "MIT"].first_word == 300 and found[1, "MIT"].last_word == 304
    assert 0.75 <= found[3, "Apache-2.0/header"].containment < 1
    assert {d for d, _ in found} == {1, 3}
    assert license_scan.scan_licenses(empty, license_scan.NOTICES).count() == 0


def test_similar_licenses_are_told_apart(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
              "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    conditions = "in the documentation and/or other materials provided with the distribution. "
    texts = {
        "GPL-2.0": header.format("General", 2), "GPL-3.0": header.format("General", 3), "AGPL-3.0": header.format("Affero General", 3),
        "LGPL-2.1": header.format("Lesser General", "2.1"), "LGPL-3.0": header.format("Lesser General", 3), "": header.format("General", 9),
        "GPL-2.0 GPL-3.0": header.format("General", 2) + " " + header.format("General", 3).replace("either", "any"),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "ISC": "Licensed under the ISC license", "EPL-2.0": "Available under the Eclipse Public License 2.0", "CC-BY-4.0": "Licensed under CC BY 4.0.",
        "CC-BY-SA-3.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
        "CC0-1.0": "CC0 1.0 Universal", "Unlicense": "This is free and unencumbered software released into the public domain.",
        "LicenseRef-All-Rights-Reserved": "(c) Somebody. All rights reserved.", "MIT": "SPDX-License-Identifier: MIT",
        "BSD-2-Clause": conditions + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
        "BSD-3-Clause": conditions + "3. Neither the name of the copyright holder nor the names of its contributors may be used",
    }
    rows = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    found = {k: set() for k in range(len(texts))}
    for r in license_scan.scan_licenses(rows, license_scan.NOTICES).collect():
        found[r.doc_id].add(r.license.partition("/")[0])
    assert [" ".join(sorted(v)) for v in found.values()] == list(texts)
