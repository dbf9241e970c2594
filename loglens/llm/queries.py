"""Jobs over a folder of tables: each applies one operator to the whole table ``documents``.

Every function takes the session and the folder and returns a DataFrame. Where an
operator returns texts or spans, the job condenses them to counts and digests.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (byte_bpe, collocations, decontamination, language_id, lexical_search, license_scan, line_dedup, mixing,
                         near_duplicates, private_data, quality_rules, sharding, token_files)
from loglens.llm.storage import shared_folder

TOKENIZER_FILE = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2
SEARCH_RESULTS = 20
COLLOCATIONS = 2000
COMMON_LINE_DOCUMENTS = 10
SHARDS = 40
SOURCE_POWER = 0.5
MIX_SEED = 20


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal data by kind, a digest of the pattern matches, and all spans with disclosing words."""
    kinds = F.array(*[F.lit(k) for k in private_data.KINDS])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")

    own = F.filter("spans", lambda s: s["kind"] < len(private_data.PATTERNS))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}")
              for k, name in enumerate(private_data.PATTERNS)]
    return private_data.find_private_data(documents(spark, folder)).select(
        "doc_id", *counts, F.sha2(listed(own), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and after removal of those in ten documents or more, with a digest of what stays."""
    kept = line_dedup.drop_common_lines(documents(spark, folder), line_dedup.LineRuns(spark, COMMON_LINE_DOCUMENTS))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A training mix in which each source's share of the text is flattened to its square root."""
    table = documents(spark, folder)
    return mixing.replicate(table, mixing.flattened_rates(table, "source", SOURCE_POWER), "source", MIX_SEED)


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of equal bytes that keep documents of similar language, source and length together."""
    placed = sharding.assign_shards(documents(spark, folder), ["lang", "source", "n_chars"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every common licence notice in every document, with its place."""
    return license_scan.scan_licenses(documents(spark, folder), license_scan.NOTICES)


def token_digests(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Write the token files of ``table``, read them back, and digest each document's ids."""
    folder = shared_folder(spark, "tokens")
    token_files.write_token_files(table, folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID)
    return token_files.read_token_files(spark, folder, "ids_crc32", pa.int64(),
                                        lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of each document's token ids, as read back from the files."""
    return token_digests(spark, documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the prose policy for each document."""
    ledger = quality_rules.apply_policy(quality_rules.quality_ledger(documents(spark, folder)), "prose")
    basic = F.col("failed").bitwiseAND(F.lit(quality_rules.policy_mask("basic"))) != 0
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select("doc_id", *[F.col(c).cast("long").alias(c) for c in counts], basic.alias("base_failed"), "kept", "failed")


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(documents(spark, folder))


def _held_out():
    """A quarter of the documents, by a checksum of their id, is never trained on."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def language_model(table: DataFrame) -> language_id.LanguageModel:
    return language_id.train(table.where(~_held_out()))


def language_fits(table: DataFrame, model: language_id.LanguageModel) -> dict[str, float]:
    """How well a text must fit each language, by the documents that ``language_model`` leaves out."""
    return language_id.least_fits(table.where(_held_out()), model)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language predicted for each document by a model trained on three quarters of the labelled ones."""
    table = documents(spark, folder)
    return language_id.identify(table, language_model(table)).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and which items."""
    hits = decontamination.benchmark_hits(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-level token ids, and a digest of the bytes they decode to."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = byte_bpe.encode_documents(documents(spark, folder), rank_file)
    return byte_bpe.decode_documents(encoded, rank_file).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are lexically closest to each benchmark item."""
    return lexical_search.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), SEARCH_RESULTS)


def phrase_list(spark: SparkSession, folder: str) -> DataFrame:
    """The most closely bound phrases of 2 to 4 words of each language."""
    return collocations.collocations(documents(spark, folder), COLLOCATIONS)
