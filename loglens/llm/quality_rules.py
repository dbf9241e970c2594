"""Text quality rules with a ledger of failures.

Every rule is evaluated once and leaves its measurements and one bit. A policy is
a mask of bits, so another policy, or the effect of leaving a rule out, needs the
ledger alone and not the texts. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import stored

_SPACE = r"[\x20\x09-\x0D]+"

# The rules in the order of their bits: what a failing document measures.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "capitals": "100 * n_capitals > 50 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "long_words": "word_chars > 25 * n_words",
}

# Each version of the policy and the rules that it applies.
POLICIES = {
    "basic": ("few_words", "repeated_words"),
    "prose": tuple(RULES),
}


def _bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def policy_mask(policy: str) -> int:
    """The bits of all rules that the policy applies."""
    return sum(map(_bit, POLICIES[policy]))


def _repeated_positions(pairs: Column) -> Column:
    """Sorted starts of the windows whose hash occurs more than once; ``pairs`` is sorted by hash."""
    def same(i: Column) -> Column:
        return F.get(pairs, i)["hash"]

    repeated = F.filter(F.transform(pairs, lambda p, i: F.when(
        (p["hash"] == same(i - 1)) | (p["hash"] == same(i + 1)), p["at"])), lambda at: at.isNotNull())
    return F.sort_array(repeated)


def quality_ledger(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed``, the bits of all failed rules, for every row.

    Words are what ASCII white space separates; a null text has none.
    ``n_repeat_words`` counts the words inside 3-word windows that occur more
    than once in the text, and ``n_dup_lines`` the lines with a word that equal
    an earlier one. Windows are compared by 64-bit hashes. The ledger is stored,
    so policies and filters on it never read a text again.
    """
    text = F.coalesce("text", F.lit(""))
    parts = documents.select(
        "doc_id", text.alias("text"), F.filter(F.split(text, _SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counted = parts.select(
        "doc_id", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).alias("n_symbols"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))).alias("n_capitals"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("words") > 2, F.transform(
            F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))).alias("windows"))
    # Few texts repeat a window; only those are sorted with positions.
    repeating = F.size(F.array_distinct("windows")) < F.size("windows")
    paired = counted.select("*", F.when(repeating, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).alias("pairs")).drop("windows")
    covered = F.aggregate(
        _repeated_positions(F.col("pairs")), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, at: F.struct((at + 3).alias("end"), (seen["n"] + at + 3 - F.greatest(seen["end"], at)).alias("n")),
        lambda seen: seen["n"])
    measured = paired.select("*", F.coalesce(covered, F.lit(0)).alias("n_repeat_words")).drop("pairs")
    return stored(with_failures(measured), "quality-ledger")


def with_failures(measured: DataFrame) -> DataFrame:
    """The measurements as 64-bit numbers, with ``failed``: the bits of all rules that they fail."""
    counts = measured.select("doc_id", *[F.col(c).cast("long").alias(c) for c in measured.columns if c != "doc_id"])
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return counts.select("*", sum(bits[1:], bits[0]).alias("failed"))


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger with ``kept``: whether the document passes all rules of the policy."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """``rule, failed, only``: documents that fail each rule, and those that no other rule of the policy rejects."""
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(policy))).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(_bit(r)).alias("bit")) for r in POLICIES[policy]])
    return (patterns.select("bits", "n", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only")))
