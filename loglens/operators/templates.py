"""The patterns behind free-text messages, mined from word frequencies.

A word that many records of a stage have at the same place is part of the message's
pattern. All others, and all words with digits or slashes, are values that the
program filled in.

Most messages differ in such values alone. So records are first reduced to their
shapes, with the certain values masked, in one pass over the log. Word frequencies and
templates are then worked out on the shapes, of which there are far fewer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize

VALUE = "<*>"
MIN_SHARE = "0.001"


def message_shapes(records: DataFrame) -> DataFrame:
    """``retrieval_stage, shape`` with counts and times; a shape is the list of words, certain values masked.

    ``records`` has ``retrieval_stage, rest, timestamp`` and ``is_new``.
    """
    words = F.filter(F.split(F.coalesce("rest", F.lit("")), " +"), lambda w: w != "")
    shape = F.transform(words, lambda w: F.when(w.rlike("[0-9/]"), F.lit(VALUE)).otherwise(w))
    return (records.groupBy("retrieval_stage", shape.alias("shape"))
            .agg(F.count_if(~F.col("is_new")).alias("n_before"), F.count_if("is_new").alias("n_new"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def message_templates(records: DataFrame, min_share: str = MIN_SHARE) -> DataFrame:
    """``retrieval_stage, template``, its records before and in the new load, and when it was first and last seen.

    A word stays in the template if at least ``min_share`` of the stage's records
    have it at that place, case-sensitive. A null message is an empty one, and has
    the empty template.
    """
    shapes = materialize(message_shapes(records), "message-shapes")
    n = F.col("n_before") + F.col("n_new")
    totals = shapes.groupBy("retrieval_stage").agg(F.sum(n).alias("total"))
    placed = shapes.select("retrieval_stage", "shape", n.alias("n"), F.posexplode("shape").alias("place", "word"))
    fixed = (placed.where(F.col("word") != VALUE).groupBy("retrieval_stage", "place", "word").agg(F.sum("n").alias("n"))
             .join(totals, "retrieval_stage").where(F.col("n") >= F.col("total") * F.lit(Decimal(min_share)))
             .select("retrieval_stage", "place", "word", F.lit(True).alias("fixed")))
    word = F.when(F.col("fixed"), F.col("word")).otherwise(F.lit(VALUE))
    written = F.sort_array(F.collect_list(F.struct("place", word.alias("word"))))
    templates = (placed.join(fixed, ["retrieval_stage", "place", "word"], "left").groupBy("retrieval_stage", "shape")
                 .agg(F.array_join(F.transform(written, lambda w: w["word"]), " ").alias("template")))
    return (shapes.join(templates, ["retrieval_stage", "shape"], "left")
            .groupBy("retrieval_stage", F.coalesce("template", F.lit("")).alias("template"))
            .agg(F.sum("n_before").alias("n_before"), F.sum("n_new").alias("n_new"),
                 F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))
