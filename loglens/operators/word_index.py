"""Search for records by the words of their messages, through a stored index.

The index has two tables. ``words`` lists the record ids of each word, in folders by a
hash of the word and sorted by it, so a search reads little more than the entries of its
own words. ``records`` holds the records in folders by ranges of ids, of which a search
opens only those with a hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDERS = 256
_RANGE_BITS = 26  # ids in a folder of records
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # ASCII letters and digits, and all characters beyond ASCII
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RECORD = "line_id long, timestamp timestamp_ntz, download_id int, retrieval_stage string, rest string"


def message_words(text: Column) -> Column:
    """The distinct words of a text, A-Z in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, _UPPER, _UPPER.lower()), F.lit(_WORD), F.lit(0)))


def _folder(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def write_word_index(records: DataFrame, path: str) -> None:
    """Store ``records``, one row per ``line_id``, and the index of all words in their ``rest``."""
    words = records.select(F.explode(message_words(F.col("rest"))).alias("word"), "line_id").withColumn("folder", _folder(F.col("word")))
    words.hint("rebalance", "folder").sortWithinPartitions("folder", "word", "line_id").write.partitionBy("folder").parquet(f"{path}/words")
    ranged = records.select("line_id", "timestamp", "download_id", "retrieval_stage", "rest",
                            F.shiftright("line_id", _RANGE_BITS).alias("ids"))
    ranged.hint("rebalance", "ids").sortWithinPartitions("ids", "line_id").write.partitionBy("ids").parquet(f"{path}/records")


def search_messages(spark: SparkSession, path: str, *texts: str) -> DataFrame:
    """The stored records whose message holds every word of ``texts``, whole and in any order.

    Case of A-Z is ignored. A word that occurs nowhere gives no rows, and neither do
    texts without a word.
    """
    row = spark.range(1).select(message_words(F.lit(" ".join(texts))).alias("words")).first()
    wanted = row.words
    folders = [r.folder for r in spark.createDataFrame([(w,) for w in wanted], "word string").select(_folder(F.col("word")).alias("folder")).collect()]
    entries = spark.read.schema("word string, line_id long, folder int").parquet(f"{path}/words").where(
        F.col("folder").isin(folders) & F.col("word").isin(wanted))
    hits = (entries.groupBy("line_id").agg(F.count("*").alias("n")).where(F.col("n") == len(wanted))
            .select("line_id", F.shiftright("line_id", _RANGE_BITS).alias("ids")))
    records = spark.read.schema(f"{_RECORD}, ids long").parquet(f"{path}/records")
    return records.join(hits, ["ids", "line_id"], "left_semi").drop("ids")
