"""Removing all records about deleted repositories from a log history, for good.

A record is about a repository if its message holds ``owner/name`` as a whole,
in a URL or not, A-Z and a-z being equal. The words on both sides of each slash
of a message are looked up among those of the deleted repositories, so only the
few messages that agree there are searched for the full name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.messages import repo_from_message
from loglens.operators.history import merge_into_history
from loglens.session import materialize

# The words next to a slash: back to a space, '/' or '?', and on to a space, ',', '/' or '?'.
# It matches from the start of a word only, so that long words take linear time.
_BESIDE_SLASH = "(?<![^ /?])([^ /?]*+)/(?=([^ ,/?]*+))"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _slash_words(text: Column) -> Column:
    """``before`` and ``after`` for each slash of ``text``."""
    before, after = (F.regexp_extract_all(text, F.lit(_BESIDE_SLASH), F.lit(k)) for k in (1, 2))
    return F.arrays_zip(before.alias("before"), after.alias("after"))


def deleted_repos(current: DataFrame) -> DataFrame:
    """``repo`` (lower case) of each repository that the current catalog flags as deleted.

    Rows whose URL names no repository, or one with an empty owner or name, are left out.
    """
    return (current.where("deleted = '1'").select(_lower(repo_from_message(F.col("url"))).alias("repo"))
            .where(~F.col("repo").startswith("/") & ~F.col("repo").endswith("/")).distinct())


def without_repos(records: DataFrame, repos: DataFrame) -> DataFrame:
    """``records`` less those about one of ``repos``; a null or empty message is kept.

    ``records`` has one row per ``line_id``.
    """
    # ``lower`` makes equal whatever A-Z and a-z make equal, and is much quicker; the search below is exact.
    # The outer form works out the words once, where the inner one does so in a filter as well.
    wanted = repos.select("repo", F.inline(_slash_words(F.lower("repo"))))
    suspects = materialize(records.where(F.col("rest").contains("/")).select("line_id", F.inline_outer(_slash_words(F.lower("rest"))))
                           .join(wanted, ["before", "after"]).select("line_id", "repo").distinct(), "suspects")
    quoted = F.concat(F.lit("\\Q"), F.col("repo"), F.lit("\\E"))  # in lower case it holds no \\E itself
    about = (records.select("line_id", "rest").join(suspects, "line_id")
             .where(F.regexp_like(_lower(F.col("rest")), F.concat(F.lit("(?:^|[ /])"), quoted, F.lit("(?:\\z|[ ,/?])")))))
    purged = materialize(about.select("line_id").distinct(), "purged-ids")
    return records.join(purged, "line_id", "left_anti").select(records.columns)


def merge_without_repos(spark: SparkSession, history_path: str, records: DataFrame, repos: DataFrame) -> None:
    """Append the records that a purged history lacks, but none about ``repos``."""
    merge_into_history(spark, history_path, without_repos(records, repos))
