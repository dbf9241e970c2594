"""Column expressions over the free-text message (``rest``) of a record.

* repository: ``owner/name`` found by position in a request URL
* short name: the ``name`` half, the key of the catalog join
* failure tests: by prefix and by substring, both case-sensitive
* access key: the key quoted in a failed request
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FAILED = "Failed"
ACCESS = "Access"


# Up to the sixth piece of a message split at '/' and '?': three pieces, the
# piece 'repos', then pieces five and six, where the lookahead asks for some
# text other than '/' and '?' after the fifth separator (so that a sixth piece
# survives when trailing separators are removed).
_REPO_PREFIX = r"^[^/?]*[/?][^/?]*[/?][^/?]*[/?]repos[/?][^/?]*[/?](?=[/?]*[^/?])[^/?]*"
_NAMED_REPO = r"^[^/?]*[/?][^/?]*[/?][^/?]*[/?]repos[/?]([^/?]*[/?][^/?]*)"


def repo_from_message(rest: Column) -> Column:
    """``owner/name`` from the request URL in a message, or null.

    Trailing ``/`` and ``?`` characters are removed, the remainder is split at
    every ``/`` and ``?``; with at least six pieces and the fourth equal to
    ``repos`` the repository is pieces five and six joined by ``/``. The host
    is not checked and nothing is trimmed, so text after the name sticks to it
    (``.../repos/o/n, Remaining: 5`` gives ``o/n, Remaining: 5``).

    One anchored match finds the first six pieces (null when there are fewer
    or the fourth is not ``repos``), and the last two of them are the
    repository. Messages without ``repos`` skip the match.
    """
    prefix = F.regexp_substr(rest, F.lit(_REPO_PREFIX))
    repo = F.substring_index(F.translate(prefix, "?", "/"), "/", -2)
    return F.when(rest.contains("repos"), repo)


def names_repo(rest: Column, short: bool = False) -> Column:
    """Whether a message names a repository; with ``short``, one with a short name."""
    pattern = _REPO_PREFIX + "(?<=[^/?])" if short else _REPO_PREFIX
    return F.coalesce(rest.contains("repos") & rest.rlike(pattern), F.lit(False))


def named_repo(rest: Column) -> Column:
    """The repository of a message that :func:`names_repo` accepts, by one match.

    Filtering with that test first, instead of on this column, keeps Spark from
    running the extraction in the scan's filter as well.
    """
    return F.translate(F.regexp_extract(rest, _NAMED_REPO, 1), "?", "/")


def short_name(repo: Column) -> Column:
    """Text after the ``/`` of ``owner/name``; null when that is empty."""
    return F.nullif(F.substring_index(repo, "/", -1), F.lit(""))


def failed_prefix(rest: Column) -> Column:
    """Message starts with the six characters ``Failed`` (case-sensitive)."""
    return F.coalesce(rest.startswith(FAILED), F.lit(False))


def failed_anywhere(rest: Column) -> Column:
    """Message contains ``Failed`` at any position (case-sensitive)."""
    return F.coalesce(rest.contains(FAILED), F.lit(False))


def names_access_key(rest: Column) -> Column:
    """A failed request that quotes an access key."""
    return failed_prefix(rest) & F.coalesce(rest.contains(ACCESS), F.lit(False))


def access_key(rest: Column) -> Column:
    """The access key quoted in a message.

    Take the first comma-separated piece containing ``Access``, drop trailing
    spaces and keep the text after its last space (the whole piece if it has
    none). ``Access: 1a2b`` gives ``1a2b``; an empty key (``Access: , IP``)
    gives ``Access:``; a URL containing ``Access`` becomes the key itself.

    ``Access`` holds no comma, so the first piece containing it is the piece
    around its first occurrence; it is cut out with string functions rather
    than an array split.
    """
    at = F.instr(rest, ACCESS)
    before = F.substring(rest, F.lit(1), at - F.lit(1))
    after = F.substring(rest, at, F.length(rest))
    piece = F.concat(F.substring_index(before, ",", -1), F.substring_index(after, ",", 1))
    return F.substring_index(F.rtrim(piece), " ", -1)
