"""Column expressions for the crawler log line layout.

A line reads ``LEVEL, TIMESTAMP, ghtorrent-ID -- STAGE: MESSAGE``, e.g.::

    WARN, 2030-06-03T14:05:09+00:00, ghtorrent-17 -- api_client.rb: Failed request. ...

The whole line must fit (a match after a prefix does not count). A line that
fits is a record only when its timestamp, with the six-character offset cut
off, is a real local date-time and its client id is a decimal number that fits
a signed 32-bit int. The offset is discarded, not applied, so the record keeps
the wall-clock time as written.

Everything here is a built-in Spark expression, evaluated inside whole-stage
code generation: one regular expression decides validity and the fields are
then cut out with a plain split on spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions. \S is any character but space, tab, CR, LF, FF, VT;
# \z anchors at the very end, so a trailing line terminator does not fit.
LAYOUT_PATTERN = r"^(\S+), (\S+), ghtorrent-(\S+) -- (\S+): (.*)\z"

# The same layout with the timestamp and the id spelled out: the local
# date-time yyyy-MM-ddTHH:mm[:ss[.fraction]], then six offset characters; the
# id is ASCII digits. A line fits this pattern exactly when it fits the layout
# and its timestamp and id have the right shape.
TYPED_LAYOUT_PATTERN = (
    r"^\S+, \d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?\S{6}, "
    r"ghtorrent-\d+ -- \S+: .*\z"
)

CLIENT_PREFIX = "ghtorrent-"
OFFSET_LENGTH = 6

RECORD_COLUMNS = ["line_id", "debug_level", "timestamp", "download_id",
                  "retrieval_stage", "rest"]


def fits_layout(line: Column) -> Column:
    """True when the whole line fits the layout pattern (types not checked)."""
    return line.rlike(LAYOUT_PATTERN)


def parse_fields(line: Column) -> dict[str, Column]:
    """Typed fields of a line, keyed by record column name.

    In a line that fits the typed layout the first three tokens hold no
    space, so the first ``", "`` ends the level, the second ends the
    timestamp, the first ``" -- "`` follows the id and the first ``": "`` ends
    the stage; the message is everything after that. Each field is cut out by
    searching the UTF-8 bytes for those separators, with no regular
    expression and no array. ``timestamp`` and ``download_id`` are null when
    the text is not a real date-time or not a 32-bit number. Values are
    meaningful only for lines where :func:`fits_typed_layout` holds.
    """
    stamp = F.substring_index(F.substring_index(line, ", ", 2), ", ", -1)
    stamp_text = F.substring(stamp, F.lit(1), F.length(stamp) - F.lit(OFFSET_LENGTH))
    client_text = F.substring_index(F.substring_index(line, " -- ", 1), CLIENT_PREFIX, -1)
    return {
        "debug_level": F.substring_index(line, ", ", 1),
        "timestamp": stamp_text.try_cast("timestamp_ntz"),
        "download_id": client_text.try_cast("int"),
        "retrieval_stage": F.substring_index(F.substring_index(line, ": ", 1), " -- ", -1),
        "rest": F.substring(line, F.instr(line, ": ") + F.lit(2), F.length(line)),
    }


def offset_seconds(line: Column) -> Column:
    """The written UTC offset of a line's timestamp (``+05:30`` -> 19800), or null.

    Records keep the wall-clock time with the offset cut off; this recovers
    the offset itself where the six characters read ``+HH:MM`` or ``-HH:MM``.
    """
    stamp = F.substring_index(F.substring_index(line, ", ", 2), ", ", -1)
    offset = F.substring(stamp, F.lit(-OFFSET_LENGTH), F.lit(OFFSET_LENGTH))
    shape_ok = offset.rlike(r"^[+-]\d\d:\d\d$")
    magnitude = (F.substring(offset, F.lit(2), F.lit(2)).try_cast("int") * F.lit(3600)
                 + F.substring(offset, F.lit(5), F.lit(2)).try_cast("int") * F.lit(60))
    signed = F.when(F.substring(offset, F.lit(1), F.lit(1)) == F.lit("-"), -magnitude).otherwise(magnitude)
    return F.when(shape_ok, signed)


def fits_typed_layout(line: Column) -> Column:
    return line.rlike(TYPED_LAYOUT_PATTERN)
