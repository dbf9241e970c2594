"""Column expressions for one raw line of a repository-catalog CSV export.

The export is split at every comma with no quoting: a quote character stays
inside its field, fields after the ninth are ignored, and missing or empty
fields are null. All nine fields stay text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.sources.files import CATALOG_FIELDS

# The header line of every export file.
CATALOG_HEADER = ",".join(CATALOG_FIELDS)


def catalog_fields(line: Column) -> dict[str, Column]:
    parts = F.split(line, ",")
    return {name: F.nullif(F.get(parts, i), F.lit("")) for i, name in enumerate(CATALOG_FIELDS)}


def field_count(line: Column) -> Column:
    """Number of comma-separated fields: commas + 1 (an empty line has one)."""
    return (F.length(line) - F.length(F.translate(line, ",", "")) + F.lit(1)).cast("int")
