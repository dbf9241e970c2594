"""Column expressions shared by the operators."""

from loglens.functions.layout import (
    LAYOUT_PATTERN,
    RECORD_COLUMNS,
    TYPED_LAYOUT_PATTERN,
    fits_layout,
    fits_typed_layout,
    parse_fields,
)
from loglens.functions.messages import (
    access_key,
    failed_anywhere,
    failed_prefix,
    names_access_key,
    repo_from_message,
    short_name,
)
from loglens.functions.catalog_fields import CATALOG_HEADER, catalog_fields, field_count

__all__ = [
    "LAYOUT_PATTERN", "RECORD_COLUMNS", "TYPED_LAYOUT_PATTERN", "fits_layout",
    "fits_typed_layout", "parse_fields", "access_key", "failed_anywhere",
    "failed_prefix", "names_access_key", "repo_from_message", "short_name",
    "CATALOG_HEADER", "catalog_fields", "field_count",
]
