"""Column-level building blocks: field splitting, trimming and strict or lenient typing."""

from linework.functions.fields import (
    DECIMAL_PATTERN,
    EDGE_CONTROLS,
    INTEGER_PATTERN,
    ISO_DATE_PATTERN,
    NULL_MARKER,
    comma_fields,
    field,
    is_valid_number,
    iso_day,
    lenient_double,
    marker_to_null,
    split_fields,
    strict_integer,
    trim_controls,
    whitespace_fields,
)

__all__ = [
    "DECIMAL_PATTERN",
    "EDGE_CONTROLS",
    "INTEGER_PATTERN",
    "ISO_DATE_PATTERN",
    "NULL_MARKER",
    "comma_fields",
    "field",
    "is_valid_number",
    "iso_day",
    "lenient_double",
    "marker_to_null",
    "split_fields",
    "strict_integer",
    "trim_controls",
    "whitespace_fields",
]
