"""Column expressions that turn one raw delimited line into typed fields.

Every function here builds a Spark ``Column`` from built-in expressions only, so
parsing runs inside whole-stage code generation on the executors and never
round-trips through Python.

The splitting rules are those of the line-oriented exports this library reads:

* a line is split on a delimiter (a comma, or a run of whitespace);
* empty fields at the end of a line are dropped, so ``20,NAME,`` has two fields;
* empty fields at the start or in the middle are kept;
* a line that is empty after dropping trailing delimiters has no fields at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trimming removes every code point from U+0000 to U+0020 at both ends of a field.
EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# A whole field that is a decimal integer with an optional sign, e.g. "+50", "007", "-3".
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A whole field that is a decimal number, optionally in exponent form, e.g. "2.15e1", ".5", "7.".
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A date written as YYYY-MM-DD; it must also name a real calendar day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# The two characters backslash and N mark a missing date.
NULL_MARKER = "\\N"

COMMA = ","
WHITESPACE = r"\s+"


def split_fields(line: Column | str, delimiter: str) -> Column:
    """Split ``line`` on the regular expression ``delimiter``, dropping trailing empty fields.

    Returns ``ARRAY<STRING>``; an empty or delimiter-only line gives an empty array and a
    null line gives null.
    """
    line = F.col(line) if isinstance(line, str) else line
    unit = delimiter if len(delimiter) == 1 else f"(?:{delimiter})"
    stripped = F.regexp_replace(line, f"{unit}+\\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, delimiter, -1)
    )


def comma_fields(line: Column | str) -> Column:
    """Fields of a comma-separated line; quotes are ordinary characters."""
    return split_fields(line, COMMA)


def whitespace_fields(line: Column | str) -> Column:
    """Fields of a line separated by runs of spaces, tabs or other whitespace.

    A run of whitespace is one separator, so at most one trailing empty field can appear; it is
    dropped after the split, which is cheaper than stripping the line with a second pattern.
    """
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(line, WHITESPACE, -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position``-th element of ``fields``, or null when the line is shorter."""
    return F.get(fields, position - 1)


def trim_controls(value: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends (``F.trim`` only removes spaces)."""
    return F.regexp_replace(value, EDGE_CONTROLS, "")


def strict_integer(value: Column, type_name: str = "int", what: str = "value") -> Column:
    """Parse a decimal integer; a non-null value that is not one fails the job.

    ``type_name`` is ``"int"`` or ``"bigint"``. Out-of-range numbers fail as well. The check
    does not depend on the session's ANSI setting.
    """
    parsed = value.try_cast(type_name)
    return (
        F.when(value.isNull(), F.lit(None).cast(type_name))
        .when(value.rlike(INTEGER_PATTERN) & parsed.isNotNull(), parsed)
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{what} is not a {type_name} integer: '"), value, F.lit("'")))
            .cast(type_name)
        )
    )


def lenient_double(value: Column) -> Column:
    """Parse a decimal or exponent-form number as a double; anything else gives null."""
    return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double"))


def is_valid_number(value: Column) -> Column:
    """True when ``value`` parses under :func:`lenient_double`."""
    return F.coalesce(value.rlike(DECIMAL_PATTERN), F.lit(False))


def marker_to_null(value: Column, marker: str = NULL_MARKER) -> Column:
    """Null when ``value`` is exactly ``marker`` (by default backslash-N), else the value."""
    return F.when(value != F.lit(marker), value)


def iso_day(value: Column) -> Column:
    """``DATE`` for a ``YYYY-MM-DD`` string naming a real day, else null."""
    return F.when(value.rlike(ISO_DATE_PATTERN), value.try_cast("date"))
