"""Unicode-aware text cleaning and lenient number parsing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.domain import NULL_MARKERS

# The code points with the Unicode White_Space property.
_ASCII_SPACES = (*range(0x09, 0x0E), 0x20)
_OTHER_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _ASCII_SPACES + _OTHER_SPACES))

_PLAIN_DECIMAL_PATTERN = r"\A[0-9]{1,18}+\.?+[0-9]{0,18}+\z"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER_PATTERN = r"[+-]?[0-9]++"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_field(field: Column) -> Column:
    """Apply ``strip`` to a stored column of a large table, skipping strings that start and end in visible ASCII.

    This is about ten times faster, but evaluates its argument repeatedly, so avoid it for computed expressions.
    """
    last_byte = F.substring(field.cast("binary"), -1, 1)
    return F.when(
        field.between("!", "~") & last_byte.between(b"!", b"~"), field
    ).otherwise(strip(field))


def fold(text: Column | str) -> Column:
    """Strip and lowercase a string for case-insensitive comparison."""
    return F.lower(strip(text))


def normalize_text(text: Column | str) -> Column:
    """Strip and lowercase a string, and collapse each run of whitespace to a single space."""
    return F.regexp_replace(fold(text), r"\p{IsWhite_Space}+", " ")


def non_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def is_present(cell: Column) -> Column:
    """Check whether a CSV cell is neither null nor one of ``NULL_MARKERS``. Never returns null."""
    return cell.isNotNull() & ~cell.isin(*NULL_MARKERS)


def finite_or_null(column: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column) < math.inf, column)


def is_plain_decimal(text: Column) -> Column:
    """Check for a short decimal with no padding, sign or exponent, for which a cast is equivalent to ``to_number``."""
    return text.rlike(_PLAIN_DECIMAL_PATTERN)


def to_number(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional padding, sign and exponent. Return null for anything else."""
    return F.when(
        text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast("double")
    ).otherwise(finite_or_null(_parse_number(text, _DECIMAL_PATTERN)))


def to_whole_number(text: Column) -> Column:
    """Parse an integer with optional padding and sign, as a double to avoid overflow. Return null for anything else."""
    return _parse_number(text, _INTEGER_PATTERN)


def _parse_number(text: Column, pattern: str) -> Column:
    matches = text.rlike(rf"\A\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z")
    return F.when(matches, strip(text).try_cast("double"))
