"""Strict text-to-type parsers, as JVM-side Column expressions.

Spark's own casts are lenient in ways a feed's declared types are not: they accept ``1e2`` as a decimal,
``2021`` as a timestamp, non-ASCII digits, and zone suffixes.  Each parser here first checks the
text against a strict pattern (surrounding blanks allowed), then casts with ``try_cast`` so that
out-of-range values and impossible dates (February 30, month 13) become NULL.

* integers: optional sign and ASCII digits, within the target type's range;
* decimals: optional sign, digits, optionally a point and digits, rounded half up to the scale;
* timestamps: a real ``YYYY-MM-DD`` date, optionally a space or ``T`` and ``HH:MM[:SS[.fraction]]``,
  kept to the microsecond (further digits are cut), without any time-zone shift.

A NULL input gives NULL; text that fails gives NULL too, so "present but unparseable" is
``raw.isNotNull() & parsed.isNull()``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"
TIMESTAMP_PATTERN = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\s*$"

_SPARK_TYPES = {
    "smallint": "smallint",
    "int": "int",
    "decimal": "decimal(10,2)",
    "timestamp": "timestamp_ntz",
}
_PATTERNS = {
    "smallint": INTEGER_PATTERN,
    "int": INTEGER_PATTERN,
    "decimal": DECIMAL_PATTERN,
    "timestamp": TIMESTAMP_PATTERN,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_as(c: Column | str, kind: str) -> Column:
    """Parse text as ``kind`` (smallint, int, decimal, timestamp); NULL when it does not parse.

    Spark's cast trims surrounding blanks and cuts fractions beyond microseconds itself, so after
    the pattern check the text is cast unchanged.
    """
    text = _col(c)
    return F.when(text.rlike(_PATTERNS[kind]), text).try_cast(_SPARK_TYPES[kind])


def parse_smallint(c: Column | str) -> Column:
    return parse_as(c, "smallint")


def parse_int(c: Column | str) -> Column:
    return parse_as(c, "int")


def parse_decimal(c: Column | str) -> Column:
    """Parse money text as ``decimal(10,2)``, rounding half up (``0.004`` becomes ``0.00``)."""
    return parse_as(c, "decimal")


def parse_timestamp(c: Column | str) -> Column:
    return parse_as(c, "timestamp")


def fails_to_parse(c: Column | str, kind: str) -> Column:
    """True where the text is present but does not parse as ``kind``; never NULL."""
    text = _col(c)
    return text.isNotNull() & parse_as(text, kind).isNull()
