"""Column-level functions: strict parsers, calendar keys and text folding."""

from cairn.functions.dates import date_key, key_to_date
from cairn.functions.parsing import (
    fails_to_parse,
    parse_as,
    parse_decimal,
    parse_int,
    parse_smallint,
    parse_timestamp,
)

__all__ = [
    "date_key",
    "key_to_date",
    "fails_to_parse",
    "parse_as",
    "parse_decimal",
    "parse_int",
    "parse_smallint",
    "parse_timestamp",
]
