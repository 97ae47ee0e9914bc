"""Strict parsing of staged string columns.

Spark's casts are lenient: ``1e3`` is accepted as a decimal and ``2017`` as a timestamp. Here a
value is parsed only if it matches the expected format, ignoring surrounding spaces. Anything else
becomes null and never raises, whether or not the session runs in ANSI mode.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, nullif, octet_length, rtrim, when

from starmart.functions import ColumnOrName, all_of, as_column
from starmart.schemas import MONEY

_INTEGER = r"[+-]?[0-9]+"
_NUMBER = r"[+-]?[0-9]{1,8}(?:\.[0-9]{1,18})?"
_ROUNDING_OVERFLOW = r"[+-]?9{8}\.99[5-9]"
_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


class ParseSpec(NamedTuple):
    """A required regex, a target type, and whether every matching string casts successfully."""

    pattern: str
    type: str
    always_fits: bool = False

    def matches(self, text: Column) -> Column:
        """Check whether the string matches the pattern, ignoring surrounding spaces."""
        return text.rlike(rf"\A *{self.pattern} *\z")


# Parsing rules by logical type.
PARSE_SPECS = {
    "smallint": ParseSpec(_INTEGER, "smallint"),
    "int": ParseSpec(_INTEGER, "int"),
    "number": ParseSpec(_NUMBER, "decimal(26,18)", always_fits=True),
    "money": ParseSpec(f"(?!{_ROUNDING_OVERFLOW}){_NUMBER}", MONEY, always_fits=True),
    "time": ParseSpec(_TIME, "timestamp_ntz"),
    "date": ParseSpec(_TIME, "date"),
}


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that the string is neither null nor empty. Whitespace counts as a value."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def parse(text: ColumnOrName, kind: str) -> Column:
    """Parse a string as ``kind``, a key of ``PARSE_SPECS``, returning null if it is invalid.

    Money is rounded to cents, half away from zero.
    """
    text, spec = as_column(text), PARSE_SPECS[kind]
    return when(spec.matches(text), text.try_cast(spec.type))


def parse_valid_rows(df: DataFrame, column_kinds: Mapping[str, str]) -> DataFrame:
    """Replace the given columns with parsed values, dropping rows where any fails to parse.

    Filtering on ``parse`` gives the same rows, but matches and casts every string twice.
    """
    conditions, parsed_columns = [], {}
    for name, kind in column_kinds.items():
        text, spec = col(name), PARSE_SPECS[kind]
        parsed_columns[name] = text.try_cast(spec.type)
        conditions.append(spec.matches(text))
        if not spec.always_fits:
            conditions.append(parsed_columns[name].isNotNull())
    return df.filter(all_of(conditions)).withColumns(parsed_columns)


def is_unparseable(text: ColumnOrName, kind: str) -> Column:
    """Check whether the string is non-empty but can't be parsed as ``kind``."""
    text, spec = as_column(text), PARSE_SPECS[kind]
    is_invalid = ~spec.matches(text) if spec.always_fits else parse(text, kind).isNull()
    return is_non_empty(text) & is_invalid


def exceeds_length(text: ColumnOrName, max_length: int) -> Column:
    """Check whether the string exceeds ``max_length`` code points, ignoring trailing spaces."""
    # The byte length is available without scanning the string and short-circuits nearly every case.
    return (octet_length(text) > max_length) & (length(rtrim(text)) > max_length)
