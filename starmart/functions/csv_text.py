"""Column expressions for parsing the CSV dialect of the source exports.

A double quote at any position opens or closes quoting, and a doubled quote inside quotes is an
escaped quote. Unquoted commas delimit fields and an unquoted LF or CRLF ends a record. An unquoted
empty field is null and a quoted one is the empty string. Backslashes are not escape characters.

All regex repetition is possessive, so the patterns run in linear time and constant stack space on
input of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    split,
    transform,
    when,
)

from starmart.functions import ColumnOrName, any_of, as_column

QUOTE = '"'

_RECORD = r'\G(?!\z)((?:[^"\r\n]++|"[^"]*+(?:"|\z)|\r(?!\n))*+)(?:\r?\n|\z)'
_FIELD_AND_COMMA = r'\G((?:[^",]++|"[^"]*+")*+),'
_QUOTED_PART = r'"((?:[^"]++|"")*+)"'
_NON_SEPARATORS = r'"[^"]*+"|[^",]++'
_PLAIN_FIELD = r'(?:"(?:[^"\r\x00]++|"")*+"|[^",\r\x00]*+)'


def split_records(content: ColumnOrName) -> Column:
    """Split file content into records, header first, stripping line terminators."""
    return regexp_extract_all(coalesce(content, lit("")), lit(_RECORD))


def has_field_count(record: ColumnOrName, count: Column) -> Column:
    """Check whether a record has balanced quotes and exactly ``count`` fields."""
    return regexp_replace(record, _NON_SEPARATORS, "") == repeat(lit(","), count - 1)


def is_plain_record(line: ColumnOrName, count: int) -> Column:
    """Check for a complete record of ``count`` fields, each either fully quoted or unquoted."""
    line = as_column(line)
    # Fast path: most lines only need a comma count, which is much cheaper than the regex.
    is_simple = ~any_of(line.contains(char) for char in (QUOTE, "\r", "\0"))
    pattern = rf"\A{_PLAIN_FIELD}(?:,{_PLAIN_FIELD}){{{count - 1}}}\r?\z"
    return when(is_simple, _count_occurrences(line, ",") == count - 1).otherwise(
        line.rlike(pattern)
    )


def has_open_quote(text: ColumnOrName) -> Column:
    """Check whether a string contains an odd number of quotes."""
    return _count_occurrences(text, QUOTE).bitwiseAND(1) == 1


def _count_occurrences(text: ColumnOrName, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into an array of unquoted field values."""
    record = as_column(record)
    regex_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA))
    fields = when(record.contains(QUOTE), regex_fields).otherwise(split(record, ","))
    return transform(fields, _unquote_field)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, _QUOTED_PART, "$1"), lit('""'), lit(QUOTE))
    return when(field.contains(QUOTE), unquoted).when(field != "", field)
