"""Column expressions that parse CSV text into records and fields.

Feeds on disk and delivered files share this grammar. A quote opens a quoted field only at the
start of a field, and is a literal character elsewhere. All quantifiers are possessive, so matching
takes linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    size,
    split,
    transform,
    when,
)

from dealtally.functions.fields import MISSING_MARKERS

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_PREFIX_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+'
_FIELD_PATTERN = _QUOTED_PREFIX_PATTERN + r"(?:[^,\r\n]++|\r(?!\n))*+"
# A record cannot start at a leading byte-order mark, a line terminator or the end of the input.
_RECORD_PATTERN = rf"(?!\A\uFEFF|\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FIELD_BEFORE_COMMA_PATTERN = rf"({_QUOTED_PREFIX_PATTERN}[^,]*+),"
# Zero or more comma-terminated fields, followed by a quoted field with no closing quote.
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if an array lambda references it."""
    return transform(array(value), func)[0]


def split_records(content: Column) -> Column:
    """Split CSV text into records, header included, dropping line terminators and empty lines."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 0)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether the line ends inside a quoted field."""
    pattern = _UNCLOSED_QUOTE_PATTERN
    if starts_in_quotes:
        pattern = rf'{_QUOTED_CONTENT_PATTERN}(?:\z|"[^,]*+,{pattern})'
    return when(line.contains('"'), line.rlike(rf"\A{pattern}")).otherwise(
        starts_in_quotes
    )


def parse_record_fields(record: Column) -> Column:
    """Parse a record into an array of unquoted fields."""
    unquoted = transform(_split_fields(record), _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def field_count(record: Column) -> Column:
    return size(_split_fields(record))


def parse_header_fields(content: Column) -> Column:
    """Return the unquoted fields of the first record, or null if there are no records."""
    return transform(
        _split_fields(regexp_substr(content, lit(_RECORD_PATTERN))), _unquote
    )


def parse_data_fields(record: Column) -> Column:
    """Parse a data record into unquoted fields, replacing missing-value markers with null."""
    values = parse_record_fields(record)
    return transform(values, lambda value: when(~value.isin(*MISSING_MARKERS), value))


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_BEFORE_COMMA_PATTERN), 1
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)
