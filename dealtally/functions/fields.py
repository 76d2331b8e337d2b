"""Parsers for spreadsheet-formatted feed fields. Invalid input returns null and never raises."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower

from dealtally.model import AMOUNT_TYPE

# Strings that spreadsheets and exporters use to represent a missing value.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_MANTISSA_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)"
# Even try_cast throws on very large exponents, so limit them to four digits before casting.
_NUMBER_PATTERN = rf"^ *[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})? *\z"
_ZERO_OR_UNDERFLOW_PATTERN = rf"^ *[+-]?(?:{_MANTISSA_PATTERN}[eE]-0*+\d{{5,}}|(?:0++\.?0*|\.0+)[eE][+-]?\d+) *\z"

_SLASH_DATE_PATTERN = r"^ *\d\d?/\d\d?/(?!0000)\d\d(?:\d\d)? *\z"
_ISO_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d(?: *\z|(?: +|T)\d)"


def quote_identifier(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Format a value as an escaped Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values: Iterable[str]) -> str:
    """Format values as a list of string literals for a Spark SQL ``IN`` clause."""
    return "(" + ", ".join(map(sql_text, values)) + ")"


def read_text(name: str) -> Column:
    """Return the string column with missing-value markers replaced by null."""
    field = quote_identifier(name)
    return expr(f"IF({field} IN {sql_list(MISSING_MARKERS)}, NULL, {field})")


def read_money(name: str) -> Column:
    """Parse the column as an amount: ``-$1,200.5`` is -1200.50; ``$-`` and ``($5)`` are null."""
    stripped = f"replace(replace({quote_identifier(name)}, '$'), ',')"
    return expr(
        f"""coalesce(
            IF({stripped} RLIKE r'{_NUMBER_PATTERN}', try_cast({stripped} AS {AMOUNT_TYPE}), NULL),
            IF({stripped} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}', CAST(0 AS {AMOUNT_TYPE}), NULL))"""
    )


def read_day(name: str) -> Column:
    """Parse the column as a date: ``yyyy-MM-dd`` with optional time, ``M/d/yyyy`` or ``M/d/yy``.

    The format is detected per value and normalized to ISO order, so the result is independent of
    other rows and of the session's time zone and parser policy.
    """
    field = quote_identifier(name)
    year = f"lpad(substring_index(rtrim({field}), '/', -1), 4, '20')"
    month_and_day = f"replace(substring_index(ltrim({field}), '/', 2), '/', '-')"
    return expr(f"""try_cast(CASE
            WHEN {field} RLIKE r'{_SLASH_DATE_PATTERN}' THEN {year} || '-' || {month_and_day}
            WHEN {field} RLIKE r'{_ISO_DATE_PATTERN}' THEN {field}
        END AS DATE)""")


def is_label(name: str, label: str) -> Column:
    """Return whether the column equals ``label``, ignoring case. Null input returns null."""
    return lower(name) == label.lower()
