"""Read a feed from a CSV file with a header, or a directory of files with the same header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr

from dealtally.functions import csv_text
from dealtally.functions.fields import (
    MISSING_MARKERS,
    quote_identifier,
    sql_list,
    sql_text,
)
from dealtally.functions.headers import normalize_columns, resolve_duplicate_headers
from dealtally.runtime import releasing_snapshots, snapshot
from dealtally.sources.csv_records import CsvRecords, read_records
from dealtally.sources.layouts import BOOKINGS, FeedError, TableSpec


@releasing_snapshots
def read_feed(spark: SparkSession, path: str, feed: TableSpec) -> DataFrame:
    """Read a feed's raw rows with normalized column names and a ``row_index``.

    Files are parsed once, with parallelism based on their size, and validated eagerly so that a
    load can fail before overwriting any data. Raises :class:`FeedError` for a missing required
    column, a mismatched header, an unclosed quote, a value beyond the last header column, or an ID
    or timestamp that cannot be cast to its declared type.

    Short records are padded with nulls. Columns not in the feed's schema are kept as strings.
    """
    records = read_records(spark, path)
    header = _read_first_header(records)
    column_names = _normalize_header(header, feed)
    feed.require(column_names)

    column_types = [feed.types.get(name, "string") for name in column_names]
    typed_columns = [
        expr(
            f"try_cast({_build_field_sql(position)} AS {dtype}) AS {quote_identifier(name)}"
        )
        for position, (name, dtype) in enumerate(zip(column_names, column_types))
    ]
    index_columns = [] if "row_index" in column_names else ["row_index"]
    # Wrap in explode so each record is parsed once, however many columns and filters use it.
    fields = explode(array(csv_text.parse_record_fields(col("record"))))
    parsed_df = snapshot(
        records.all.withColumn("fields", fields)
        .withColumn("_fault", _fault(header, column_names, column_types))
        .where("position > 0 OR _fault IS NOT NULL")
        .select(*index_columns, *typed_columns, "_fault")
    )
    # Predicate pushdown lets Parquet skip row groups with no validation errors.
    if error := parsed_df.where("_fault IS NOT NULL").agg(F.min("_fault")).first()[0]:
        raise FeedError(error)
    return parsed_df.drop("_fault")


def _read_first_header(records: CsvRecords) -> list[str]:
    if records.first_file is None:
        return []
    header_df = records.headers.where(col("file") == records.first_file)
    return header_df.select(csv_text.parse_record_fields(col("record"))).collect()[0][0]


def _normalize_header(header: Sequence[str], feed: TableSpec) -> list[str]:
    """Normalize column names, adding a position suffix to blank names and later duplicates."""
    column_names = normalize_columns(header)
    if feed == BOOKINGS:
        column_names = resolve_duplicate_headers(column_names)
    for position in range(len(column_names)):
        while (
            not column_names[position]
            or column_names[position] in column_names[:position]
        ):
            column_names[position] = f"{column_names[position] or 'unnamed'}_{position}"
    return column_names


def _build_field_sql(position: int) -> str:
    return f"nullif(get(fields, {position}), '')"


def _fault(
    header: Sequence[str], column_names: Sequence[str], column_types: Sequence[str]
) -> Column:
    """Return a column with each record's validation error and location, or null if it is valid."""
    cases = {
        "position = 0": f"IF(fields != array{sql_list(header)}, 'another header', NULL)",
        f"size(fields) > {len(column_names)} AND "
        f"array_join(slice(fields, {len(column_names) + 1}, size(fields)), '') != ''": (
            "'more fields than its header'"
        ),
    }
    for position, (name, dtype) in enumerate(zip(column_names, column_types)):
        if dtype != "string":
            field = _build_field_sql(position)
            null_markers = sql_list(MISSING_MARKERS)
            cast_failed = f"try_cast({field} AS {dtype}) IS NULL AND {field} NOT IN {null_markers}"
            cases[cast_failed] = sql_text(f"a {name} that is not a {dtype}")
    when_clauses = " ".join(
        f"WHEN {condition} THEN {message}" for condition, message in cases.items()
    )
    return expr(
        f"file || ' has ' || CASE {when_clauses} END || ' in record ' || position"
    )
