"""Read and validate CSV files stored one per row in a ``content`` column.

Each file is validated independently in the task that scans it, so validation needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    floor,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from dealtally.functions import csv_text
from dealtally.functions.fields import sql_list
from dealtally.functions.headers import column_names
from dealtally.operators.rows import union_by_name
from dealtally.operators.skew import lookup_join
from dealtally.runtime import snapshot
from dealtally.sources.csv_records import CsvRecords, read_records
from dealtally.sources.layouts import BOOKINGS, FEEDS


def read_delivered_files(
    spark: SparkSession,
    location: str,
    feed: str,
    max_file_bytes: int = 32 << 20,
    part_records: int = 20_000,
) -> DataFrame:
    """Read one feed's CSV files from ``location`` as rows of a ``feed_files`` table.

    A file larger than ``max_file_bytes`` is read in parallel and split into several rows. Each has
    the header, up to ``part_records`` records, and a name like ``big.csv#0``.
    """
    metadata_cols = [
        col("_metadata.file_path").alias("file"),
        expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"),
        expr(
            "convert_timezone('UTC', _metadata.file_modification_time) AS received_at"
        ),
    ]
    is_small = col("_metadata.file_size") <= max_file_bytes
    files = (
        spark.read.text(location, wholetext=True)
        .where(is_small)
        .select(*metadata_cols, "value")
    )

    large_files = (
        spark.read.format("binaryFile")
        .load(location)
        .where(~is_small)
        .select(*metadata_cols, "path")
    )
    if paths := [row.path for row in large_files.collect()]:
        parts = _group_into_parts(read_records(spark, paths), part_records)
        files = union_by_name(
            [files, lookup_join(parts, snapshot(large_files), ["file"], salt="part")]
        )
    else:
        files = files.withColumn("part", lit(None).cast("long"))
    return files.select(
        xxhash64("file", "part").alias("file_id"),
        lit(feed).alias("feed"),
        concat_ws("#", "file_name", "part").alias("file_name"),
        "received_at",
        col("value").alias("content"),
    )


def _group_into_parts(records: CsvRecords, part_records: int) -> DataFrame:
    """Return the CSV text of each numbered ``part`` of each ``file``, with the header prepended."""
    position = col("position")
    part = floor(greatest(position - 1, lit(0)) / part_records).alias("part")
    data_records = collect_list(when(position > 0, struct("position", "record")))
    parts = records.all.groupBy("file", part).agg(
        sort_array(data_records)["record"].alias("data")
    )
    headers = snapshot(records.headers.select("file", "record"))
    return lookup_join(parts, headers, ["file"], salt="part").select(
        "file", "part", concat_ws("\r\n", "record", "data", lit("")).alias("value")
    )


def add_header_metadata(files: DataFrame) -> DataFrame:
    """Parse each file's header and add ``column_names``, ``missing_columns`` and ``accepted``."""
    raw_names = col("raw_names")
    missing_columns = array_except(
        _required_columns(), coalesce("column_names", array())
    )
    return (
        files.withColumn("raw_names", csv_text.parse_header_fields(col("content")))
        .withColumn(
            "column_names", column_names(raw_names, col("feed") == BOOKINGS.name)
        )
        .withColumn("missing_columns", array_join(missing_columns, ","))
        .withColumn("accepted", raw_names.isNotNull() & (col("missing_columns") == ""))
    )


def normalize_feed_headers(files: DataFrame) -> DataFrame:
    """Return one row per header field, with its raw and normalized column names."""
    name_pairs = posexplode(arrays_zip("raw_names", "column_names")).alias(
        "position", "pair"
    )
    return (
        add_header_metadata(files)
        .select("file_id", name_pairs)
        .select(
            "file_id",
            col("position").cast("long"),
            col("pair.raw_names").alias("raw_name"),
            col("pair.column_names").alias("column_name"),
        )
    )


def _add_record_counts(files: DataFrame) -> DataFrame:
    """Add ``record_count`` and ``malformed_count`` (records with more fields than the header)."""

    def count_records(field_counts: Column) -> Column:
        malformed = F.filter(
            field_counts, lambda field_count: field_count > field_counts[0]
        )
        return struct(
            greatest(size(field_counts) - 1, lit(0)).cast("long").alias("record_count"),
            size(malformed).cast("long").alias("malformed_count"),
        )

    records = csv_text.split_records(coalesce("content", lit("")))
    field_counts = transform(records, csv_text.field_count)
    return files.select("*", inline(transform(array(field_counts), count_records)))


def validate_feed_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its missing required columns, record counts and status."""
    return add_header_metadata(_add_record_counts(files)).select(
        "file_id",
        "feed",
        "missing_columns",
        "record_count",
        "malformed_count",
        "accepted",
    )


def scan_feed_files(files: DataFrame, keep: Sequence[str] = ("file_id",)) -> DataFrame:
    """Return one row per data record with the ``keep`` columns, ``row_index`` and ``fields``.

    A record with fewer fields than the header is padded with nulls; one with more is ``malformed``.
    """
    content = col("content")
    header_width = col("_width")
    records = (
        files.withColumn("_width", size(csv_text.parse_header_fields(content)))
        .select(
            *keep,
            header_width,
            posexplode(csv_text.split_records(content)).alias("_at", "_record"),
        )
        .where(col("_at") > 0)
        .withColumn("_fields", csv_text.parse_data_fields(col("_record")))
    )
    padding = array_repeat(lit(None).cast("string"), header_width - size("_fields"))
    return records.select(
        *keep,
        (col("_at") - 1).cast("long").alias("row_index"),
        concat("_fields", padding).alias("fields"),
        (csv_text.field_count(col("_record")) > header_width).alias("malformed"),
    )


def parse_named_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse well-formed records from the output of :func:`add_header_metadata` into ``columns``.

    For duplicate column names, the first occurrence is used. Columns missing from a file are null.
    """
    header_names = col("column_names")
    with_positions = files.withColumn(
        "_positions",
        array(
            *(array_position(header_names, name).cast("int") - 1 for name in columns)
        ),
    )
    records = scan_feed_files(with_positions, keep=["file_id", "_positions"]).where(
        ~col("malformed")
    )
    values = [
        get("fields", col("_positions")[i]).alias(name)
        for i, name in enumerate(columns)
    ]
    return records.select("file_id", "row_index", *values)


def _required_columns() -> Column:
    """Return the sorted required columns for a row's ``feed``; empty for an unknown feed."""
    cases = (
        f"WHEN '{feed.name}' THEN array{sql_list(sorted(feed.required))}"
        for feed in FEEDS
    )
    return expr(f"CASE feed {' '.join(cases)} ELSE array() END")
