"""Split CSV files of any size into numbered records, using multiple tasks per file.

A task that starts mid-file cannot know whether it is inside a quoted field, so it tracks both
initial states and reports the record count and final state for each. Chaining these per-split
summaries in order resolves the actual state. Only lines of multiline records are shuffled, to
reassemble those records.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    left,
    length,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dealtally.functions.csv_text import ends_in_quotes
from dealtally.operators.skew import lookup_join
from dealtally.runtime import snapshot
from dealtally.sources.layouts import FeedError

_SPLIT_KEYS = ["file", "split_start"]
# One column per possible initial state of a split: outside or inside quotes.
_PARSE_STATE_COLUMNS = ["if_outside", "if_inside"]
_PARSE_STATE_TYPE = "struct<continues: boolean, stays_open: boolean, record: int>"


class CsvRecords(NamedTuple):
    """CSV records with ``record``, ``file``, ``position`` and ``row_index`` columns.

    ``record`` excludes the line terminator. ``position`` is the index within a file, with the
    header at 0. ``row_index`` is a contiguous, zero-based index of data records across all files
    in filename order. ``headers`` holds the records at position 0 and can be read without a full
    scan. ``first_file`` is the first file with a header, or ``None``.
    """

    all: DataFrame
    headers: DataFrame
    first_file: str | None


class _SplitStart(NamedTuple):
    file: str
    split_start: int
    starts_inside: bool
    records_before: int
    rows_before_file: int
    has_records: bool
    has_quoted_breaks: bool


def read_records(spark: SparkSession, paths: str | Sequence[str]) -> CsvRecords:
    """Read CSV records from one or more files or directories.

    Each record may end in LF or CRLF. Quoted line breaks are preserved and empty lines are
    skipped. Raises :class:`FeedError` if a file ends inside a quoted field.
    """
    lines_df = snapshot(_read_lines(spark, paths))
    split_starts = list(_resolve_split_starts(lines_df))
    field_types = ["string", "int64", "bool", "int64", "int64", "bool", "bool"]
    schema = pa.schema(zip(_SplitStart._fields, field_types))
    splits_df = spark.createDataFrame(
        pa.Table.from_pylist([s._asdict() for s in split_starts], schema)
    )

    has_quoted_breaks = any(s.has_quoted_breaks for s in split_starts)
    return CsvRecords(
        _assemble_records(lines_df, splits_df, has_quoted_breaks),
        _assemble_records(
            _filter_header_lines(lines_df, split_starts), splits_df, has_quoted_breaks
        ).where("position = 0"),
        next((s.file for s in split_starts if s.has_records), None),
    )


def _filter_header_lines(
    lines_df: DataFrame, split_starts: Sequence[_SplitStart]
) -> DataFrame:
    """Filter to candidate header lines using predicates that can be pushed down to Parquet."""
    max_offset = max(
        (s.split_start for s in split_starts if s.records_before <= 1), default=0
    )
    is_first_record = col("if_outside.record") == 1
    if any(s.starts_inside and s.records_before == 1 for s in split_starts):
        # A header with a quoted line break spans a split boundary.
        is_first_record |= col("if_inside.record") == 0
    return lines_df.where((col("split_start") <= max_offset) & is_first_record)


def _assemble_records(
    lines_df: DataFrame, splits_df: DataFrame, has_quoted_breaks: bool
) -> DataFrame:
    """Assemble lines into records using the resolved initial state of each split.

    A second scan reassembles multiline records, and runs only if there are quoted line breaks.
    """
    parse_state = when(col("starts_inside"), col("if_inside")).otherwise(
        col("if_outside")
    )
    resolved_df = (
        lookup_join(lines_df, splits_df, _SPLIT_KEYS, salt="line")
        .withColumn("reading", parse_state)
        .select("*", "reading.*")
        .withColumn("position", col("records_before") + col("record") - 1)
        .withColumn("row_index", col("rows_before_file") + col("position") - 1)
    )
    text = col("text")
    record_keys = ["file", "position", "row_index"]
    has_trailing_cr = ~col("stays_open") & text.endswith("\r")
    resolved_df = resolved_df.withColumn(
        "text", when(has_trailing_cr, left(text, length(text) - 1)).otherwise(text)
    )
    is_multiline = col("continues") | col("stays_open")
    single_line_df = resolved_df.where(~is_multiline & (text != "")).select(
        *record_keys, text.alias("record")
    )
    if not has_quoted_breaks:
        return single_line_df
    sorted_lines = sort_array(collect_list(struct("line", "text")))["text"]
    return single_line_df.union(
        resolved_df.where(is_multiline)
        .groupBy(*record_keys)
        .agg(array_join(sorted_lines, "\n"))
    )


def _read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each line with its split, an ID increasing within the split, and both parse states."""
    lines_df = spark.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
    )
    text = col("text")
    end_states = (ends_in_quotes(text, in_quotes) for in_quotes in (False, True))
    line_info = struct(xxhash64(*_SPLIT_KEYS), text.isin("", "\r"), *end_states)
    return lines_df.withColumn("both", _track_quote_state(line_info)).select(
        *lines_df.columns, "both.*"
    )


def _track_quote_state(line_info: Column) -> Column:
    """Compute both parse states per line from its split ID, blank flag and possible end states."""

    def scan_lines(
        is_blank, open_if_outside, open_if_inside, starts_inside, records_before
    ):
        # A line with the same end state for both start states resets it; others keep or toggle it.
        resets = np.append(True, open_if_outside == open_if_inside)
        toggles = np.append(0, open_if_outside & ~open_if_inside).cumsum()
        last_reset = np.maximum.accumulate(np.where(resets, np.arange(len(resets)), 0))
        in_quotes = np.append(starts_inside, open_if_outside)[last_reset] ^ (
            (toggles - toggles[last_reset]) % 2 == 1
        )
        record_numbers = records_before + (~in_quotes[:-1] & ~is_blank).cumsum()
        columns = [in_quotes[:-1], in_quotes[1:], record_numbers.astype(np.int32)]
        parse_state = pa.StructArray.from_arrays(
            columns, ["continues", "stays_open", "record"]
        )
        return parse_state, (in_quotes[-1], record_numbers[-1])

    def compute_parse_states(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        states_by_split = {}
        for batch in batches:
            split_ids, *flags = (
                field.to_numpy(zero_copy_only=False) for field in batch.flatten()
            )
            for indices in np.split(
                np.arange(len(split_ids)), np.flatnonzero(np.diff(split_ids)) + 1
            ):
                split_id, split_flags = split_ids[indices[0]], [
                    flag[indices] for flag in flags
                ]
                start_states = states_by_split.get(split_id, [(False, 0), (True, 0)])
                parse_states, states_by_split[split_id] = zip(
                    *(scan_lines(*split_flags, *state) for state in start_states)
                )
                yield pa.StructArray.from_arrays(parse_states, _PARSE_STATE_COLUMNS)

    return arrow_udf(
        compute_parse_states,
        ", ".join(f"{name} {_PARSE_STATE_TYPE}" for name in _PARSE_STATE_COLUMNS),
    )(line_info)


def _resolve_split_starts(lines_df: DataFrame) -> Iterator[_SplitStart]:
    """Yield the initial quote state, record offsets and content flags of each split."""
    summary_columns = (
        struct(
            max_by(f"{name}.stays_open", "line"),
            F.max(f"{name}.record"),
            bool_or(f"{name}.stays_open"),
        ).alias(name)
        for name in _PARSE_STATE_COLUMNS
    )
    # Safe to collect: one row per split, and the driver already lists the splits to plan the scan.
    splits = sorted(lines_df.groupBy(*_SPLIT_KEYS).agg(*summary_columns).collect())
    rows_before_file = 0
    for file, file_splits in groupby(splits, lambda split: split.file):
        in_quotes, records_before = False, 0
        for split in file_splits:
            ends_inside, record_count, has_breaks = split[
                _PARSE_STATE_COLUMNS[in_quotes]
            ]
            yield _SplitStart(
                file,
                split.split_start,
                in_quotes,
                records_before,
                rows_before_file,
                record_count > 0,
                has_breaks,
            )
            in_quotes = ends_inside
            records_before = records_before + record_count
        if in_quotes:
            raise FeedError(f"{file} ends inside a quoted field")
        rows_before_file += max(records_before - 1, 0)
