"""Test helpers for building small raw tables and comparing results."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from dealtally.definitions import expand_sql
from dealtally.operators.cleaning import clean_feed, cast_columns
from dealtally.sources.layouts import (
    ACCOUNTS,
    BOOKINGS,
    DEAL_HISTORY,
    FEED_FILES,
    FEEDS,
    FISCAL_PERIODS,
    FORECAST,
    MANAGERS,
    OPEN_DEALS,
    TARGETS,
)

ALL_TABLES = (*FEEDS, DEAL_HISTORY, FEED_FILES, MANAGERS, ACCOUNTS, FISCAL_PERIODS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_VALID_DEAL = {
    "opp_name": "Deal",
    "opp_type": "Net New",
    "deal_type": "Direct",
    "stage": "Prospect",
    "product_flag": "Keel",
    "reporting_region": "AMER",
    "crm_region": "AMER",
    "reporting_manager": "Ada",
    "net_new_acv_usd": "$100",
    "close_date": "2025-05-01",
    "export_date": date(2025, 3, 3),
    "sent_at": datetime(2025, 3, 3),
    "received_at": datetime(2025, 5, 2),
}
_VALID_PLAN_ROW = {"division_id": 1, "region": "AMER", "product": "Keel"}
_DEFAULTS = {
    BOOKINGS: _VALID_DEAL,
    OPEN_DEALS: _VALID_DEAL,
    DEAL_HISTORY: _VALID_DEAL,
    FORECAST: {
        **_VALID_PLAN_ROW,
        "level": "Manager",
        "manager": "Ada",
        "forecast_value": "$100",
    },
    TARGETS: {**_VALID_PLAN_ROW, "type": "Direct", "net_new_acv_target": "$100"},
    FEED_FILES: {
        "feed": "bookings",
        "file_name": "a.csv",
        "received_at": datetime(2025, 5, 2),
    },
}


class Stop(Exception):
    """Raised to simulate a killed job."""


def week(offset):
    return date(2025, 3, 3) + timedelta(weeks=offset)


def make_arrow_table(layout, rows):
    """Build an Arrow table from row dicts, filling omitted fields with valid defaults.

    The first column defaults to the row index.
    """
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in layout.types.items()]
    )
    records = [
        {schema.names[0]: row_index, **_DEFAULTS.get(layout, {}), **row}
        for row_index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(records, schema)


def as_dicts(columns, rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def raw(spark, layout, columns, *rows):
    """Build a raw DataFrame from tuples of values for the space-separated ``columns``."""
    return spark.createDataFrame(
        make_arrow_table(layout, as_dicts(columns, rows)), layout.schema
    )


def cleaned(spark, feed, columns, *rows):
    return clean_feed(raw(spark, feed, columns, *rows), feed)


def history(spark, columns, *rows):
    return cast_columns(raw(spark, DEAL_HISTORY, columns, *rows), DEAL_HISTORY)


def write_tables(output_dir, tables):
    for layout, rows in tables.items():
        pq.write_table(
            make_arrow_table(layout, rows), output_dir / f"{layout.name}.parquet"
        )
    return str(output_dir)


def collect_tuples(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


@contextmanager
def counting_rows(spark):
    """Yield a Counter of rows read and shuffled by the block's Spark jobs, populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    row_counts = Counter()
    sc.addJobTag(tag)
    try:
        yield row_counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }:
        # In a long-running session, skipped stages are soon evicted from the status store.
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            row_counts.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


def run_sql(data, query):
    """Query the raw tables and their SQL definitions in DuckDB and return (columns, rows)."""
    with duckdb.connect() as conn:
        for layout in ALL_TABLES:
            conn.read_parquet(f"{data.path}/{layout.name}.parquet").create_view(
                layout.name
            )
        result = conn.sql(expand_sql(query))
        return result.columns, result.fetchall()


def sql_rows(data, query):
    return run_sql(data, query)[1]


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists of tuples have the same rows, ignoring order.

    Floats are compared with a small tolerance; all other values must match exactly.
    """
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert all(_values_match(*pair) for pair in zip(left, right, strict=True)), (
            left,
            right,
        )


def _sort_key(row):
    non_float_values = (value for value in row if not isinstance(value, float))
    return [
        repr(Fraction(v) if isinstance(v, int | Decimal) else v)
        for v in non_float_values
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
