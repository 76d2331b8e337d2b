"""Deduplicate feeds that contain multiple records per deal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, xxhash64, zeroifnull

from dealtally.model import LOST, WON
from dealtally.operators.rows import get_latest_rows

# A booking that is received later, or appears later in the same feed, supersedes earlier ones.
BOOKING_ORDER = ("received_at", "row_index")


def is_closed() -> Column:
    """Return whether a record's stage is won or lost. A null stage counts as open."""
    return col("stage").isin(WON, LOST).eqNullSafe(True)


def weekly_records(history: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` from the latest record for each deal in each weekly export."""
    records = history.where(col("opp_id").isNotNull())
    records = records.select("opp_id", "export_date", "record_id", *columns)
    return get_latest_rows(records, ["opp_id", "export_date"], ["record_id"])


def records_digest() -> Column:
    """Return an aggregate expression for an order-independent digest of history record ids."""
    return md5(
        zeroifnull(F.sum(xxhash64("record_id").cast("decimal(28,0)"))).cast("string")
    )


def deal_export_window() -> WindowSpec:
    """Return a window over each deal's :func:`weekly_records`, oldest export first."""
    return Window.partitionBy("opp_id").orderBy("export_date")


def get_latest_bookings(bookings: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` from the latest booking for each deal."""
    valid_bookings = bookings.where(col("opp_id").isNotNull()).select(
        "opp_id", *BOOKING_ORDER, *columns
    )
    return get_latest_rows(valid_bookings, ["opp_id"], BOOKING_ORDER)
