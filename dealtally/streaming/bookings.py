"""Streaming jobs that consume raw bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from dealtally.functions.money import share, total_or_zero
from dealtally.model import CELL_KEYS, REPORTING_QUARTER, Period
from dealtally.operators import pacing
from dealtally.operators.cells import has_complete_cell_key, filter_deals_in_period
from dealtally.operators.cleaning import clean_bookings
from dealtally.operators.pacing import DAY_COLUMN
from dealtally.operators.quality import FAILED, build_issue_log
from dealtally.operators.rows import union_by_name
from dealtally.sources.keyed_table import KeyedTable
from dealtally.sources.layouts import BOOKINGS
from dealtally.streaming.job import StreamJob, upsert_batch

_CLEANED_SCHEMA = (
    f"{BOOKINGS.typed_schema}, dq_flag string, outcome string, dq_check string"
)
_ISSUE_SCHEMA = (
    "dataset string, row_index bigint, column string, issue string, value string"
)
_DAILY_PACING_SCHEMA = """region string, product string, channel_type string, calendar_day date,
    booking_rows bigint, daily_acv decimal(28,2), cumulative_acv decimal(28,2)"""
_FAILURE_RATE_SCHEMA = """window_start date, region string, row_count bigint, failed_rows bigint,
    failed_share double"""


class CleanBookingsStream(StreamJob):
    """Clean bookings as they arrive, appending to the cleaned table and to the issue log."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.bookings = self.batch_table("bookings", _CLEANED_SCHEMA)
        self.issues = self.batch_table("dq_issues_log", _ISSUE_SCHEMA)

    def transform(self, raw_bookings: DataFrame) -> DataFrame:
        return clean_bookings(raw_bookings)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.bookings.replace_partitions(batch_df.withColumn("batch_id", lit(batch_id)))
        stored_bookings = self.bookings.read_partitions([batch_id])
        issues = build_issue_log({BOOKINGS.name: stored_bookings})
        self.issues.replace_partitions(issues.withColumn("batch_id", lit(batch_id)))

    def result(self) -> DataFrame:
        """Return the stored bookings with the number of logged issues for each."""
        issue_counts = (
            self.issues.read().groupBy("row_index").agg(count("*").alias("issue_count"))
        )
        bookings = (
            self.bookings.read()
            .drop("batch_id")
            .join(issue_counts, "row_index", "left")
        )
        return bookings.fillna({"issue_count": 0})


class DailyPacingStream(StreamJob):
    """Maintain daily and cumulative bookings per cell, including arbitrarily late bookings."""

    def __init__(
        self, spark: SparkSession, location: str, period: Period = REPORTING_QUARTER
    ) -> None:
        super().__init__(spark, location)
        self._period = period
        self.table = KeyedTable(
            spark, f"{location}/days", _DAILY_PACING_SCHEMA, [*CELL_KEYS, DAY_COLUMN]
        )

    def transform(self, raw_bookings: DataFrame) -> DataFrame:
        deals = filter_deals_in_period(
            clean_bookings(raw_bookings), self._period
        ).where(has_complete_cell_key())
        return deals.select(*CELL_KEYS, "close_date", "amount")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch to the daily totals and upsert each cell from its earliest changed day."""
        batch_totals = pacing.sum_by_day(batch_df, CELL_KEYS).withColumn(
            "changed", lit(True)
        )
        daily_totals = (
            union_by_name([self.table.read(), batch_totals])
            .groupBy(*CELL_KEYS, DAY_COLUMN)
            .agg(
                F.sum("booking_rows").alias("booking_rows"),
                total_or_zero("daily_acv").alias("daily_acv"),
                bool_or("changed").alias("changed"),
            )
            .withColumn(
                "changed", bool_or("changed").over(pacing.cumulative_window(CELL_KEYS))
            )
        )
        self.table.merge(
            str(batch_id),
            pacing.add_running_total(daily_totals, CELL_KEYS).where("changed"),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class FailureRateStream(StreamJob):
    """Track the data quality failure rate of bookings per region, in windows that slide daily."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, location: str, window_days: int = 7
    ) -> None:
        super().__init__(spark, location)
        self._window_days = window_days
        self.table = KeyedTable(
            spark,
            f"{location}/windows",
            _FAILURE_RATE_SCHEMA,
            ["window_start", "region"],
        )

    def transform(self, raw_bookings: DataFrame) -> DataFrame:
        window = F.window("received_at", f"{self._window_days} days", "1 day")
        return (
            clean_bookings(raw_bookings)
            .groupBy(window, col("reporting_region").alias("region"))
            .agg(
                count("*").alias("row_count"),
                count_if(col("dq_check") == FAILED).alias("failed_rows"),
            )
            .withColumn("window_start", col("window.start").cast("date"))
            .withColumn("failed_share", share("failed_rows", "row_count"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(self.table, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
