"""Entry points that backfill the streaming jobs from a folder of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealtally.runtime import estimated_bytes, create_scratch_folder
from dealtally.sources.layouts import (
    BOOKINGS,
    DEAL_HISTORY,
    FEED_FILES,
    OPEN_DEALS,
    TableSpec,
)
from dealtally.sources.sales_folder import SalesDataset
from dealtally.streaming.bookings import (
    CleanBookingsStream,
    DailyPacingStream,
    FailureRateStream,
)
from dealtally.streaming.coverage import CoverageStream
from dealtally.streaming.deals import DealTrackerStream, DedupHistoryStream
from dealtally.streaming.file_intake import FileIntakeStream
from dealtally.streaming.job import StreamJob, replay
from dealtally.streaming.won_deals import WonDealMatchingStream

_BACKFILL_BATCHES = 3
_BYTES_PER_STATE_PARTITION = 1 << 30


def _backfill(job: StreamJob, data_dir: str, *input_specs: TableSpec) -> DataFrame:
    """Replay stored tables through a job, scaling the state partition count to the input size."""
    tables = {spec: SalesDataset(job.spark, data_dir).raw(spec) for spec in input_specs}
    streams = [replay(df, spec, _BACKFILL_BATCHES) for spec, df in tables.items()]
    size_based_partitions = (
        sum(map(estimated_bytes, tables.values())) // _BYTES_PER_STATE_PARTITION
    )
    num_partitions = max(
        size_based_partitions, job.spark.sparkContext.defaultParallelism
    )
    return job.catch_up(*streams, state_partitions=num_partitions)


def stream_clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bookings stream and return each booking with its number of logged issues."""
    job = CleanBookingsStream(spark, create_scratch_folder(spark, "clean-bookings"))
    return _backfill(job, data_dir, BOOKINGS).select(
        "row_index",
        "opp_name",
        "opp_type",
        "reporting_region",
        "net_new_acv_usd",
        "close_date",
        "dq_flag",
        "outcome",
        "dq_check",
        "issue_count",
    )


def stream_feed_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of feed files and return file and record counts per feed."""
    job = FileIntakeStream(spark, create_scratch_folder(spark, "file-intake"))
    return _backfill(job, data_dir, FEED_FILES)


def stream_daily_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily and cumulative bookings per cell."""
    job = DailyPacingStream(spark, create_scratch_folder(spark, "daily-pacing"))
    return _backfill(job, data_dir, BOOKINGS)


def stream_open_deal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute coverage per cell from the stream of open deals."""
    dataset = SalesDataset(spark, data_dir)
    job = CoverageStream(
        spark,
        create_scratch_folder(spark, "coverage"),
        dataset.bookings,
        dataset.targets,
    )
    return _backfill(job, data_dir, OPEN_DEALS)


def stream_dedup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated records from the weekly export stream."""
    job = DedupHistoryStream(spark, create_scratch_folder(spark, "dedup-history"))
    return _backfill(job, data_dir, DEAL_HISTORY)


def stream_dq_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data quality failure rate of incoming bookings over sliding seven-day windows."""
    job = FailureRateStream(spark, create_scratch_folder(spark, "failure-rate"))
    return _backfill(job, data_dir, BOOKINGS)


def stream_deal_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deal's current state and furthest stage from out-of-order records."""
    job = DealTrackerStream(spark, create_scratch_folder(spark, "deal-tracker"))
    return _backfill(job, data_dir, DEAL_HISTORY)


def stream_won_deal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reported wins to bookings, keeping wins with no booking in the tolerance window."""
    job = WonDealMatchingStream(spark, create_scratch_folder(spark, "won-deals"))
    return _backfill(job, data_dir, DEAL_HISTORY, BOOKINGS)
