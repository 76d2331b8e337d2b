"""Tests for every streaming job, including recovery from failures before and after a batch write."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dealtally import cli
from dealtally.operators.quality import build_issue_log
from dealtally.sources.layouts import BOOKINGS, DEAL_HISTORY, FEED_FILES, OPEN_DEALS
from dealtally.streaming.bookings import (
    CleanBookingsStream,
    DailyPacingStream,
    FailureRateStream,
)
from dealtally.streaming.coverage import CoverageStream
from dealtally.streaming.deals import DealTrackerStream, DedupHistoryStream
from dealtally.streaming.file_intake import FileIntakeStream
from dealtally.streaming.job import read_landing_stream, replay
from dealtally.streaming.won_deals import WonDealMatchingStream
from tests.support import (
    Stop,
    make_arrow_table,
    as_dicts,
    assert_same_rows,
    run_sql,
    collect_tuples,
)

JOBS = {
    "stream_clean_bookings": (CleanBookingsStream, [BOOKINGS]),
    "stream_daily_pacing": (DailyPacingStream, [BOOKINGS]),
    "stream_dq_failure_rate": (FailureRateStream, [BOOKINGS]),
    "stream_open_deal_coverage": (CoverageStream, [OPEN_DEALS]),
    "stream_dedup_history": (DedupHistoryStream, [DEAL_HISTORY]),
    "stream_deal_tracker": (DealTrackerStream, [DEAL_HISTORY]),
    "stream_won_deal_matching": (WonDealMatchingStream, [DEAL_HISTORY, BOOKINGS]),
}


class LandingZone:
    """A landing directory streamed as one micro-batch per file."""

    def __init__(self, spark, parent_dir, layout):
        self.folder = parent_dir / layout.name
        self.layout = layout
        self.folder.mkdir()
        self.stream = read_landing_stream(
            spark, str(self.folder), layout, files_per_batch=1
        )

    def add_table(self, table):
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def add(self, columns, *rows):
        self.add_table(make_arrow_table(self.layout, as_dicts(columns, rows)))


def run_until_stopped(job, streams, batch_id, after_storing):
    original_store = job.store

    def store_with_failure(batch_df, current_batch_id):
        if current_batch_id != batch_id or after_storing:
            original_store(batch_df, current_batch_id)
        if current_batch_id == batch_id:
            raise Stop

    job.store = store_with_failure
    with pytest.raises(StreamingQueryException, match="Stop"):
        job.catch_up(*streams, state_partitions=2)


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_restarts_and_arrival_order(
    spark, awkward, tmp_path, name
):
    job_class, layouts = JOBS[name]
    static_dfs = (
        (awkward.bookings, awkward.targets) if job_class is CoverageStream else ()
    )
    landings = [LandingZone(spark, tmp_path, layout) for layout in layouts]
    for landing in landings:
        table = pq.read_table(f"{awkward.path}/{landing.layout.name}.parquet")
        shuffled = random.Random(name).sample(range(len(table)), len(table))
        for batch_indices in (shuffled[:150], shuffled[150:200], shuffled[200:]):
            landing.add_table(table.take(batch_indices))
    streams = [landing.stream for landing in landings]

    def make_job():
        return job_class(spark, str(tmp_path / "job"), *static_dfs)

    run_until_stopped(make_job(), streams, batch_id=1, after_storing=True)
    run_until_stopped(make_job(), streams, batch_id=2, after_storing=False)
    columns, expected = run_sql(awkward, f"SELECT * FROM {name}")
    assert_same_rows(make_job().catch_up(*streams).select(columns), expected)


def test_replay_produces_multiple_batches_and_complete_issue_log(
    spark, awkward, tmp_path
):
    job = CleanBookingsStream(spark, str(tmp_path))
    job.catch_up(replay(awkward.raw(BOOKINGS), BOOKINGS, batches=3))
    assert job.bookings.read().select("batch_id").distinct().count() == 3
    assert_same_rows(job.bookings.read().drop("batch_id"), awkward.bookings)
    assert_same_rows(
        job.issues.read().drop("batch_id"),
        build_issue_log({"bookings": awkward.bookings}),
    )


def test_late_booking_replaces_unmatched_won_deal_row(spark, tmp_path):
    wins, bookings = (
        LandingZone(spark, tmp_path, layout) for layout in (DEAL_HISTORY, BOOKINGS)
    )
    sent_at = datetime(2025, 3, 3, 12)
    tolerance = timedelta(days=14)
    epsilon = timedelta(microseconds=1)

    def run_matching():
        cli.main(
            [
                "stream",
                "won-deals",
                f"--landing={tmp_path}",
                f"--location={tmp_path}/job",
            ]
        )
        result_df = WonDealMatchingStream(spark, f"{tmp_path}/job").result()
        return result_df.select("record_id", "row_index", "amounts_agree")

    wins.add("record_id opp_id stage sent_at", (7, 1, "Won", sent_at))
    columns = "row_index opp_id received_at"
    bookings.add(
        columns,
        (0, 1, sent_at + tolerance + epsilon),
        (1, 1, sent_at - tolerance - epsilon),
    )
    assert_same_rows(run_matching(), [(7, None, False)])

    bookings.add(columns, (2, 1, sent_at + tolerance), (3, 1, sent_at - tolerance))
    assert_same_rows(run_matching(), [(7, 2, True), (7, 3, True)])

    wins.add("record_id opp_id stage sent_at", (7, 1, "Won", sent_at))
    assert_same_rows(run_matching(), [(7, 2, True), (7, 3, True)])


def test_matches_are_found_across_time_bucket_boundaries(spark, tmp_path):
    wins, bookings = (
        LandingZone(spark, tmp_path, layout) for layout in (DEAL_HISTORY, BOOKINGS)
    )
    timestamps = {
        day: datetime(2025, 3, 1, 12) + timedelta(days=day) for day in range(12)
    }
    for batch_index in (0, 1):
        events = [
            (day, ts) for day, ts in timestamps.items() if day // 3 % 2 == batch_index
        ]
        wins.add(
            "record_id sent_at opp_id stage", *[(*event, 1, "Won") for event in events]
        )
        bookings.add("row_index received_at opp_id", *[(*event, 1) for event in events])

    job = WonDealMatchingStream(spark, str(tmp_path / "job"), tolerance_days=2)
    matches = job.catch_up(wins.stream, bookings.stream).select(
        "record_id", "row_index"
    )
    assert_same_rows(
        matches, [(a, b) for a in timestamps for b in timestamps if abs(a - b) <= 2]
    )


def test_file_intake_skips_duplicate_file_after_restart(spark, tmp_path):
    # The record with an extra field and the truncated header are synthetic test data.
    csv_text = "Region,Type,Product,Net New ACV Target\nAMER,Direct,Keel,1\nAMER,Direct,Keel,1,000\n"
    landing = LandingZone(spark, tmp_path, FEED_FILES)
    columns = "file_id feed content"
    landing.add(
        columns,
        (1, "targets", csv_text),
        (2, "targets", csv_text),
        (3, "targets", "Region"),
    )
    location = str(tmp_path / "job")
    run_until_stopped(
        FileIntakeStream(spark, location), [landing.stream], 0, after_storing=True
    )

    landing.add(columns, (0, "targets", csv_text), (4, "notes", csv_text))
    job = FileIntakeStream(spark, location)
    assert_same_rows(
        job.catch_up(landing.stream),
        [("targets", 4, 1, 2, 1, 1, 1), ("notes", 1, 0, 0, 1, 1, 1)],
    )
    targets = spark.read.parquet(f"{location}/records/feed=targets")
    assert collect_tuples(targets, "file_id", "fields") == [
        (1, ["AMER", "Direct", "Keel", "1"])
    ]
    assert_same_rows(
        job.malformed_records.read().select("file_id", "row_index"), [(1, 1), (4, 1)]
    )
    assert collect_tuples(job.rejected_files.read(), "file_id", "content") == [
        (3, "Region")
    ]
