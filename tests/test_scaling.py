"""Scalability tests for query plans, skew handling, partitioning and snapshot storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    greatest,
    grouping_id,
    lit,
    spark_partition_id,
)

from dealtally import runtime
from dealtally.analytics import queries as analytics
from dealtally.analytics.bookings import bookings_cube
from dealtally.audits import queries as audits
from dealtally.cli import discover_queries
from dealtally.intake.files import scan_feed_files, validate_feed_files
from dealtally.operators.ranking import rank_descending, add_running_totals
from dealtally.operators.skew import lookup_join
from dealtally.plans import reports
from dealtally.runtime import session_settings
from dealtally.sources.layouts import FEEDS
from tests.support import assert_same_rows, collect_tuples

REPORTS = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__ in (analytics.__name__, audits.__name__)
}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def many_tasks(spark, no_broadcasts):
    """Disable adaptive query execution so Spark does not coalesce or split partitions."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        yield


@pytest.mark.parametrize("name", REPORTS)
def test_report_has_no_cross_joins_or_python_udfs(awkward, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas",
        plan(REPORTS[name](awkward.spark, awkward.path)),
    )


def test_cleaning_and_file_validation_do_not_shuffle(spark, sample):
    dfs = [sample.cleaned(feed) for feed in FEEDS]
    dfs += [scan_feed_files(sample.feed_files), validate_feed_files(sample.feed_files)]
    assert not any(re.search("Exchange|Python", plan(df)) for df in dfs)


def test_pacing_scans_bookings_once_with_pushdown_and_column_pruning(spark, sample):
    snapshot_df = runtime.snapshot(sample.bookings)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan_lines = plan(
            reports.daily_pacing(snapshot_df, sample.forecast, sample.targets)
        ).splitlines()
    (scan,) = [
        line for line in plan_lines if "FileScan" in line and "close_date" in line
    ]
    assert "GreaterThanOrEqual(close_date,2025-04-01)" in scan
    assert "opp_name" not in scan


@pytest.mark.parametrize("query", [analytics.top_open_deals, audits.audit_sample])
def test_top_n_limit_is_applied_before_shuffle(spark, sample, query):
    assert re.search("WindowGroupLimit.*Partial", plan(query(spark, sample.path)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_distributes_skewed_keys_and_matches_unsalted_join(
    spark, many_tasks, how
):
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key")
    skewed_df = spark.range(90_000).select("id", key)
    lookup_df = spark.range(150_000).select(
        expr("id div 2 AS key"), col("id").alias("value")
    )

    joined = lookup_join(skewed_df, lookup_df, ["key"], how, salt="id")
    expected = skewed_df.join(lookup_df, "key", how)
    checksum = [F.count("*"), F.sum(F.hash(*expected.columns))]
    assert joined.columns == expected.columns
    assert joined.agg(*checksum).first() == expected.agg(*checksum).first()
    sizes = [
        size for _, size in collect_tuples(joined.groupBy(spark_partition_id()).count())
    ]
    assert max(sizes) < 0.25 * sum(sizes)


def test_running_totals_and_ranks_are_correct_across_partitions(spark, many_tasks):
    df = spark.range(1000).withColumn("value", greatest(col("id") % 300, lit(100)))
    totals = add_running_totals(df, [desc("id")], place=lit(1), so_far=col("id"))
    expected = [(n, 1000 - n, sum(range(n, 1000))) for n in range(1000)]
    assert_same_rows(totals.drop("value"), expected)
    assert len(set(collect_tuples(totals.where("place > 0"), spark_partition_id()))) > 2

    values = [value for (value,) in collect_tuples(df, "value")]
    ranks = [
        (n, value, 1 + sum(other > value for other in values))
        for n, value in enumerate(values)
    ]
    assert_same_rows(rank_descending(df, "value", "rank", identity="id"), ranks)


def test_cube_shuffle_partitions_scale_with_booking_count(spark):
    def make_bookings(num_rows):
        return spark.range(num_rows).selectExpr(
            "DATE '2025-04-01' + int(id % 90) AS close_date",
            "nullif(id % 101, 0) AS account_id",
            "CAST(id AS decimal(18,2)) AS amount",
            *(
                f"string(nullif(hash(id, '{name}') % 2, 0)) AS {name}"
                for name in dimensions
            ),
        )

    def get_partition_counts(cube):
        exchange_pattern = (
            r"hashpartitioning\(quarter_start#\w+, account_id#\w+, (\d+)\)"
        )
        return [int(count) for count in re.findall(exchange_pattern, plan(cube))]

    dimensions = ["region", "product", "channel_type", "outcome"]
    assert get_partition_counts(bookings_cube(make_bookings(60_000_000))) == [300]
    assert get_partition_counts(bookings_cube(make_bookings(120_000_000))) == [600]

    bookings = make_bookings(1_000)
    measures = [
        grouping_id(),
        F.count("*"),
        F.sum("amount"),
        count_distinct("account_id"),
    ]
    cube = bookings_cube(bookings, rows_per_task=50)
    assert_same_rows(
        cube.select(*dimensions, "rolled_up", "booking_rows", "net_acv", "accounts"),
        bookings.cube(*dimensions).agg(*measures),
    )


def test_snapshots_persist_under_scratch_root_until_released(spark):
    snapshot_df = runtime.snapshot(spark.range(3))
    file = Path(snapshot_df.inputFiles()[0].removeprefix("file:"))
    assert file.is_relative_to(runtime.get_scratch_root(spark).removeprefix("file:"))

    runtime.release_snapshots(
        snapshot_df.where("id > 0"), spark.read.parquet(str(file))
    )
    assert file.exists()
    runtime.release_snapshots(snapshot_df)
    assert not file.exists()


def test_job_releases_intermediate_snapshots_not_read_by_result(spark):
    files = {}

    def create_snapshot(name):
        snapshot_df = runtime.snapshot(spark.range(3))
        files[name] = Path(snapshot_df.inputFiles()[0].removeprefix("file:"))
        return snapshot_df

    @runtime.releasing_snapshots
    def run_job(input_df):
        runtime.run_concurrently(spark, [lambda: create_snapshot("in a thread")])
        runtime.releasing_snapshots(create_snapshot)("from an inner job")
        input_df.count()
        return create_snapshot("returned").where("id > 0")

    assert run_job(create_snapshot("given")).count() == 2
    assert {name for name, file in files.items() if file.exists()} == {
        "given",
        "returned",
    }


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={"spark.master": "yarn"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_scratch_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert runtime.get_scratch_root(cluster_session) == "hdfs:///shared"
