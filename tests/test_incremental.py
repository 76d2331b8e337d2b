"""Test incremental tables with duplicate, out-of-order and interrupted batches."""

from datetime import date, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, ntile, rand, sequence, transform

from dealtally.incremental.current_deals import BookedDeals, CurrentOpenDeals
from dealtally.incremental.pacing_tables import IncrementalPacing, pacing_backfill
from dealtally.incremental.versions import DealVersions
from dealtally.plans.reports import daily_pacing
from dealtally.runtime import session_settings, snapshot
from dealtally.sources.filesystem import Folder
from dealtally.sources.keyed_table import KeyedTable
from dealtally.sources.layouts import BOOKINGS, FISCAL_PERIODS, FORECAST, TARGETS
from tests.awkward_tables import EXPORT_DATES
from tests.support import (
    Stop,
    assert_same_rows,
    cleaned,
    counting_rows,
    history,
    raw,
    sql_rows,
    collect_tuples,
    week,
)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Make the named batch fail once, after its rows are written but before they are committed."""

    def inject_failure(batch_id):
        add_marker = Folder.add_marker

        def fail_once(folder, name):
            if name.endswith(batch_id):
                monkeypatch.undo()
                raise Stop
            add_marker(folder, name)

        monkeypatch.setattr(Folder, "add_marker", fail_once)
        return pytest.raises(Stop)

    return inject_failure


@pytest.mark.parametrize(
    ("settings", "superseded"),
    [({"fold_every": 1}, 4), ({"fold_every": 3}, 3), ({"max_waiting_bytes": 0}, 8)],
)
def test_keyed_table_upserts_and_deletes_by_key(spark, tmp_path, settings, superseded):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], **settings)
    expected = {}
    batches = [
        {"a": 1, None: 2, "z": -1},
        {"a": None, "b": 3},
        {None: -1},
        {},
        {None: 4, "b": -1},
    ]
    for i, changes in enumerate(batches):
        changes_df = spark.createDataFrame(list(changes.items()), schema)
        assert table.merge(f"step-{i}", changes_df, delete_if=col("value") < 0)
        assert not table.merge("step-0", changes_df)
        expected = {
            key: value for key, value in (expected | changes).items() if value != -1
        }
        assert_same_rows(table.read(), list(expected.items()))
    assert table.applied() == [f"step-{i}" for i in range(5)]
    assert len(table.superseded_paths()) == superseded


def test_compaction_scales_with_change_volume(spark, tmp_path):
    def open_table(**settings):
        schema = "key long, version int"
        return KeyedTable(
            spark, str(tmp_path), schema, ["key"], ["version"], **settings
        )

    def make_batch(version, *bounds):
        return spark.range(*bounds).select(
            col("id").alias("key"), lit(version).alias("version")
        )

    def get_base_files(table):
        return {file for file in table.read().inputFiles() if "-base-" in file}

    def count_by_version(table):
        return dict(collect_tuples(table.read().groupBy("version").count()))

    table = open_table(fold_every=2, max_waiting_bytes=10_000)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        table.merge("all", make_batch(1, 80_000))
    initial_files = get_base_files(table)
    table.merge("deletion", make_batch(2, 5, 6), delete_if=lit(True))
    for i in range(3):
        table.merge(f"small-{i}", make_batch(2, i, i + 1))
    table.merge("outdated", make_batch(0, 10))
    assert len(initial_files) == 8 and get_base_files(table) == initial_files
    assert count_by_version(table) == {1: 79_996, 2: 3}
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and plan.count("BroadcastHashJoin") == 2
    )

    table.merge("large", make_batch(3, 100, 4_100))
    assert len(initial_files - get_base_files(table)) == 1
    table.merge("outdated-again", make_batch(1, 10))

    superseded = table.superseded_paths()
    open_table().expire()
    assert superseded and table.superseded_paths() == superseded
    table.expire()
    assert table.superseded_paths() == []
    assert count_by_version(open_table()) == {1: 75_996, 2: 3, 3: 4_000}


def test_large_batches_are_compacted_together_and_never_broadcast(spark, tmp_path):
    schema = "key long, version int, filler array<double>"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["version"])

    def merge(version, num_keys):
        # Random numbers do not compress: 2,200 such rows take over 16 MiB.
        filler = transform(sequence(lit(1), lit(1_000)), lambda _: rand(version))
        df = spark.range(num_keys).toDF("key")
        table.merge(
            str(version), df.withColumns({"version": lit(version), "filler": filler})
        )
        return len(list(tmp_path.glob("*-base-*")))

    assert [merge(version, 2_203 - version) for version in (1, 2, 3)] == [1, 1, 1]
    assert (
        "Broadcast" not in table.read()._jdf.queryExecution().executedPlan().toString()
    )
    assert dict(collect_tuples(table.read().groupBy("version").count())) == {
        1: 1,
        2: 1,
        3: 2_200,
    }
    assert merge(4, 1) == 2
    assert all("-base-" in file for file in table.read().inputFiles())


def test_changes_too_large_to_broadcast_respect_precedence(spark, tmp_path):
    settings = {"precedence": ["version"], "fold_every": 3, "max_broadcast_bytes": 0}
    table = KeyedTable(
        spark, str(tmp_path), "key int, version int", ["key"], **settings
    )
    steps = [
        ([(1, 5, False), (None, 5, False)], [(1, 5), (None, 5)]),
        ([(1, 6, True), (None, 4, True)], [(None, 5)]),
        ([(1, 5, False), (None, 7, False)], [(None, 7)]),
        ([(2, 1, False), (None, 7, True)], [(2, 1)]),
        ([(1, 7, False), (None, 6, False)], [(1, 7), (2, 1)]),
    ]
    for i, (changes, expected) in enumerate(steps):
        changes_df = spark.createDataFrame(changes, f"{table.schema}, deletes boolean")
        table.merge(str(i), changes_df, delete_if=col("deletes"))
        assert_same_rows(table.read(), expected)
    assert len(list(tmp_path.glob("*-base-*"))) == 2
    assert not list(tmp_path.glob("*-folded-*"))


def test_bookings_upsert_is_idempotent_and_order_independent(
    spark, tmp_path, stop_before_commit
):
    columns = "row_index opp_id received_at net_new_acv_usd"
    april = datetime(2025, 4, 1)
    may = datetime(2025, 5, 1)
    early = raw(spark, BOOKINGS, columns, (9, 1, april, "10"), (1, 2, april, "20"))
    late = raw(
        spark,
        BOOKINGS,
        columns,
        (2, 1, may, "11"),
        (3, 1, may, None),
        (4, None, may, "5"),
    )
    deals = BookedDeals(spark, str(tmp_path))

    deals.upsert("late", late)
    with stop_before_commit("early"):
        deals.upsert("early", early)
    assert collect_tuples(deals.table.read(), "opp_id", "row_index") == [(1, 3)]

    for batch_id, batch_df in [
        ("early", early),
        ("late", late),
        ("early-again", early),
    ]:
        deals.upsert(batch_id, batch_df)
    stored = deals.table.read().select("opp_id", "row_index", "net_new_acv_usd")
    assert_same_rows(stored, [(1, 3, None), (2, 1, 20)])
    assert collect_tuples(deals.quarantine.read(), "row_index", "delivery") == [
        (4, "late")
    ]


def test_weekly_merge_resumes_at_the_first_unapplied_export(
    spark, tmp_path, stop_before_commit
):
    records = history(
        spark,
        "export_date opp_id stage",
        *[(week(0), opp_id, "Prospect") for opp_id in (1, 2, 3, None)],
        *[(week(1), 1, "Won"), (week(1), 1, None), (week(1), 2, "Lost")],
        *[(week(2), 1, "Commit"), (week(2), 1, "Won"), (week(2), 2, "Qualify")],
        (week(2), None, "Won"),
    )
    deals = CurrentOpenDeals(spark, str(tmp_path))
    with stop_before_commit(week(2).isoformat()):
        deals.merge_exports(records)
    assert_same_rows(
        deals.table.read().select("opp_id", "stage"), [(1, None), (3, "Prospect")]
    )

    deals = CurrentOpenDeals(spark, str(tmp_path))
    assert deals.merge_exports(records) == [week(2)]
    assert deals.merge_exports(records) == []
    stored = deals.table.read().select("opp_id", "stage")
    assert_same_rows(stored, [(2, "Qualify"), (3, "Prospect")])
    assert_same_rows(deals.quarantine.read().select("record_id"), [(3,), (10,)])


def test_merge_applies_late_records_and_ignores_stale_records(spark, tmp_path):
    columns = "record_id export_date opp_id stage"
    on_time = [(n, week(n // 2), 1 + n % 2, "Prospect") for n in range(6)]
    on_time += [(6, week(2), 3, "Lost"), (7, week(2), None, "Won")]
    late = [
        (10, week(2), 1, "Won"),
        (11, week(2), 4, "Qualify"),
        (12, week(1), 3, "Commit"),
        (13, week(1), 2, "Propose"),
        (14, week(2), None, "Lost"),
    ]
    deals = CurrentOpenDeals(spark, f"{tmp_path}/a")
    versions = DealVersions(spark, f"{tmp_path}/b")
    for batch in (on_time, late):
        for table in (deals, versions):
            table.merge_exports(history(spark, columns, *batch))

    still_open = collect_tuples(deals.table.read(), "opp_id", "stage")
    assert_same_rows(still_open, [(2, "Prospect"), (4, "Qualify")])
    assert_same_rows(
        collect_tuples(deals.quarantine.read(), "record_id"), [(7,), (14,)]
    )
    assert dict(collect_tuples(versions.table.read().groupBy("opp_id").count())) == {
        1: 2,
        2: 3,
        3: 2,
        4: 1,
    }

    versions.merge_exports(history(spark, columns, (20, week(1), 2, "Prospect")))
    collapsed = versions.table.read().where("opp_id = 2")
    assert collect_tuples(collapsed, "version_no", "valid_from", "valid_to") == [
        (1, week(0), None)
    ]


@pytest.mark.parametrize(
    ("kind", "name"),
    [
        (CurrentOpenDeals, "merge_weekly_exports"),
        (DealVersions, "deal_version_history"),
    ],
)
def test_merging_in_arrival_order_matches_full_rebuild(
    spark, awkward, tmp_path, kind, name
):
    table = kind(spark, str(tmp_path))
    batch_number = ntile(3).over(Window.orderBy("sent_at", "record_id"))
    batched_df = snapshot(awkward.history.withColumn("part", batch_number))
    assert (
        batched_df.select("export_date", "part").distinct().count()
        > len(EXPORT_DATES) + 2
    )
    for i in (1, 2, 3):
        table.merge_exports(batched_df.where(col("part") == i))
    assert_same_rows(table.table.read(), sql_rows(awkward, f"SELECT * FROM {name}"))


def test_incremental_versions_match_full_rebuild(spark, awkward, tmp_path):
    versions = DealVersions(spark, str(tmp_path))
    for export_date in [*EXPORT_DATES, EXPORT_DATES[1]]:
        versions.merge_exports(awkward.history.where(col("export_date") == export_date))
    assert_same_rows(
        versions.table.read(), sql_rows(awkward, "SELECT * FROM deal_version_history")
    )

    as_of_query = f"""SELECT opp_id, last(stage ORDER BY export_date)
        FROM weekly_records WHERE export_date <= DATE '{EXPORT_DATES[2]}' GROUP BY opp_id"""
    stored = versions.as_of(EXPORT_DATES[2]).select("opp_id", "stage")
    assert_same_rows(stored, sql_rows(awkward, as_of_query))


def test_new_export_does_not_shuffle_existing_history(spark, tmp_path, no_broadcasts):
    rows = [(week(n), opp_id, f"${n}") for n in range(41) for opp_id in range(20)]
    records = snapshot(history(spark, "export_date opp_id net_new_acv_usd", *rows))
    versions = DealVersions(spark, str(tmp_path))
    versions.merge_exports(records.where(col("export_date") < week(40)))
    with counting_rows(spark) as row_counts:
        versions.merge_exports(records.where(col("export_date") == week(40)))
    assert 0 < row_counts["shuffled"] < len(rows) / 4
    assert versions.table.read().count() == len(rows)


def test_initial_load_with_distinct_keys_is_written_and_read_without_shuffle(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], max_broadcast_bytes=0)
    with counting_rows(spark) as row_counts:
        table.merge(
            "first", spark.range(4), delete_if=col("id") == 0, distinct_keys=True
        )
        assert_same_rows(table.read(), [(1,), (2,), (3,)])
    assert row_counts["read"] and not row_counts["shuffled"]
    assert not table.merge("first", spark.range(9), distinct_keys=True)
    table.merge(
        "second", spark.range(2, 5), delete_if=col("id") == 2, distinct_keys=True
    )
    assert_same_rows(table.read(), [(1,), (3,), (4,)])


def test_versions_handle_nulls_duplicates_and_missing_dates(spark, tmp_path):
    batches = [
        [],
        [(1, week(0), 1, None), (1, week(0), 1, None), (2, week(0), None, "Won")],
        [
            (3, week(0), 2, "Qualify"),
            (4, week(1), 2, "Prospect"),
            (5, week(1), 1, None),
        ],
        [(6, None, 2, "Prospect"), (7, None, 3, "Prospect"), (8, week(3), 1, "Won")],
        [(9, week(2), 1, "Won"), (10, week(2), 2, "Won"), (11, week(2), 3, "Won")],
        [(12, date.min, 4, "")],
    ]
    versions = DealVersions(spark, str(tmp_path))
    for rows in batches:
        versions.merge_exports(
            history(spark, "record_id export_date opp_id stage", *rows)
        )
    assert_same_rows(
        versions.table.read().select(
            "opp_id", "version_no", "valid_from", "valid_to", "stage"
        ),
        [
            (1, 1, week(0), week(2), None),
            (1, 2, week(2), None, "Won"),
            (2, 2, week(0), week(1), "Qualify"),
            (2, 3, week(1), week(2), "Prospect"),
            (2, 4, week(2), None, "Won"),
            (3, 2, week(2), None, "Won"),
            (4, 1, date.min, None, None),
        ],
    )


def test_late_churn_shortens_cumulative_pacing_series(
    spark, tmp_path, stop_before_commit
):
    columns = "reporting_region close_date net_new_acv_usd"
    first = cleaned(
        spark, BOOKINGS, columns, ("AMER", "4/2/25", "10"), ("AMER", "4/9/25", "5")
    )
    late = cleaned(
        spark, BOOKINGS, columns, ("AMER", "4/9/25", "-5"), ("EMEA", "4/1/25", "7")
    )
    plan = [
        cleaned(spark, feed, "region", ("AMER",), ("EMEA",))
        for feed in (FORECAST, TARGETS)
    ]
    pacing = IncrementalPacing(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="set_plan"):
        pacing.fold_in("first", first)

    pacing.set_plan(*plan)
    pacing.fold_in("first", first)
    with stop_before_commit("late"):
        pacing.fold_in("late", late)
    assert pacing.table.read().dropna(subset="cumulative_acv").count() == 9

    pacing.fold_in("late", late)
    pacing.fold_in("late", late)
    assert pacing.table.read().dropna(subset="cumulative_acv").count() == 2 + 1
    assert_same_rows(pacing.table.read(), daily_pacing(first.union(late), *plan))


def test_backfill_overwrites_only_selected_quarter(spark, tmp_path):
    periods = raw(
        spark,
        FISCAL_PERIODS,
        "kind first_day last_day",
        ("quarter", date(2025, 1, 1), date(2025, 3, 31)),
        ("quarter", date(2025, 4, 1), date(2025, 6, 30)),
    )

    def backfill(selected_periods, *rows):
        bookings = cleaned(spark, BOOKINGS, "close_date net_new_acv_usd", *rows)
        stored = pacing_backfill(bookings, selected_periods, str(tmp_path)).groupBy(
            "period_id"
        )
        return sorted(collect_tuples(stored.agg(count("*"), F.sum("daily_acv"))))

    q2 = periods.where("period_id = 1")
    assert backfill(periods, ("1/5/25", "1"), ("4/5/25", "2")) == [
        (0, 90, 1),
        (1, 91, 2),
    ]
    assert backfill(q2, ("1/5/25", "7"), ("4/5/25", "8")) == [(0, 90, 1), (1, 91, 8)]
    assert backfill(q2, ("1/5/25", "7")) == [(0, 90, 1)]
