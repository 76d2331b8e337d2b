"""Build reports from the warehouse tables, publish them, and write the dashboard extracts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from dealtally.functions.money import total
from dealtally.model import CELL_KEYS, REPORTING_QUARTER, Period
from dealtally.operators.cells import sort_report
from dealtally.operators.pacing import DAY_COLUMN
from dealtally.operators.rows import union_by_name
from dealtally.plans import reports, views
from dealtally.plans.load import FeedLocations, load_all_feeds
from dealtally.runtime import run_concurrently, releasing_snapshots, snapshot
from dealtally.sources.csv_extracts import write_csv_extract, read_extract_lines
from dealtally.sources.warehouse import Warehouse

# The columns that the dashboards read from each extract.
EXTRACTS = {
    "forecast": (
        "region",
        "level",
        "manager",
        "product",
        "forecast_value",
        "dq_flag",
        "dq_check",
    ),
    "targets": (
        "region",
        "hierarchy",
        "status",
        "type",
        "product",
        "net_new_acv_target",
        "dq_flag",
        "dq_check",
    ),
    "forecast_attainment": (*CELL_KEYS, "forecast", "target", "attainment_ratio"),
    "open_deal_coverage": (
        *CELL_KEYS,
        "open_acv",
        "bookings",
        "target",
        "coverage_ratio",
    ),
}
_VIEWS = ("forecast_attainment", "open_deal_coverage")
# The column summed for each report's control total in the refresh summary.
_CONTROL_AMOUNTS = {
    "forecast_attainment": "forecast",
    "open_deal_coverage": "open_acv",
    "daily_pacing": "daily_acv",
    "pacing_rollup": "daily_acv",
}


def publish_forecast_attainment(warehouse: Warehouse) -> DataFrame:
    """Replace the ``forecast_attainment`` view and return it."""
    warehouse.publish_view(views.forecast_attainment(warehouse), "forecast_attainment")
    return warehouse.table("forecast_attainment")


def publish_open_deal_coverage(
    warehouse: Warehouse, period: Period = REPORTING_QUARTER
) -> DataFrame:
    """Replace the ``open_deal_coverage`` view and return it."""
    warehouse.publish_view(
        views.open_deal_coverage(warehouse, period), "open_deal_coverage"
    )
    return warehouse.table("open_deal_coverage")


def read_report_views(warehouse: Warehouse) -> DataFrame:
    """Union the current rows of both report views, with each cell's ``amount`` and ``ratio``."""
    renames_by_view = {
        "forecast_attainment": {"forecast": "amount", "attainment_ratio": "ratio"},
        "open_deal_coverage": {"open_acv": "amount", "coverage_ratio": "ratio"},
    }
    return union_by_name(
        warehouse.table(view)
        .withColumnsRenamed(renames)
        .withColumn("report", lit(view))
        for view, renames in renames_by_view.items()
    ).select("report", *CELL_KEYS, "amount", "bookings", "target", "ratio")


def publish_daily_pacing(
    warehouse: Warehouse, period: Period = REPORTING_QUARTER
) -> DataFrame:
    """Overwrite the ``daily_pacing`` table and return it sorted by cell and day."""
    tables = map(warehouse.table, ["bookings", "forecast", "targets"])
    warehouse.materialize(reports.daily_pacing(*tables, period), "daily_pacing")
    return sort_report(warehouse.table("daily_pacing"), [*CELL_KEYS, DAY_COLUMN])


def publish_pacing_rollup(
    warehouse: Warehouse, period: Period = REPORTING_QUARTER
) -> DataFrame:
    """Overwrite the ``pacing_rollup`` table and return it sorted by day."""
    report = reports.pacing_rollup(warehouse.table("bookings"), period)
    warehouse.materialize(report, "pacing_rollup")
    return sort_report(warehouse.table("pacing_rollup"), [DAY_COLUMN])


def export_dashboard_extracts(tables: Mapping[str, DataFrame], output_dir: str) -> None:
    """Overwrite the four extracts from the same-named tables, one folder each in ``output_dir``.

    Optional columns missing from a feed are written as nulls to keep the schema stable.
    """

    def export_extract(name: str) -> None:
        df = tables[name]
        missing_cols = {
            c: lit(None).cast("string") for c in EXTRACTS[name] if c not in df.columns
        }
        write_csv_extract(
            df.withColumns(missing_cols).select(*EXTRACTS[name]), output_dir, name
        )

    run_concurrently(
        tables["forecast"].sparkSession,
        [partial(export_extract, name) for name in EXTRACTS],
    )


def read_dashboard_extracts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the data records of all extracts in ``output_dir`` as ``extract_name`` and ``line``."""
    return union_by_name(
        read_extract_lines(spark, f"{output_dir}/{name}").select(
            lit(name).alias("extract_name"), "line"
        )
        for name in EXTRACTS
    )


@releasing_snapshots
def refresh_and_report(
    feeds: FeedLocations, warehouse: Warehouse, period: Period, output_dir: str
) -> DataFrame:
    """Run the full pipeline: load the CSV feeds, publish reports and export dashboard extracts.

    Every step overwrites its output, so an interrupted run can safely be retried. Returns the row
    count and total amount of each published report.
    """
    load_all_feeds(feeds, warehouse)
    run_concurrently(
        warehouse.spark,
        [
            partial(publish_forecast_attainment, warehouse),
            partial(publish_open_deal_coverage, warehouse, period),
            partial(publish_daily_pacing, warehouse, period),
            partial(publish_pacing_rollup, warehouse, period),
        ],
    )
    published = {name: warehouse.table(name) for name in {*EXTRACTS, *_CONTROL_AMOUNTS}}
    published |= _materialize_views({name: published[name] for name in _VIEWS})
    export_dashboard_extracts(published, output_dir)
    return union_by_name(
        published[report].agg(
            lit(report).alias("report"),
            count("*").alias("row_count"),
            total(amount_col).alias("amount"),
        )
        for report, amount_col in _CONTROL_AMOUNTS.items()
    )


def _materialize_views(report_views: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize the views to avoid recomputation and return each one sorted by cell.

    The views run as a single query, so Spark builds their shared manager-channel lookup only once.
    """
    tagged_dfs = (
        df.withColumn("report", lit(name)) for name, df in report_views.items()
    )
    combined = snapshot(union_by_name(tagged_dfs))
    return {
        name: sort_report(
            combined.where(col("report") == name).select(df.columns), CELL_KEYS
        )
        for name, df in report_views.items()
    }
