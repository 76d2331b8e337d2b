"""Deal ledger with one row per deal, reconciled from bookings, open deals and weekly exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from dealtally.model import LOST, WON
from dealtally.operators.cells import conform_dimensions
from dealtally.operators.history import BOOKING_ORDER
from dealtally.operators.rows import union_by_name
from dealtally.runtime import run_concurrently
from dealtally.sources.warehouse import Warehouse

LEDGER_TABLE = "deal_ledger"
QUARANTINE_TABLE = "deal_ledger_quarantine"

_VALUE_COLUMNS = ("account_id", "product", "manager", "acv", "close_date")
# Sort keys that determine a deal's latest row in each table. The last column is the row ID.
_ORDER_COLUMNS_BY_TABLE = {
    "bookings": BOOKING_ORDER,
    "open_deals": ("row_index",),
    "deal_history": ("export_date", "record_id"),
}


def write_deal_ledger(
    bookings: DataFrame, open_deals: DataFrame, history: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the ledger from the three typed tables and return it.

    A deal is ``booked`` if it has a booking, otherwise ``open`` if it has an open row. If it has
    neither, its latest export determines whether it is ``lost``, ``won_unbooked`` or ``vanished``.
    Values come from the row that determined the status, and ``conflict`` flags disagreement with
    another table. Rows with a null ``opp_id`` are written to the quarantine table with their
    ``source_table`` and ``source_row``.
    """
    tables = {
        name: conform_dimensions(df).withColumnRenamed("amount", "acv")
        for name, df in zip(_ORDER_COLUMNS_BY_TABLE, (bookings, open_deals, history))
    }
    quarantined = union_by_name(
        df.where(col("opp_id").isNull()).select(
            lit(name).alias("source_table"),
            col(_ORDER_COLUMNS_BY_TABLE[name][-1]).alias("source_row"),
            *_VALUE_COLUMNS,
        )
        for name, df in tables.items()
    )
    outputs = {
        LEDGER_TABLE: _build_ledger(tables),
        QUARANTINE_TABLE: quarantined.hint("rebalance"),
    }
    warehouse.create_schema()
    writes = [partial(warehouse.materialize, df, name) for name, df in outputs.items()]
    run_concurrently(warehouse.spark, writes)
    return warehouse.table(LEDGER_TABLE)


def _build_ledger(tables: dict[str, DataFrame]) -> DataFrame:
    """Full outer join each table's latest row per deal, implemented as a single aggregation."""

    def pack_as_struct(name: str) -> DataFrame:
        stage_cols = ["stage"] if name == "deal_history" else []
        return tables[name].select(
            "opp_id",
            struct(*_ORDER_COLUMNS_BY_TABLE[name], *_VALUE_COLUMNS, *stage_cols).alias(
                name
            ),
        )

    deals = (
        union_by_name(map(pack_as_struct, tables))
        .where(col("opp_id").isNotNull())
        .groupBy("opp_id")
        .agg(
            *(F.max(name).alias(name) for name in tables),
            F.min("deal_history.export_date").alias("first_export"),
        )
    )
    is_booked = col("bookings").isNotNull()
    is_open = col("open_deals").isNotNull()
    was_lost, was_won = (
        col("deal_history.stage").eqNullSafe(stage) for stage in (LOST, WON)
    )
    status = when(is_booked, "booked").when(is_open, "open").when(was_lost, "lost")
    value_cols = (
        when(is_booked, col("bookings")[name])
        .when(is_open, col("open_deals")[name])
        .otherwise(col("deal_history")[name])
        .alias(name)
        for name in _VALUE_COLUMNS
    )
    has_conflict = when(is_booked, is_open | was_lost).otherwise(
        is_open & (was_lost | was_won)
    )
    return deals.select(
        "opp_id",
        status.when(was_won, "won_unbooked").otherwise("vanished").alias("status"),
        *value_cols,
        "first_export",
        col("deal_history.export_date").alias("last_export"),
        col("deal_history.stage").alias("last_stage"),
        has_conflict.alias("conflict"),
    )
