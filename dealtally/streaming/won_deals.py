"""Match won deals in the export stream against the bookings stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
    unix_date,
    when,
)

from dealtally.model import WON
from dealtally.operators.cleaning import cast_columns
from dealtally.operators.rows import union_by_name
from dealtally.operators.skew import lookup_join
from dealtally.runtime import (
    run_concurrently,
    measured_snapshot,
    release_snapshots,
    snapshot,
)
from dealtally.sources.keyed_table import KeyedTable
from dealtally.sources.layouts import BOOKINGS, DEAL_HISTORY
from dealtally.streaming.job import StreamJob

# An event is either a win (identified by record_id) or a booking (identified by row_index).
_EVENT_SCHEMA = """record_id bigint, row_index bigint, opp_id bigint, moment timestamp_ntz,
    acv decimal(18,2), slot bigint"""
_MATCH_SCHEMA = """record_id bigint, row_index bigint, opp_id bigint, won_acv decimal(18,2),
    booked_acv decimal(18,2), amounts_agree boolean"""


class WonDealMatchingStream(StreamJob):
    """Match each win to bookings for the same deal received within ``tolerance_days`` of it.

    A stream-stream outer join requires a watermark, which would drop late rows and delay new wins.
    Instead, both streams are stored partitioned by time bucket (``slot``), and each batch is joined
    against the slots in its tolerance window. A win is stored as unmatched, with a null
    ``row_index``, until a match deletes that row.
    """

    def __init__(
        self, spark: SparkSession, location: str, tolerance_days: int = 14
    ) -> None:
        super().__init__(spark, location)
        self._tolerance_days = tolerance_days
        self.events = self.batch_table("events", _EVENT_SCHEMA, "slot")
        self.table = KeyedTable(
            spark, f"{location}/matches", _MATCH_SCHEMA, ["record_id", "row_index"]
        )

    def transform(self, raw_history: DataFrame, raw_bookings: DataFrame) -> DataFrame:
        def to_events(df: DataFrame, id_column: str, time_column: str) -> DataFrame:
            acv = col("net_new_acv_usd").alias("acv")
            return df.select(id_column, "opp_id", col(time_column).alias("moment"), acv)

        wins = cast_columns(raw_history, DEAL_HISTORY).where(col("stage") == WON)
        bookings = cast_columns(raw_bookings, BOOKINGS)
        events = [
            to_events(wins, "record_id", "sent_at"),
            to_events(bookings, "row_index", "received_at"),
        ]
        return (
            union_by_name(events)
            .where(col("opp_id").isNotNull())
            .withColumn("slot", self._slot(0))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        first_slot, last_slot = self._slots_in_reach()
        batch_events, metrics = measured_snapshot(
            batch_df.distinct().withColumn("batch_id", lit(batch_id)),
            slots=array_union(collect_set(first_slot), collect_set(last_slot)),
        )
        existing_events = self.events.read_partitions(metrics["slots"]).where(
            col("batch_id") < batch_id
        )
        is_win = col("record_id").isNotNull()
        existing_wins = existing_events.where(is_win)
        new_bookings = batch_events.where(~is_win)
        new_wins = snapshot(
            batch_events.where(is_win).join(existing_wins, "record_id", "left_anti")
        )

        matches = union_by_name(
            [
                self._matches(
                    new_wins,
                    union_by_name([existing_events.where(~is_win), new_bookings]),
                ),
                self._matches(existing_wins, new_bookings),
            ]
        )
        changes = _changes(new_wins, matches)
        new_events = union_by_name([new_wins, new_bookings]).hint("rebalance", "slot")
        run_concurrently(
            self.spark,
            [
                lambda: self.events.replace_partitions(new_events),
                lambda: self.table.merge(
                    str(batch_id), changes, delete_if=col("retracts")
                ),
            ],
        )
        release_snapshots(batch_events, new_wins)

    def result(self) -> DataFrame:
        return self.table.read()

    def _matches(self, wins: DataFrame, bookings: DataFrame) -> DataFrame:
        exploded_wins = wins.select(
            "record_id",
            "opp_id",
            col("moment").alias("sent_at"),
            col("acv").alias("won_acv"),
            explode(sequence(*self._slots_in_reach())).alias("slot"),
        )
        booking_events = bookings.drop("record_id").withColumnRenamed(
            "acv", "booked_acv"
        )
        time_diff = F.abs(col("moment") - col("sent_at"))
        candidates = lookup_join(
            booking_events, exploded_wins, ["opp_id", "slot"], salt="row_index"
        )
        return candidates.where(
            time_diff <= make_dt_interval(lit(self._tolerance_days))
        )

    def _slots_in_reach(self) -> tuple[Column, Column]:
        """Return the first and last slot that can hold an event's match (at most 1 apart)."""
        return self._slot(-self._tolerance_days), self._slot(self._tolerance_days)

    def _slot(self, offset_days: int) -> Column:
        epoch_day = unix_date(col("moment").cast("date")) + offset_days
        return floor(epoch_day / (2 * self._tolerance_days + 1))


def _changes(new_wins: DataFrame, matches: DataFrame) -> DataFrame:
    """Build the upserts and deletes to merge into the matches table.

    Each new win produces an unmatched row. Each match produces a matched row and a delete marker
    for the win's unmatched row.
    """
    unmatched = new_wins.withColumnRenamed("acv", "won_acv")
    matched = matches.withColumn("retracts", explode(lit([False, True]))).withColumn(
        "row_index", when(~col("retracts"), col("row_index"))
    )
    amounts_agree = (col("won_acv") == col("booked_acv")).eqNullSafe(True)
    return union_by_name([unmatched, matched]).withColumn(
        "amounts_agree", amounts_agree
    )
