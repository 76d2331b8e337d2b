"""Streaming jobs for weekly export records, which can be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, collect_set, get, lit, struct

from dealtally.model import OPEN_STAGES
from dealtally.operators.cleaning import cast_columns
from dealtally.runtime import measured_snapshot, release_snapshots
from dealtally.sources.keyed_table import KeyedTable
from dealtally.sources.layouts import DEAL_HISTORY
from dealtally.streaming.job import StreamJob, upsert_batch

_RECORD_SCHEMA = """record_id bigint, export_date date, sent_at timestamp_ntz, opp_id bigint,
    stage string, net_new_acv_usd decimal(18,2), close_date date"""
_DEAL_SCHEMA = """opp_id bigint, first_export date, last_export date, stage string,
    open_acv decimal(18,2), close_date date, peak_acv decimal(18,2), furthest_stage string,
    fell_back boolean"""


class DedupHistoryStream(StreamJob):
    """Deduplicate export records into a typed table, regardless of how late duplicates arrive.

    Deduplicating against the output table avoids unbounded streaming state. Duplicates share an
    ``export_date``, so each batch is checked only against the partitions for its export dates.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.table = self.batch_table("records", _RECORD_SCHEMA, "export_date")

    def transform(self, raw_history: DataFrame) -> DataFrame:
        columns = [name for name in self.table.columns if name != "batch_id"]
        return cast_columns(raw_history, DEAL_HISTORY).select(columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        records, metrics = measured_snapshot(
            batch_df.distinct(), exports=collect_set("export_date")
        )
        existing_records = self.table.read_partitions(metrics["exports"]).where(
            col("batch_id") < batch_id
        )
        new_records = records.join(existing_records, "record_id", "left_anti").hint(
            "rebalance", "export_date"
        )
        self.table.replace_partitions(new_records.withColumn("batch_id", lit(batch_id)))
        release_snapshots(records)

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")


class DealTrackerStream(StreamJob):
    """Track each deal's current state and the furthest stage it has reached.

    The state uses only min and max aggregates, so duplicates and arrival order do not affect it.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.table = KeyedTable(spark, f"{location}/deals", _DEAL_SCHEMA, ["opp_id"])

    def transform(self, raw_history: DataFrame) -> DataFrame:
        stages = lit(list(OPEN_STAGES))
        record = struct(
            "export_date", "record_id", "stage", "net_new_acv_usd", "close_date"
        )
        deals = (
            cast_columns(raw_history, DEAL_HISTORY)
            .where(col("opp_id").isNotNull())
            .groupBy("opp_id")
            .agg(
                F.min("export_date").alias("first_export"),
                F.max(record).alias("latest"),
                F.max("net_new_acv_usd").alias("peak_acv"),
                F.max(array_position(stages, col("stage")))
                .cast("int")
                .alias("furthest"),
            )
        )
        latest_stage_rank = array_position(stages, col("latest.stage"))
        return deals.select(
            "opp_id",
            "first_export",
            col("latest.export_date").alias("last_export"),
            "latest.stage",
            col("latest.net_new_acv_usd").alias("open_acv"),
            "latest.close_date",
            "peak_acv",
            get(stages, col("furthest") - 1).alias("furthest_stage"),
            latest_stage_rank.between(1, col("furthest") - 1)
            .eqNullSafe(True)
            .alias("fell_back"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(self.table, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
