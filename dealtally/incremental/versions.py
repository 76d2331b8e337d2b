"""Slowly changing dimension (SCD Type 2) history of each deal, for point-in-time lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    every,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from dealtally.operators.history import (
    deal_export_window,
    records_digest,
    weekly_records,
)
from dealtally.operators.rows import union_by_name
from dealtally.sources.keyed_table import KeyedTable

_TRACKED_COLUMNS = ("stage", "reporting_manager", "net_new_acv_usd", "close_date")
_STATE_SCHEMA = "stage string, reporting_manager string, net_new_acv_usd decimal(18,2), close_date date"
_RECORD_SCHEMA = f"opp_id bigint, export_date date, record_id bigint, {_STATE_SCHEMA}"
_VERSION_SCHEMA = (
    f"opp_id bigint, version_no bigint, valid_from date, valid_to date, {_STATE_SCHEMA}"
)
_VERSION_KEY = ["opp_id", "version_no"]


class DealVersions:
    """An SCD Type 2 table of deal versions, stored under ``location``.

    ``valid_to`` is exclusive, and null for the current version. The weekly records are also
    stored, because a late-arriving record can split or merge existing versions.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = KeyedTable(
            spark, f"{location}/versions", _VERSION_SCHEMA, _VERSION_KEY
        )
        self._records = KeyedTable(
            spark,
            f"{location}/records",
            _RECORD_SCHEMA,
            ["opp_id", "export_date"],
            ["record_id"],
        )

    def merge_exports(self, history: DataFrame) -> None:
        """Merge typed history records, including new exports, late records and corrections.

        Versions of the affected deals are recomputed from the earliest export date in ``history``,
        and only changed versions are written. Records can arrive out of order or more than once.
        """
        min_export_date = when(
            every(col("export_date").isNotNull()), F.min("export_date")
        )
        delivery_id, since = history.agg(
            records_digest(), min_export_date.cast("string")
        ).first()
        if delivery_id in self.table.applied():
            return
        self._records.merge(
            delivery_id, weekly_records(history, *_TRACKED_COLUMNS), distinct_keys=True
        )
        if self._records.applied() == [delivery_id]:
            changes = _build_versions(
                self._records.read().withColumn("stored_no", lit(None))
            )
        else:
            changes = self._changes(history.select("opp_id").distinct(), since)
        is_deleted = col("valid_from").isNull()
        self.table.merge(delivery_id, changes, delete_if=is_deleted, distinct_keys=True)

    def as_of(self, day: date) -> DataFrame:
        """Return the version of each deal that was valid on ``day``."""
        is_unexpired = col("valid_to").isNull() | (col("valid_to") > day)
        return self.table.read().where((col("valid_from") <= day) & is_unexpired)

    def _changes(self, deal_ids: DataFrame, since: str | None) -> DataFrame:
        """Return the changed versions for ``deal_ids``. Deleted versions have only their key set.

        Records before the ISO date ``since`` are unchanged, so the version in effect at that point
        is used in their place. If ``since`` is None, the full history is recomputed.
        """

        def in_recompute_range(date_col: str) -> Column:
            return (
                col(date_col).isNull() | (col(date_col) >= since)
                if since
                else lit(True)
            )

        stored = self.table.read().where(in_recompute_range("valid_to"))
        base_versions = stored.where(
            ~in_recompute_range("valid_from")
        ).withColumnsRenamed(
            {
                "version_no": "stored_no",
                "valid_from": "export_date",
                "valid_to": "stored_to",
            }
        )
        records = union_by_name(
            [
                base_versions,
                self._records.read().where(in_recompute_range("export_date")),
            ]
        )
        is_unchanged = col("stored_no").isNotNull() & col("valid_to").eqNullSafe(
            col("stored_to")
        )
        new_versions = _build_versions(
            records.join(deal_ids, "opp_id", "left_semi")
        ).where(~is_unchanged)
        old_versions = stored.where(in_recompute_range("valid_from")).join(
            deal_ids, "opp_id", "left_semi"
        )
        values = struct("valid_from", "valid_to", *_TRACKED_COLUMNS)
        return (
            new_versions.select(*_VERSION_KEY, values.alias("new"))
            .join(
                old_versions.select(*_VERSION_KEY, values.alias("old")),
                _VERSION_KEY,
                "full",
            )
            .where(~col("new").eqNullSafe(col("old")))
            .select(*_VERSION_KEY, "new.*")
        )


def _build_versions(records: DataFrame) -> DataFrame:
    """Create a numbered version for each record that differs from the deal's previous record.

    A record with a ``stored_no`` is an existing version, and numbering continues from it.
    """
    window = deal_export_window()
    # Lag each column separately. Lagging a struct would shuffle both the struct and its columns.
    previous_state = struct(
        *(lag(name).over(window).alias(name) for name in _TRACKED_COLUMNS)
    )
    has_changed = (row_number().over(window) == 1) | ~struct(
        *_TRACKED_COLUMNS
    ).eqNullSafe(previous_state)
    # A record with a null export date sorts first and gets version 1, although it is not stored.
    known_version_no = when(col("export_date").isNull(), 1).otherwise(col("stored_no"))
    version_no = zeroifnull(F.max(known_version_no).over(window)) + count_if(
        known_version_no.isNull()
    ).over(window)
    version_starts = records.withColumn(
        "starts", has_changed | known_version_no.isNotNull()
    ).where("starts")
    return version_starts.withColumns(
        {
            "version_no": version_no,
            "valid_from": col("export_date"),
            "valid_to": lead("export_date").over(window),
        }
    )
