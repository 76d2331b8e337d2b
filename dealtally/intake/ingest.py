"""Load bookings files with varying schemas into one cleaned table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dealtally.intake.files import (
    parse_named_records,
    scan_feed_files,
    add_header_metadata,
)
from dealtally.operators.cleaning import clean_bookings
from dealtally.runtime import run_concurrently
from dealtally.sources.layouts import BOOKINGS
from dealtally.sources.warehouse import Warehouse

INGESTED_BOOKINGS_TABLE = "ingested_bookings"
REJECTED_FILES_TABLE = "rejected_booking_files"
MALFORMED_RECORDS_TABLE = "malformed_booking_records"

_INGESTED_COLUMNS = (
    "opp_name",
    "opp_type",
    "type",
    "deal_type",
    "product_flag",
    "reporting_region",
    "crm_region",
    "reporting_manager",
    "net_new_acv_usd",
    "close_date",
    "created_date",
)


def ingest_booking_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the cleaned bookings table from the delivered files and return it.

    Files missing a required column and records with more fields than their header are written to
    separate quarantine tables, so the sender can be told what to resend.
    """
    validated = add_header_metadata(files.where(col("feed") == BOOKINGS.name))
    accepted = validated.where("accepted")
    rejected = validated.where("NOT accepted").select(
        "file_id", "file_name", "missing_columns"
    )
    malformed = scan_feed_files(accepted).where("malformed").drop("malformed")
    tables = {
        INGESTED_BOOKINGS_TABLE: clean_bookings(
            parse_named_records(accepted, _INGESTED_COLUMNS)
        ),
        REJECTED_FILES_TABLE: rejected.hint("rebalance"),
        MALFORMED_RECORDS_TABLE: malformed.hint("rebalance"),
    }
    warehouse.create_schema()
    write_tasks = [
        partial(warehouse.materialize, df, name) for name, df in tables.items()
    ]
    run_concurrently(warehouse.spark, write_tasks)
    return warehouse.table(INGESTED_BOOKINGS_TABLE)
