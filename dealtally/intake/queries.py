"""File ingestion queries over a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealtally.intake import files, ingest
from dealtally.sources.sales_folder import SalesDataset
from dealtally.sources.warehouse import Warehouse


def scan_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every delivered file with their row indices."""
    return files.scan_feed_files(SalesDataset(spark, data_dir).feed_files)


def normalize_feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized column name for each header field of every delivered file."""
    return files.normalize_feed_headers(SalesDataset(spark, data_dir).feed_files)


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each delivered file has the required columns of its feed."""
    return files.validate_feed_files(SalesDataset(spark, data_dir).feed_files)


def ingest_booking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files that pass validation and return the cleaned bookings."""
    feed_files = SalesDataset(spark, data_dir).feed_files
    return ingest.ingest_booking_files(feed_files, Warehouse.temporary(spark))
