"""Ingest CSV feed files as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, sha2, when

from dealtally.intake.files import scan_feed_files, add_header_metadata
from dealtally.operators.rows import union_by_name
from dealtally.runtime import run_concurrently, release_snapshots, snapshot
from dealtally.streaming.job import StreamJob

LOADED = "loaded"
REPEATED = "repeated"
REJECTED = "rejected"

_LEDGER_SCHEMA = """file_id bigint, feed string, file_name string, digest string, status string,
    column_names array<string>"""
_RECORD_SCHEMA = "feed string, file_id bigint, row_index bigint, fields array<string>"
_REJECTED_FILE_SCHEMA = """file_id bigint, feed string, file_name string, missing_columns string,
    content string"""


class FileIntakeStream(StreamJob):
    """Validate files, deduplicate them by content, and store the records of new files.

    ``records`` is partitioned by feed, and each partition is a standalone table. ``ledger`` tracks
    each file's status and column names, along with the SHA-256 digest used to detect duplicates.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.ledger = self.batch_table("ledger", _LEDGER_SCHEMA)
        self.records = self.batch_table("records", _RECORD_SCHEMA, "feed")
        self.malformed_records = self.batch_table("malformed_records", _RECORD_SCHEMA)
        self.rejected_files = self.batch_table("rejected_files", _REJECTED_FILE_SCHEMA)

    def transform(self, files: DataFrame) -> DataFrame:
        return add_header_metadata(files).withColumn("digest", sha2("content", 256))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        files = snapshot(batch_df.withColumn("batch_id", lit(batch_id)))
        status = when(~col("accepted"), REJECTED).when(col("is_new"), LOADED)
        new_files = snapshot(self._new_files(files, batch_id))
        flagged_files = files.join(new_files, "file_id", "left")
        records = scan_feed_files(
            flagged_files.where("is_new"), keep=["feed", "file_id", "batch_id"]
        )
        outputs = [
            (self.records, records.where("NOT malformed")),
            (self.malformed_records, records.where("malformed")),
            (self.rejected_files, files.where("NOT accepted")),
        ]
        run_concurrently(
            self.spark, [partial(table.replace_partitions, df) for table, df in outputs]
        )
        self.ledger.replace_partitions(
            flagged_files.withColumn("status", status.otherwise(REPEATED))
        )
        release_snapshots(files, new_files)

    def result(self) -> DataFrame:
        """Return per-feed counts of files by status and of loaded and malformed records."""
        entries = union_by_name(
            [
                self.ledger.read().select("feed", col("status").alias("kind")),
                self.records.read().select("feed", lit("record").alias("kind")),
                self.malformed_records.read().select(
                    "feed", lit("malformed").alias("kind")
                ),
            ]
        )
        kinds_by_metric = {
            "files": [REJECTED, REPEATED, LOADED],
            "rejected_files": [REJECTED],
            "repeated_files": [REPEATED],
            "loaded_files": [LOADED],
            "loaded_records": ["record"],
            "malformed_records": ["malformed"],
        }
        counts = (
            count_if(col("kind").isin(kinds)).alias(metric)
            for metric, kinds in kinds_by_metric.items()
        )
        # Empty-string partition values are read back as null, so restore the empty feed name.
        return entries.fillna({"feed": ""}).groupBy("feed").agg(*counts)

    def _new_files(self, files: DataFrame, batch_id: int) -> DataFrame:
        """Return the lowest accepted file ID per feed and digest not loaded by an earlier batch."""
        dedup_keys = ["feed", "digest"]
        was_loaded = (col("batch_id") < batch_id) & (col("status") == LOADED)
        return (
            files.where("accepted")
            .groupBy(*dedup_keys)
            .agg(F.min("file_id").alias("file_id"))
            .join(self.ledger.read().where(was_loaded), dedup_keys, "left_anti")
            .select("file_id", lit(True).alias("is_new"))
        )
