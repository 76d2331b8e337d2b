"""A partitioned Parquet table with idempotent writes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dealtally.sources.filesystem import Folder


@dataclass(frozen=True)
class PartitionedTable:
    """A table using dynamic partition overwrite: only partitions in the input are replaced."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return create_empty_df(self.spark, self.schema).columns

    def replace_partitions(self, df: DataFrame) -> None:
        writer = df.select(self.columns).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=list(self.partition_by))

    def clear_partition(self, value: int | date) -> None:
        """Truncate one partition. The table must be partitioned by a single column."""
        empty_df = create_empty_df(self.spark, self.schema).drop(*self.partition_by)
        empty_df.write.parquet(self._partition_path(value), mode="overwrite")

    def read_partitions(self, values: Iterable[int | date]) -> DataFrame:
        """Read the top-level partitions with the given values, without listing the others."""
        return self._read(map(self._partition_path, values))

    def read(self) -> DataFrame:
        return self._read([self.path])

    def _read(self, paths: Iterable[str]) -> DataFrame:
        existing_paths = [path for path in paths if Folder(self.spark, path).exists()]
        if not existing_paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(self.columns)

    def _partition_path(self, value: int | date) -> str:
        return f"{self.path}/{self.partition_by[0]}={value}"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )
