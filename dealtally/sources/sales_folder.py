"""Read raw tables from a folder with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dealtally.operators import cleaning
from dealtally.sources import layouts
from dealtally.sources.layouts import TableSpec


@dataclass(frozen=True)
class SalesDataset:
    """Lazy access to the cleaned feeds, the typed deal history and the remaining raw tables."""

    spark: SparkSession
    path: str

    def raw(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(
            f"{self.path}/{spec.name}.parquet"
        )

    def typed(self, spec: TableSpec) -> DataFrame:
        return cleaning.cast_columns(self.raw(spec), spec)

    def cleaned(self, feed: TableSpec) -> DataFrame:
        return cleaning.clean_feed(self.raw(feed), feed)

    @property
    def bookings(self) -> DataFrame:
        return self.cleaned(layouts.BOOKINGS)

    @property
    def open_deals(self) -> DataFrame:
        return self.cleaned(layouts.OPEN_DEALS)

    @property
    def forecast(self) -> DataFrame:
        return self.cleaned(layouts.FORECAST)

    @property
    def targets(self) -> DataFrame:
        return self.cleaned(layouts.TARGETS)

    @property
    def history(self) -> DataFrame:
        return self.typed(layouts.DEAL_HISTORY)

    @property
    def feed_files(self) -> DataFrame:
        return self.raw(layouts.FEED_FILES)

    @property
    def managers(self) -> DataFrame:
        return self.raw(layouts.MANAGERS)

    @property
    def accounts(self) -> DataFrame:
        return self.raw(layouts.ACCOUNTS)

    @property
    def fiscal_periods(self) -> DataFrame:
        return self.raw(layouts.FISCAL_PERIODS)
