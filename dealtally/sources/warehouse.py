"""A schema in the Spark catalog that holds the cleaned tables and the published reports."""

from __future__ import annotations

import atexit
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dealtally.functions.fields import quote_identifier, sql_text
from dealtally.runtime import create_scratch_folder
from dealtally.sources.filesystem import Folder


@dataclass(frozen=True)
class Warehouse:
    """A catalog schema stored in ``<root>/<schema>.db`` or the catalog's default location."""

    spark: SparkSession
    schema: str
    root: str | None = None

    def __post_init__(self) -> None:
        if (
            not re.fullmatch(r"\w+", self.schema, re.ASCII)
            or self.schema.lower() == "default"
        ):
            raise ValueError(
                f"{self.schema!r} cannot be the name of a schema that is refreshed"
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, uniquely named scratch schema that lasts until the application exits."""
        warehouse = cls(
            spark,
            f"sales_{uuid.uuid4().hex}",
            create_scratch_folder(spark, "warehouse"),
        )
        warehouse.create_schema()
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(
                lambda: SparkSession.getActiveSession() and warehouse._drop_schema()
            )
        return warehouse

    def create_schema(self) -> None:
        """Create the schema if it does not exist."""
        statement = f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(self.schema)}"
        if self.root:
            folder = Folder(self.spark, f"{self.root}/{self.schema}.db")
            statement += f" LOCATION {sql_text(folder.uri)}"
        self.spark.sql(statement)

    def schema_refresh(self) -> None:
        """Drop the schema and all its contents, then recreate it empty."""
        # Without a metastore, table files persist across sessions but the catalog entry does not.
        # Register the schema first so that dropping it also deletes those files.
        self.create_schema()
        self._drop_schema()
        self.create_schema()

    def table_load(self, df: DataFrame, name: str) -> None:
        """Append rows to a table, creating it if it does not exist."""
        df.write.saveAsTable(self.qualified(name), format="parquet", mode="append")

    def materialize(
        self, df: DataFrame, name: str, partition_by: str | None = None
    ) -> None:
        """Overwrite a table with ``df``."""
        df.write.saveAsTable(self.qualified(name), "parquet", "overwrite", partition_by)

    def replace_partition(
        self, df: DataFrame, name: str, column: str, value: str
    ) -> None:
        """Overwrite one partition of a table with ``df``, even if ``df`` is empty."""
        partition = f"{self.qualified(name)} PARTITION ({quote_identifier(column)} = {sql_text(value)})"
        statement = f"INSERT OVERWRITE TABLE {partition} BY NAME SELECT * FROM {{rows}}"
        self.spark.sql(statement, rows=df.drop(column))

    def publish_view(self, query: str, name: str) -> None:
        """Create or replace a view. It is not materialized, so each read reruns ``query``."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def has(self, name: str) -> bool:
        """Return whether the table or view exists."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        """Return a table or view as a DataFrame."""
        return self.spark.table(self.qualified(name))

    def sql_read(self, query: str, **parameters: object) -> DataFrame:
        """Run SQL with this schema as the current database, binding ``:name`` parameters."""
        # Clone the session so that changing the current database does not affect other threads.
        session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        session.catalog.setCurrentDatabase(quote_identifier(self.schema))
        return session.sql(query, args=parameters)

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified name of a table or view."""
        return f"{quote_identifier(self.schema)}.{quote_identifier(name)}"

    def _drop_schema(self) -> None:
        self.spark.sql(f"DROP SCHEMA IF EXISTS {quote_identifier(self.schema)} CASCADE")
