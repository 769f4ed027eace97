"""Catalog tables in the staging and production namespaces."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUMMARY_TABLE = "hourly_daily_summary"


@dataclass(frozen=True)
class Namespace:
    """A catalog schema whose tables are Parquet directories under `path`."""

    spark: SparkSession
    name: str
    path: str

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite one table without affecting the others, and read it back from storage."""
        self._create()
        writer = df.write.format("parquet").option("path", f"{self.path}/{table}")
        writer.mode("overwrite").saveAsTable(f"{self.name}.{table}")
        return self._stored(table, df.schema)

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table from this namespace's path, even if its catalog entry points elsewhere.

        Re-registers the table if the catalog did not persist it from the previous session.
        """
        qualified_name = f"{self.name}.{table}"
        if not self.spark.catalog.tableExists(qualified_name):
            self._create()
            self.spark.catalog.createTable(
                qualified_name, path=f"{self.path}/{table}", source="parquet"
            )
        return self._stored(table, schema)

    def _stored(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")

    def _create(self) -> None:
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
            args={"name": self.name, "path": self.path},
        )
