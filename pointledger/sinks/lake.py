"""Directory layout of the data lake that jobs write to."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from pointledger import filesystem
from pointledger.datasets import Dataset
from pointledger.session import new_scratch_path
from pointledger.sinks.increments import IncrementalTable
from pointledger.sinks.warehouse import Namespace
from pointledger.sinks.zones import ZoneTable, run_partition_name


@dataclass(frozen=True)
class Roots:
    """An output root with optional separate locations for the landing, processed and error zones."""

    root: str
    landing: str | None = None
    processed: str | None = None
    error: str | None = None


OutputRoot = str | Roots | None


class Lake:
    """The zones and the two catalog namespaces under one output root.

    Without a root, the job is sandboxed: it writes to a new scratch directory and uniquely named
    namespaces, so it cannot overwrite the real `staging` and `prod` tables.
    """

    def __init__(self, spark: SparkSession, root: OutputRoot = None):
        self.spark = spark
        locations = vars(
            root if isinstance(root, Roots) else Roots(root or new_scratch_path(spark))
        )
        self._zones = {
            name: filesystem.qualify_path(spark, str(path))
            for name, path in locations.items()
            if path
        }
        self.root = self._zones.pop("root")
        suffix = "" if root else f"_{uuid.uuid4().hex[:12]}"
        self.staging = Namespace(spark, f"staging{suffix}", self.path("staging"))
        self.production = Namespace(spark, f"prod{suffix}", self.path("prod"))

    def path(self, *parts: str) -> str:
        zone, separator, subpath = "/".join(parts).partition("/")
        return self._zones.get(zone, f"{self.root}/{zone}") + separator + subpath

    def staged(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's staging table."""
        return self.staging.read(dataset.table, dataset.staging_schema)

    def landing(self, dataset: Dataset) -> ZoneTable:
        """Return the table of raw, unvalidated rows."""
        return ZoneTable(self.spark, self.path("landing", dataset.name))

    def processed(self, dataset: Dataset, format: str = "csv") -> ZoneTable:
        """Return the table of rows that passed validation."""
        return ZoneTable(self.spark, self.path("processed", dataset.name), format)

    def rejects(self, dataset: Dataset) -> ZoneTable:
        """Return the table of rejected rows, with their original values and reject reason."""
        return self.errors("rejects", dataset.name)

    def set_aside(self, dataset: Dataset) -> ZoneTable:
        """Return the table of clean rows whose values exceed the staging range or length limits."""
        return self.errors("set_aside", dataset.name)

    def errors(self, *parts: str, format: str = "csv") -> ZoneTable:
        return ZoneTable(self.spark, self.path("error", *parts), format)

    def report(self, name: str) -> ZoneTable:
        return ZoneTable(self.spark, self.path("reports", name))

    def increments(
        self, subpath: str, schema: StructType | str, time_column: str | None = None
    ) -> IncrementalTable:
        """Return an incremental table, subpartitioned by day if `time_column` is given."""
        schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
        return IncrementalTable(self.spark, self.path(subpath), schema, time_column)

    def progress(self, run_id: str) -> str:
        """Return the directory that holds a run's stage completion markers."""
        return self.path("runs", run_partition_name(run_id))

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a model or sketch artifact and read it back from storage."""
        path = self.path("artifacts", name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
