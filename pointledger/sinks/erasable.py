"""A table that supports crash-safe hard deletes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pointledger import filesystem
from pointledger.sources.tables import table_path


@dataclass(frozen=True)
class ErasableTable:
    """A single-writer Parquet table, identified by `name` within a data directory.

    Retained rows are first written to a journal, so an interrupted overwrite loses no data. The
    journal is truncated afterwards, as it would otherwise retain rows that are deleted later.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: StructType

    def open(self, initial_df: DataFrame) -> None:
        """Write `initial_df` if the table is new, otherwise complete any interrupted rewrite."""
        if not self._steps():
            initial_df.write.mode("overwrite").parquet(self._path)
            self._record("settled")
        self._settle()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._path)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            f"{self._journal}/rows"
        )
        self._record("journalled")
        self._settle()

    @property
    def _path(self) -> str:
        return table_path(self.folder, self.name)

    @property
    def _journal(self) -> str:
        return f"{self.folder}/journal/{self.name}"

    def _settle(self) -> None:
        journal_path = f"{self._journal}/rows"
        if self._steps()[-1].endswith("journalled"):
            journal_df = self.spark.read.schema(self.schema).parquet(journal_path)
            journal_df.write.mode("overwrite").parquet(self._path)
            self._record("replaced")
        if self._steps()[-1].endswith("replaced"):
            self.read().limit(0).write.mode("overwrite").parquet(journal_path)
            self._record("settled")

    def _steps(self) -> list[str]:
        return filesystem.list_names(self.spark, f"{self._journal}/steps")

    def _record(self, step: str) -> None:
        filesystem.touch(
            self.spark, f"{self._journal}/steps/{len(self._steps()):010d}-{step}"
        )
