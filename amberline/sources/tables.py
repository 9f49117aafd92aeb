"""Table definitions with explicit schemas, stored as `<folder>/<name>.parquet`."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from amberline.sources.files import FileSystemClient


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema.

    An explicit schema avoids a schema-inference job on every read, and fills newer columns with
    nulls for files that lack them. A `required` table must be supplied as input; all others are
    managed by the monitor and start empty.
    """

    name: str
    types: Mapping[str, str]
    required: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def path(self, folder: str) -> str:
        return table_path(folder, self.name)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` in schema order, cast to their declared types."""
        return df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.types.items())
        )

    @property
    def empty_sql(self) -> str:
        """SQL for an empty relation, written so the optimizer can prune downstream operations."""
        nulls = ", ".join(
            f"CAST(NULL AS {dtype}) AS {c}" for c, dtype in self.types.items()
        )
        return f"SELECT {nulls} LIMIT 0"

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.sql(self.empty_sql)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return spark.read.schema(self.ddl).parquet(self.path(folder))

    def read_stream(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table's files as a stream, in arrival order."""
        reader = spark.readStream.schema(self.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if FileSystemClient(spark).is_folder(self.path(folder)):
            return reader.parquet(self.path(folder))
        # The file source only accepts a directory or a glob, so match a single file with a glob.
        return reader.parquet(table_path(folder, f"{{{self.name}}}"))


@dataclass(frozen=True, eq=False, kw_only=True)
class HistoryTable(Table):
    """A table that retains the rows of every run and flags those of the latest run 'Y'."""

    latest_flag: str
    outcome: str

    @property
    def is_expired(self) -> str:
        """SQL predicate matching expired rows, which later runs never modify."""
        return f"{self.latest_flag} <=> 'N'"

    @property
    def archive(self) -> Table:
        """The archive table that old expired rows are moved to."""
        return Table(f"{self.name}_archive", self.types)


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` in `folder`, either a Parquet file or a directory."""
    return f"{folder}/{name}.parquet"


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return the catalog metadata for `name`, or an empty dict if no such table or view exists."""
    if not spark.catalog.tableExists(name):
        return {}
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])
