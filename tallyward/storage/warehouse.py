"""The storage root for a job's tables and files."""

from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyward.storage.files import Files
from tallyward.storage.table import Table
from tallyward.storage.workspace import new_temp_path

T = TypeVar("T")


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> "Warehouse":
        """Return the warehouse in `folder`, defaulting to an empty temporary one scoped to the application."""
        return cls(
            spark, folder.rstrip("/") if folder else new_temp_path(spark, "warehouse")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def open(self, kind: type[T], name: str, schema: StructType, **options) -> T:
        """Open table `name` as an instance of `kind`, creating it if it does not exist."""
        return kind(self.spark, self.path(name), schema, **options).create()

    def table(self, name: str) -> Table:
        """Return a handle to table `name` without creating it."""
        return Table(self.spark, self.path(name))

    def table_names(self, layer: str) -> list[str]:
        """List the tables directly under a layer folder such as 'silver'."""
        files = Files(self.spark)
        names = (f"{layer}/{name}" for name in files.subfolders(self.path(layer)))
        return [name for name in names if files.exists(self.path(f"{name}/commits"))]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def replace(self, name: str, rows: DataFrame, **table_options) -> DataFrame:
        """Overwrite a table with `rows` and return the stored result."""
        table = Table(self.spark, self.path(name), **table_options)
        table.replace(rows)
        return table.read()

    def export(self, name: str, rows: DataFrame) -> DataFrame:
        """Like `replace`, but write a plain Parquet folder that any tool can read."""
        Files(self.spark).publish(self.path(name), rows.write.parquet)
        return self.spark.read.schema(rows.schema).parquet(self.path(name))


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains silver tables rather than raw data."""
    return Files(spark).exists(f"{folder}/silver")
