"""NPI snapshot, validation and change detection outputs, written as JSON under FOLDER/NAME/dt=RUN_DATE."""

import re
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import StructType

from tallyward.parallel import run_concurrently
from tallyward.registry.validation import (
    SNAPSHOT_SCHEMA,
    detect_changes,
    build_snapshot,
    validate_providers,
)
from tallyward.storage.files import Files
from tallyward.storage.workspace import create_empty_df

_SNAPSHOTS = "npi_snapshot"
_VALIDATIONS = "npi_validation"
_CHANGES = "npi_change_detection"
_DATE_PARTITION_PATTERN = re.compile(r"dt=(\d{4}-\d\d-\d\d)")


@dataclass(frozen=True)
class RegistryOutputs:
    """Writes the registry outputs. Each write overwrites only the `run_date` partition and returns the written data."""

    spark: SparkSession
    folder: str
    run_date: date

    def write_all(self, providers: DataFrame, responses: DataFrame) -> DataFrame:
        """Write the snapshot, derive the other two outputs from the written data, and return the validation results."""
        snapshot = self.write_snapshot(providers, responses)
        writes = [
            partial(self.write_validation, providers, snapshot),
            partial(self.write_changes, snapshot),
        ]
        return run_concurrently(self.spark, writes)[0]

    def write_snapshot(self, providers: DataFrame, responses: DataFrame) -> DataFrame:
        return self._write(_SNAPSHOTS, build_snapshot(providers, responses))

    def write_validation(self, providers: DataFrame, snapshot: DataFrame) -> DataFrame:
        return self._write(_VALIDATIONS, validate_providers(providers, snapshot))

    def write_changes(self, snapshot: DataFrame) -> DataFrame:
        return self._write(_CHANGES, detect_changes(snapshot, self._earlier_snapshot()))

    def _earlier_snapshot(self) -> DataFrame:
        """Read the latest snapshot before the run date, regardless of age, or return an empty DataFrame if none exists.

        A corrupt snapshot raises an error, because ignoring it would report every provider as new.
        """
        files = Files(self.spark)
        matches = map(
            _DATE_PARTITION_PATTERN.fullmatch,
            files.subfolders(f"{self.folder}/{_SNAPSHOTS}"),
        )
        prior_dates = [
            match[1]
            for match in matches
            if match and match[1] < self.run_date.isoformat()
        ]
        if not prior_dates:
            return create_empty_df(self.spark, SNAPSHOT_SCHEMA)
        folder = f"{self.folder}/{_SNAPSHOTS}/dt={max(prior_dates)}"
        if not files.file_names(folder, ".json"):
            raise FileNotFoundError(f"the snapshot in {folder} has no files")
        required_npi_id = coalesce(
            "npi_id", raise_error(f"the snapshot in {folder} has a row without npi_id")
        )
        return self._read(folder, SNAPSHOT_SCHEMA).withColumn("npi_id", required_npi_id)

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        folder = f"{self.folder}/{name}/dt={self.run_date.isoformat()}"
        Files(self.spark).publish(
            folder, partial(df.write.json, ignoreNullFields=False, compression="none")
        )
        return self._read(folder, df.schema)

    def _read(self, folder: str, schema: StructType) -> DataFrame:
        return self.spark.read.json(folder, schema, mode="FAILFAST")
