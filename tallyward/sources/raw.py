"""Readers for the raw layer: the full ingestion history, stored in one folder with a Parquet table per dataset."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tallyward import schemas
from tallyward.functions.keys import hospital_of_claim_file
from tallyward.hospitals import HOSPITALS
from tallyward.operators.dedup import get_latest_records
from tallyward.schemas import DATE, TEXT, build_schema
from tallyward.sources.arrivals import build_file_stream_reader
from tallyward.sources.csv_files import nullify_empty_fields
from tallyward.storage.files import Files


@dataclass(frozen=True)
class RawTables:
    """Readers for `folder/NAME.parquet`. If `before` is set, data loaded on or after that date is excluded."""

    spark: SparkSession
    folder: str
    before: date | None = None

    def extracts(self, table_name: str) -> DataFrame:
        """Read all extracts of a source table from both hospitals, with `datasource` and `load_date`."""
        if table_name != "patients":
            raw_name = (
                "billing_transactions" if table_name == "transactions" else table_name
            )
            return self._deliveries(
                raw_name,
                build_schema(schemas.SOURCE_TABLES[table_name], datasource=TEXT),
            )
        first_df, second_df = (
            self._deliveries(raw_name, schemas.SOURCE_SCHEMAS[hospital, table_name])
            .toDF(*schemas.PATIENTS.names, "load_date")
            .withColumn("datasource", lit(hospital))
            for hospital, raw_name in schemas.PATIENT_TABLES.items()
        )
        return first_df.unionByName(second_df)

    def current(self, table_name: str) -> DataFrame:
        return get_current_rows(self.extracts(table_name), table_name)

    def claims(self) -> DataFrame:
        """Read all claim file rows as strings, with `file_name`, `load_date` and `datasource`."""
        df = self._deliveries("claims", build_schema(schemas.CLAIMS, file_name=TEXT))
        hospital = hospital_of_claim_file(col("file_name")).alias("datasource")
        return df.select(
            *nullify_empty_fields(schemas.CLAIMS), "file_name", "load_date", hospital
        )

    def cpt_releases(self) -> DataFrame:
        return self._deliveries("cpt_catalog", schemas.CPT_CODES).select(
            *nullify_empty_fields(schemas.CPT_CODES), "load_date"
        )

    def registry_responses(self) -> DataFrame:
        df = self._read("npi_responses", schemas.REGISTRY_RESPONSES)
        return df.filter(col("lookup_date") < self.before) if self.before else df

    def load_config(self) -> DataFrame:
        return self._read("load_config", schemas.LOAD_CONFIG)

    def audit_log(self) -> DataFrame:
        return self._read("audit_log", schemas.AUDIT_LOG)

    def landing_lines(self) -> DataFrame:
        return self._read("landing_lines", schemas.LANDING_LINES)

    def _deliveries(self, name: str, schema: StructType) -> DataFrame:
        df = self._read(name, build_schema(schema, load_date=DATE))
        return df.filter(col("load_date") < self.before) if self.before else df

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


class RawStreams(RawTables):
    """Streaming variant of `RawTables`: each table is a folder where new data arrives as files."""

    def _read(self, name: str, schema: StructType) -> DataFrame:
        folder = f"{self.folder}/{name}.parquet"
        Files(self.spark).make_folder(folder)
        return build_file_stream_reader(self.spark).schema(schema).parquet(folder)


def get_current_rows(extracts_df: DataFrame, table_name: str) -> DataFrame:
    """Return the state of a source table as of its latest extract."""
    if table_name in schemas.FULL_LOAD_TABLES:
        return get_latest_extract(extracts_df)
    return get_latest_records(extracts_df, schemas.get_id_column(table_name))


def is_in_latest_extract(df: DataFrame) -> Column:
    """Build a predicate matching each hospital's latest extract in `df`. Dates are inlined for predicate pushdown."""
    latest_dates = df.agg(
        *(
            F.max(when(col("datasource") == name, col("load_date")))
            for name in HOSPITALS
        )
    ).first()
    is_latest = lit(False)
    for hospital, latest_date in zip(HOSPITALS, latest_dates, strict=True):
        is_latest |= (col("datasource") == hospital) & (col("load_date") == latest_date)
    return is_latest


def get_latest_extract(df: DataFrame) -> DataFrame:
    """Return the distinct rows of each hospital's latest full extract."""
    return df.filter(is_in_latest_extract(df)).distinct()


def split_by_date(
    df: DataFrame, cutoff_date: date, date_column: str = "load_date"
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows dated before `cutoff_date` and rows dated on or after it."""
    return df.filter(col(date_column) < cutoff_date), df.filter(
        col(date_column) >= cutoff_date
    )
