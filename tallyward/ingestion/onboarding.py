"""Onboarding of source tables and columns declared in the configuration, in addition to the built-in ones."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    date_format,
    lit,
    regexp_extract,
    row_number,
)
from pyspark.sql.types import StructType

from tallyward import schemas
from tallyward.functions.dates import local_date
from tallyward.hospitals import HOSPITALS
from tallyward.ingestion.logs import AuditLog
from tallyward.sources.landing import LandingZone
from tallyward.storage.warehouse import Warehouse


def build_declared_schemas(
    ddl_by_hospital: Mapping[str, Mapping[str, str]],
) -> schemas.SchemaMapping:
    """Extend the built-in schemas with a DDL string per hospital and table, such as 'id bigint, name string'.

    The first column of a new table is its ID. Columns declared for a built-in table are appended to its schema.
    """
    if unknown := set(ddl_by_hospital) - set(HOSPITALS):
        raise ValueError(
            f"tables are declared for the unknown sources {sorted(unknown)}"
        )
    table_schemas = dict(schemas.SOURCE_SCHEMAS)
    for hospital, tables in ddl_by_hospital.items():
        for table, ddl in tables.items():
            base_schema = table_schemas.get((hospital, table), StructType())
            table_schemas[hospital, table] = schemas.build_schema(
                base_schema, StructType.fromDDL(ddl)
            )
    return table_schemas


def read_landing_history(
    zone: LandingZone, warehouse: Warehouse, hospital: str, tables: list[str]
) -> DataFrame:
    """Read all valid landed rows of `tables`, including archived ones, using the current schemas.

    `record_id` is a table's first column, and `run_number` is the sequence number of the hospital's extraction day.
    """

    def read_landed_rows(table: str) -> DataFrame:
        id_col, *other_cols = zone.layouts[hospital, table].names
        valid_rows = (
            zone.lines(hospital, table)
            .union(zone.archived_lines(hospital, table))
            .filter("NOT _is_bad")
        )
        file_date = regexp_extract("_file_path", r"_(\d{8})\.json(\.gz)?$", 1).alias(
            "_day"
        )
        return valid_rows.select(
            lit(table).alias("tablename"),
            col(id_col).alias("record_id"),
            *other_cols,
            file_date,
        )

    audit = AuditLog(warehouse).read().filter(col("data_source") == hospital)
    load_days = audit.select(
        "data_source", local_date("load_timestamp").alias("day")
    ).distinct()
    run_number = row_number().over(Window.partitionBy("data_source").orderBy("day"))
    # Safe to broadcast: there is at most one row per calendar day.
    runs = broadcast(
        load_days.select(
            run_number.alias("run_number"), date_format("day", "ddMMyyyy").alias("_day")
        )
    )
    landed_rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_landed_rows, tables),
    )
    return runs.join(landed_rows, "_day", "right").drop("_day")
