"""Bronze tables for the hospital extracts. Each is a typed view over a landing folder, so no data is copied."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, zeroifnull

from tallyward.hospitals import HOSPITALS
from tallyward.parallel import run_concurrently
from tallyward.schemas import build_string_schema
from tallyward.sources.hidden_files import delivered_name
from tallyward.sources.hospital_systems import in_one_layout
from tallyward.sources.landing import LandingZone
from tallyward.storage.table import Table
from tallyward.storage.warehouse import Warehouse
from tallyward.storage.workspace import create_control_df

_BAD_LINES_SCHEMA = build_string_schema("bronze_table", "file_path", "line_text")


def bronze_table_name(hospital: str, table: str) -> str:
    """Return the bronze name of a hospital's table, e.g. 'ha_patients'."""
    return f"{HOSPITALS[hospital].code.lower()}_{table}"


def read_valid_rows(zone: LandingZone, table: str) -> DataFrame:
    """Read a source table's well-formed rows from both hospitals, with `datasource`, `_file_path` and `_line`."""
    return in_one_layout(
        table, {hospital: zone.lines(hospital, table) for hospital in HOSPITALS}
    ).filter("NOT _is_bad")


def register_tables(zone: LandingZone, warehouse: Warehouse, database: str) -> None:
    """Register each declared table as a view in the session catalog's `database`, using its current schema."""
    spark = zone.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {warehouse.path('bronze/catalog')!r}"
    )

    def create_view(hospital: str, table: str) -> None:
        columns = ", ".join([*zone.layouts[hospital, table].names, "_file_path"])
        query = f"SELECT {columns} FROM ({zone.lines_query(hospital, table)}) WHERE NOT _is_bad"
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{bronze_table_name(hospital, table)} AS {query}"
        )

    run_concurrently(spark, [partial(create_view, *source) for source in zone.layouts])


def set_bad_lines_aside(
    zone: LandingZone, warehouse: Warehouse, tables: Collection[str] | None = None
) -> DataFrame:
    """Quarantine malformed lines from `tables` (default: all) with their paths, and return those from current files.

    Idempotent: reruns do not append a file's lines again. Quarantined lines are retained after the file is archived.
    """
    sources = [
        (hospital, table)
        for hospital, table in zone.layouts
        if tables is None or table in tables
    ]

    def read_bad_lines(source: tuple[str, str]) -> DataFrame:
        return (
            zone.lines(*source)
            .filter("_is_bad")
            .select(lit(bronze_table_name(*source)), "_file_path", "_line")
        )

    quarantine = warehouse.open(Table, "bronze/bad_lines", _BAD_LINES_SCHEMA)
    bad_lines = reduce(DataFrame.union, map(read_bad_lines, sources)).toDF(
        *_BAD_LINES_SCHEMA.names
    )
    quarantine.append(
        bad_lines.join(
            quarantine.read().distinct(), _BAD_LINES_SCHEMA.names, "left_anti"
        )
    )
    live_paths = [
        (delivered_name(path),)
        for source in sources
        for path in zone.live_files(*source)
    ]
    return quarantine.read().join(
        create_control_df(zone.spark, live_paths, build_string_schema("file_path")),
        "file_path",
        "left_semi",
    )


def register_landing_zone(
    zone: LandingZone, warehouse: Warehouse, database: str = "bronze"
) -> DataFrame:
    """Register the bronze tables, quarantine malformed lines, and return data quality metrics per table."""
    spark = zone.spark
    register_tables(zone, warehouse, database)
    bad_lines = set_bad_lines_aside(zone, warehouse)

    def compute_row_metrics(source: tuple[str, str]) -> DataFrame:
        fields = zone.layouts[source].names
        null_count_expr = " + ".join(f"int({field} IS NULL)" for field in fields)
        df = spark.table(f"{database}.{bronze_table_name(*source)}")
        return df.selectExpr(
            f"'{bronze_table_name(*source)}' AS bronze_table",
            f"{fields[0]} AS id",
            f"{null_count_expr} AS nulls",
        )

    all_tables = create_control_df(
        spark,
        [(bronze_table_name(*source),) for source in zone.layouts],
        build_string_schema("bronze_table"),
    )
    bad_line_flags = bad_lines.select("bronze_table", lit(True).alias("is_bad"))
    metric_dfs = [*map(compute_row_metrics, zone.layouts), bad_line_flags, all_tables]
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return metrics.groupBy("bronze_table").agg(
        count("nulls").alias("good_rows"),
        count("is_bad").alias("bad_lines"),
        count_distinct("id").alias("distinct_ids"),
        zeroifnull(F.sum("nulls")).alias("null_values"),
    )
