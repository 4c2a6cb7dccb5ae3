"""Readers for CSV files with a header and RFC 4180 quoting. Fields are read as raw strings, or null if empty."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, collect_set, expr, lit, regexp_count
from pyspark.sql.types import StructType

from tallyward import schemas
from tallyward.functions.keys import hospital_of_claim_file
from tallyward.functions.text import empty_as_null
from tallyward.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP, build_schema
from tallyward.sources.hidden_files import as_delivered, reveal
from tallyward.storage.table import Table
from tallyward.storage.warehouse import Warehouse

# A file path, folder path or glob pattern, or a list of them.
Paths = str | list[str]

DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Validate the header against the schema so that a file with reordered columns fails the load.
_READ_OPTIONS = DIALECT | {"header": "true", "enforceSchema": "false"}
_SUFFIXES = (".csv", ".csv.gz")
_FILE_VERSION_SCHEMA = build_schema(
    file_path=TEXT, file_size=LONG, file_modification_time=TIMESTAMP
)


def nullify_empty_fields(schema: StructType) -> list[Column]:
    return [empty_as_null(name).alias(name) for name in schema.names]


def _with_file_name(df: DataFrame, schema: StructType) -> DataFrame:
    file_name = expr(
        as_delivered("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    )
    return df.select(*nullify_empty_fields(schema), file_name.alias("file_name"))


def reveal_csv_files(spark: SparkSession, path: str) -> None:
    """Make hidden CSV files visible to Spark. `path` may match folders or end in `*.csv[.gz]`."""
    folder, _, name = path.rpartition("/")
    if name.startswith(("_", ".")) and name.lower().endswith(_SUFFIXES):
        raise ValueError(
            f"Spark reads no file named like {name}; name its folder instead"
        )
    reveal(
        spark,
        folder if name.lower() in [f"*{suffix}" for suffix in _SUFFIXES] else path,
        _SUFFIXES,
    )
    if name == "*":
        reveal(spark, folder, _SUFFIXES)


def _find_multiline_files(
    spark: SparkSession, path: Paths, warehouse: Warehouse | None
) -> list[str]:
    """Find files with multiline fields. With a `warehouse`, results are cached per file version to avoid rescans."""
    has_unbalanced_quotes = col("value").contains('"') & (
        regexp_count("value", lit('"')) % 2 == 1
    )
    lines_df = spark.read.text(path).select(
        "value", *(f"_metadata.{name}" for name in _FILE_VERSION_SCHEMA.names)
    )
    if warehouse is None:
        return (
            lines_df.filter(has_unbalanced_quotes)
            .select(collect_set("file_path"))
            .first()[0]
        )

    scan_cache = warehouse.open(
        Table,
        "control/csv_files",
        build_schema(_FILE_VERSION_SCHEMA, spans_lines=BOOLEAN),
    )
    if not scan_cache.is_unwritten():
        files_df = spark.read.load(path, "binaryFile").select("_metadata.*")
        unscanned_df = files_df.join(
            scan_cache.read(), _FILE_VERSION_SCHEMA.names, "left_anti"
        ).select(collect_set("file_path"))
        lines_df = lines_df.filter(col("file_path").isin(unscanned_df.first()[0]))
    scan_cache.append(
        lines_df.groupBy(*_FILE_VERSION_SCHEMA.names).agg(
            bool_or(has_unbalanced_quotes).alias("spans_lines")
        )
    )
    return (
        scan_cache.read()
        .filter("spans_lines")
        .select(collect_set("file_path"))
        .first()[0]
    )


def read_csv(
    spark: SparkSession,
    path: Paths,
    schema: StructType,
    multiline: bool | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Read CSV files and add a `file_name` column.

    Spark can split a file across tasks only if it has no multiline fields. Unless `multiline` sets the mode for
    all files, a quick scan detects the non-splittable ones. With a `warehouse`, no file is scanned twice.
    """
    if isinstance(path, str):
        reveal_csv_files(spark, path)

    def read_files(use_multiline: bool) -> DataFrame:
        return spark.read.csv(path, schema, multiLine=use_multiline, **_READ_OPTIONS)

    multiline_files = (
        _find_multiline_files(spark, path, warehouse) if multiline is None else []
    )
    if not multiline_files:
        return _with_file_name(read_files(bool(multiline)), schema)
    is_multiline_file = col("_metadata.file_path").isin(multiline_files)
    multiline_df = read_files(True).filter(is_multiline_file)
    splittable_df = read_files(False).filter(~is_multiline_file)
    return _with_file_name(multiline_df, schema).union(
        _with_file_name(splittable_df, schema)
    )


def read_claim_files(
    spark: SparkSession, path: Paths, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read claim files, adding `file_name` and the `datasource` derived from it."""
    df = read_csv(spark, path, schemas.CLAIMS, warehouse=warehouse)
    return df.withColumn("datasource", hospital_of_claim_file(col("file_name")))
