"""Temporary storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.storage.files import Files, generate_unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the system temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local_mode(context):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _is_local_mode(context: SparkContext) -> bool:
    return context.master.startswith("local")


@cache
def _get_application_folder(context: SparkContext, parent: str) -> str:
    return Files(context).make_temporary_folder(parent)


def get_working_folder(spark: SparkSession) -> str:
    return _get_application_folder(spark.sparkContext, get_shared_folder(spark))


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is valid for the lifetime of the application."""
    return f"{get_working_folder(spark)}/{prefix}-{generate_unique_name()}"


def write_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> None:
    """Write Parquet without a _SUCCESS marker, since the folder is only read after this call returns."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(folder, partitionBy=list(partition_by) or None, compression=codec)


def _read_materialized(folder: str, rows: DataFrame) -> DataFrame:
    write_parquet(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to temporary files and read them back to truncate lineage and give Spark size statistics."""
    return _read_materialized(new_temp_path(rows.sparkSession, "rows"), rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit so long-running streams do not accumulate them."""
    with Files(rows.sparkSession).temporary_folder(
        get_working_folder(rows.sparkSession)
    ) as folder:
        yield _read_materialized(f"{folder}/rows", rows)


def materialize_with_metrics(rows: DataFrame, *aggregates: Column) -> tuple:
    """Return the materialized DataFrame followed by the value of each aggregate, observed during the write."""
    observation = Observation()
    metric_names = [f"value_{i}" for i in range(len(aggregates))]
    materialized_df = materialize(
        rows.observe(observation, *map(Column.alias, aggregates, metric_names))
    )
    return materialized_df, *map(observation.get.get, metric_names)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_metrics(rows, count("*"))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).where(lit(False))


def create_control_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small, single-partition DataFrame of control rows (e.g. audit entries) without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)
