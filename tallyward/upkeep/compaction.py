"""Compact the small files left by repeated loads, and list superseded data files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from tallyward.functions.dates import month_label
from tallyward.parallel import run_concurrently
from tallyward.storage.table import TARGET_FILE_BYTES
from tallyward.storage.warehouse import Warehouse

_LAYERS = (
    "control",
    "bronze",
    "silver",
    "gold",
    "registry",
    "master",
    "quarantine",
    "streams",
)


def list_tables(warehouse: Warehouse, layers: Sequence[str] = _LAYERS) -> list[str]:
    return [name for layer in layers for name in warehouse.table_names(layer)]


def compact_tables(
    warehouse: Warehouse,
    table_names: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact tables concurrently. Readers see the same rows throughout, even if compaction is interrupted."""
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.table(name).compact, target_bytes) for name in table_names],
    )


def superseded_files(warehouse: Warehouse, table_names: Sequence[str]) -> list[str]:
    return [
        path
        for name in table_names
        for path in warehouse.table(name).superseded_files()
    ]


def compact_transactions(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the silver transactions table and return row and file statistics per hospital and service month."""

    def read_with_file_metadata(is_after: bool) -> DataFrame:
        df = warehouse.table("silver/transactions").rows_with_files()
        return df.withColumns(
            {"service_month": month_label("service_date"), "is_after": lit(is_after)}
        )

    before_df = read_with_file_metadata(False)
    compact_tables(warehouse, ["silver/transactions"], target_bytes)
    group_keys = ["_source_system", "service_month"]
    file_stats_df = (
        before_df.union(read_with_file_metadata(True))
        .groupBy(*group_keys, "is_after", "file_path", "file_size")
        .agg(
            count("*").alias("rows"),
            count_if("_is_quarantined").alias("flagged"),
            F.sum("amount").alias("amount"),
        )
    )
    return file_stats_df.groupBy(*group_keys).agg(
        expr("sum(rows) FILTER (WHERE is_after) AS row_count"),
        expr("sum(flagged) FILTER (WHERE is_after) AS quarantined_rows"),
        expr("round(sum(amount) FILTER (WHERE is_after), 2) AS total_amount"),
        expr("count_if(NOT is_after) AS files_before"),
        expr("count_if(is_after) AS files_after"),
        expr(
            f"count_if(is_after AND 4 * file_size < {target_bytes}) AS small_files_after"
        ),
    )
