"""Publish the silver and gold tables as SQL views in the catalog."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyward.gold.jobs import MARTS
from tallyward.parallel import run_concurrently
from tallyward.silver.loads import LOADERS
from tallyward.storage.views import define_view
from tallyward.storage.warehouse import Warehouse

SILVER_SCHEMA = "silver_dataset"
GOLD_SCHEMA = "gold_dataset"
_VIEW_NAME_OVERRIDES = {"claims": "claim_data"}
_VERSION_KEYS = {"silver/providers": ["provider_sk"], "silver/patients": ["patient_sk"]}


def publish_views(
    warehouse: Warehouse,
    silver_schema: str = SILVER_SCHEMA,
    gold_schema: str = GOLD_SCHEMA,
) -> list[str]:
    """Register the seven silver tables and five gold marts as views in two schemas, and return the view names.

    The views copy no data and reflect later loads. With a session-scoped catalog, call this once per session.
    """
    tables_by_view = {
        f"{silver_schema}.{_VIEW_NAME_OVERRIDES.get(table, table)}": f"silver/{table}"
        for table in LOADERS
    }
    tables_by_view |= {
        f"{gold_schema}.{mart.compute.__name__}": mart.name for mart in MARTS
    }
    for schema in (silver_schema, gold_schema):
        warehouse.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {warehouse.path(f'catalog/{schema}')!r}"
        )

    def publish_view(view_name: str, table_name: str) -> None:
        define_view(
            warehouse.table(table_name), view_name, _VERSION_KEYS.get(table_name, ())
        )

    run_concurrently(
        warehouse.spark,
        [partial(publish_view, *entry) for entry in tables_by_view.items()],
    )
    return list(tables_by_view)


def describe_columns(spark: SparkSession, table_names: list[str]) -> DataFrame:
    """Return the data type, row count and null count of every column in the given catalog tables."""

    def describe_table(name: str) -> DataFrame:
        df, (schema, table) = spark.table(name), name.split(".")
        stats_exprs = (
            f"struct('{column}', '{dtype}', count(*) - count(`{column}`))"
            for column, dtype in df.dtypes
        )
        stats_df = df.selectExpr(
            "count(*) AS row_count", f"array({', '.join(stats_exprs)}) AS entries"
        )
        return stats_df.selectExpr(
            "row_count", "inline(entries) AS (column_name, data_type, null_count)"
        ).select(
            lit(schema).alias("schema_name"),
            lit(table).alias("table_name"),
            "column_name",
            "data_type",
            "row_count",
            "null_count",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(describe_table, name) for name in table_names]
        ),
    )
