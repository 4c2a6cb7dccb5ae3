"""Rebuild all marts from a warehouse's silver tables and verify that no amounts were dropped or double-counted."""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit

from tallyward.functions.dates import month_label
from tallyward.gold.jobs import MARTS, Mart
from tallyward.parallel import run_concurrently
from tallyward.silver.jobs import JOB_NAMES, ensure_silver_tables
from tallyward.silver.tables import read_silver
from tallyward.storage.warehouse import Warehouse

RECONCILIATION_TABLE = "control/mart_reconciliation"
_PERIOD_KEY = ["_source_system", "report_month"]
_ALL_MONTHS = "all"
# Floating-point sums depend on row order, so rounded totals can differ by one cent.
_TOLERANCE = 0.015

_logger = logging.getLogger(__name__)


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Join each mart's row count, billed and paid totals to those of the silver transactions, by hospital and month."""
    mart_totals = reduce(
        DataFrame.union,
        (_aggregate_mart_totals(mart, warehouse.read(mart.name)) for mart in MARTS),
    )
    facts = read_silver(warehouse, "transactions").filter("NOT _is_quarantined")
    facts_by_period = facts.withColumn(
        "report_month", explode(array(month_label("service_date"), lit(_ALL_MONTHS)))
    )
    silver_totals = facts_by_period.groupBy(*_PERIOD_KEY).agg(
        *_metric_aggregates("silver", "amount", "paid_amount")
    )
    return mart_totals.join(silver_totals, _PERIOD_KEY, "left").select(
        *mart_totals.columns, *silver_totals.drop(*_PERIOD_KEY).columns
    )


def find_discrepancies(reconciliation: DataFrame) -> DataFrame:
    """Return the reconciliation rows where a total reported by the mart doesn't match the silver total."""

    def has_mismatch(metric: str, mart_names: list[str]) -> Column:
        actual = col(f"mart_{metric}")
        expected = col(f"silver_{metric}")
        return col("mart").isin(mart_names) & coalesce(
            F.abs(actual - expected) > _TOLERANCE, ~actual.eqNullSafe(expected)
        )

    marts_with_billed = [mart.job_name for mart in MARTS if mart.billed_column]
    marts_with_paid = [mart.job_name for mart in MARTS if mart.paid_column]
    return reconciliation.filter(
        has_mismatch("billed", marts_with_billed)
        | has_mismatch("paid", marts_with_paid)
    )


def mart_rebuild_and_reconcile(
    spark: SparkSession, folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Rebuild the five marts from the silver tables and reconcile their totals against the transactions."""
    warehouse = ensure_silver_tables(spark, folder, warehouse_folder, list(JOB_NAMES))
    run_concurrently(spark, [partial(mart.rebuild, warehouse) for mart in MARTS])
    reconciliation = warehouse.replace(RECONCILIATION_TABLE, reconcile(warehouse))
    for mart, period_count in (
        find_discrepancies(reconciliation).groupBy("mart").count().collect()
    ):
        _logger.error(
            "The sums of %s depart from silver in %d periods; see %s",
            mart,
            period_count,
            RECONCILIATION_TABLE,
        )
    return reconciliation


def _aggregate_mart_totals(mart: Mart, df: DataFrame) -> DataFrame:
    if "report_month" not in df.columns:
        has_service_date = "service_date" in df.columns
        df = df.withColumn(
            "report_month",
            month_label("service_date") if has_service_date else lit(_ALL_MONTHS),
        )
    grouped = df.groupBy(lit(mart.job_name).alias("mart"), *_PERIOD_KEY)
    return grouped.agg(
        *_metric_aggregates("mart", mart.billed_column, mart.paid_column)
    )


def _metric_aggregates(
    prefix: str, billed_column: str | None, paid_column: str | None
) -> list[Column]:
    def sum_and_round(column: str | None) -> Column:
        return F.round(F.sum(column), 2) if column else lit(None).cast("double")

    metrics = {
        "rows": count("*"),
        "billed": sum_and_round(billed_column),
        "paid": sum_and_round(paid_column),
    }
    return [metric.alias(f"{prefix}_{name}") for name, metric in metrics.items()]
