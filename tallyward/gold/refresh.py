"""Incremental refresh of monthly department metrics, overwriting only the affected partitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, lit

from tallyward.defaults import CUTOVER_DATE
from tallyward.functions.dates import epoch_ms_date, month_label
from tallyward.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    build_schema,
    build_string_schema,
)
from tallyward.sources.raw import RawTables, split_by_date
from tallyward.sources.records import get_first_loaded_records
from tallyward.storage.keyed import FactTable
from tallyward.storage.table import Step, Table
from tallyward.storage.warehouse import Warehouse

_FACTS_SCHEMA = build_schema(
    build_string_schema(
        "transactionid",
        "datasource",
        "deptid",
        "report_month",
        "patientid",
        "encounterid",
    ),
    paidamount=DOUBLE,
    intake=INT,
    _is_quarantined=BOOLEAN,
)
_METRICS_SCHEMA = build_schema(
    datasource=TEXT,
    deptid=TEXT,
    report_month=TEXT,
    patient_volume=LONG,
    total_encounters=LONG,
    total_revenue=DOUBLE,
    refreshed=BOOLEAN,
)
_PARTITION_COLUMNS = ["datasource", "report_month"]
_INTAKES = "intakes"


class MonthlyDepartmentMart:
    """Department metrics partitioned by hospital and month, backed by a narrow fact table.

    Distinct counts are not additive, so any month with new transactions is fully recomputed. Each fact stores
    its batch number in `intake`, and the metrics table records the last processed batch as a high-water mark.
    """

    def __init__(self, warehouse: Warehouse):
        keys = ["transactionid", "datasource"]
        self._facts = warehouse.open(
            FactTable,
            "gold/month_facts",
            _FACTS_SCHEMA,
            keys=keys,
            sort_by=_PARTITION_COLUMNS,
        )
        self.figures = warehouse.open(
            Table,
            "gold/department_months",
            _METRICS_SCHEMA,
            partition_by=_PARTITION_COLUMNS,
        )

    def take_in(self, extracts: DataFrame) -> None:
        """Append new transactions to the fact table. The metrics don't change until the next build or refresh."""
        deduplicated = get_first_loaded_records(extracts, "transactions")
        derived_columns = {
            "report_month": month_label(epoch_ms_date("servicedate")),
            "intake": lit(self._last_intake() + 1),
        }
        self._facts.add_new(deduplicated.withColumns(derived_columns))

    def build(self) -> None:
        """Rebuild the metrics for all months."""
        self.figures.replace(
            self._count(self._sound_facts(), refreshed=False),
            Step(_INTAKES, self._last_intake()),
        )

    def refresh(self) -> None:
        """Recompute and overwrite only the partitions that have unprocessed transactions."""
        facts = self._sound_facts()
        new_facts = facts.filter(
            col("intake") > self.figures.head().steps.get(_INTAKES, 0)
        )
        # Safe to collect: one row per hospital, bounded by the number of distinct months.
        affected_months = dict(
            new_facts.groupBy("datasource").agg(collect_set("report_month")).collect()
        )
        is_affected = lit(False)
        for hospital, months in affected_months.items():
            is_affected |= (col("datasource") == hospital) & col("report_month").isin(
                months
            )
        partitions = {
            f"datasource={source}/report_month={month}"
            for source in affected_months
            for month in affected_months[source]
        }
        metrics = self._count(facts.filter(is_affected), refreshed=True)
        self.figures.replace_partitions(
            metrics, partitions, Step(_INTAKES, self._last_intake())
        )

    def _last_intake(self) -> int:
        return self._facts.head().number

    def _sound_facts(self) -> DataFrame:
        return self._facts.read().filter("NOT _is_quarantined")

    @staticmethod
    def _count(facts: DataFrame, refreshed: bool) -> DataFrame:
        metrics = facts.groupBy(*_PARTITION_COLUMNS, "deptid").agg(
            count_distinct("patientid").alias("patient_volume"),
            count_distinct("encounterid").alias("total_encounters"),
            F.sum("paidamount").alias("total_revenue"),
        )
        return metrics.withColumn("refreshed", lit(refreshed)).hint(
            "rebalance", *_PARTITION_COLUMNS
        )


def mart_incremental_refresh(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    cutover: date = CUTOVER_DATE,
) -> DataFrame:
    """Refresh department metrics for months with new loads, first building the mart up to `cutover` if missing."""
    mart = MonthlyDepartmentMart(Warehouse.at(spark, warehouse_folder))
    pending = RawTables(spark, raw_folder).extracts("transactions")
    if mart.figures.is_unwritten():
        history, pending = split_by_date(pending, cutover)
        mart.take_in(history)
        mart.build()
    mart.take_in(pending)
    mart.refresh()
    return mart.figures.read()
