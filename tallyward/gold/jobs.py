"""Jobs that build the marts from the persisted silver tables, which the marts treat as read-only.

A job's `folder` is either a warehouse or a raw table folder, from which any missing silver tables are loaded first.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyward.gold import marts
from tallyward.silver.jobs import ensure_silver_tables
from tallyward.silver.tables import read_silver
from tallyward.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Mart:
    compute: Callable[..., DataFrame]
    silver_tables: tuple[str, ...]
    billed_column: str | None = None
    paid_column: str | None = None
    arrangement: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"gold/{self.compute.__name__}"

    @property
    def job_name(self) -> str:
        return self.name.replace("/", "_")

    def rebuild(self, warehouse: Warehouse) -> DataFrame:
        """Recompute the mart from the silver tables, overwrite it in full and return it."""
        inputs = {table: read_silver(warehouse, table) for table in self.silver_tables}
        return warehouse.replace(self.name, self.compute(**inputs), **self.arrangement)

    def run(
        self, spark: SparkSession, folder: str, warehouse_folder: str | None
    ) -> DataFrame:
        return self.rebuild(
            ensure_silver_tables(spark, folder, warehouse_folder, self.silver_tables)
        )


PROVIDER_DEPARTMENT_CHARGE = Mart(
    marts.provider_department_charge,
    ("transactions", "providers", "departments"),
    "total_charge_amount",
)
PATIENT_HISTORY = Mart(
    marts.patient_history,
    ("transactions", "patients", "encounters", "cpt_codes", "claims"),
    "transaction_amount",
    "paid_amount",
    {"partition_by": ["_source_system"], "sort_by": ["service_date"]},
)
PROVIDER_PERFORMANCE = Mart(
    marts.provider_performance,
    ("transactions", "providers", "claims"),
    "total_billed_amount",
)
DEPARTMENT_ANALYTICS = Mart(
    marts.department_analytics,
    ("transactions", "departments"),
    paid_column="total_revenue",
)
FINANCIAL_METRICS = Mart(
    marts.financial_metrics, ("transactions", "claims"), "total_billed", "total_revenue"
)
MARTS = (
    PROVIDER_DEPARTMENT_CHARGE,
    PATIENT_HISTORY,
    PROVIDER_PERFORMANCE,
    DEPARTMENT_ANALYTICS,
    FINANCIAL_METRICS,
)


def provider_department_charge(
    spark: SparkSession, folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Total the charges per provider and department."""
    return PROVIDER_DEPARTMENT_CHARGE.run(spark, folder, warehouse_folder)


def patient_history(
    spark: SparkSession, folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Denormalize each patient's visits, diagnoses, procedures, claims and payments into one wide table."""
    return PATIENT_HISTORY.run(spark, folder, warehouse_folder)


def provider_performance(
    spark: SparkSession, folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Report each provider's encounters, billing and claim success rate by month."""
    return PROVIDER_PERFORMANCE.run(spark, folder, warehouse_folder)


def department_analytics(
    spark: SparkSession, folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Report each department's patient volume, encounters and revenue by month."""
    return DEPARTMENT_ANALYTICS.run(spark, folder, warehouse_folder)


def financial_metrics(
    spark: SparkSession, folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Report revenue, billing, outstanding balance and claim success rate by hospital, line of business and month."""
    return FINANCIAL_METRICS.run(spark, folder, warehouse_folder)
