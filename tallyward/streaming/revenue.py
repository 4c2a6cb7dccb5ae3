"""Daily billing and revenue per department, updated incrementally as transactions arrive."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, struct, when, zeroifnull

from tallyward.functions.dates import epoch_ms_date
from tallyward.parallel import run_concurrently
from tallyward.schemas import BOOLEAN, DATE, DOUBLE, LONG, TEXT, build_schema
from tallyward.sources.raw import RawStreams
from tallyward.sources.records import get_first_loaded_records
from tallyward.storage.keyed import FactTable, MergeOnReadTable
from tallyward.storage.table import Step, Table
from tallyward.storage.warehouse import Warehouse
from tallyward.streaming.job import StreamJob

_DAILY_KEY_SCHEMA = build_schema(datasource=TEXT, deptid=TEXT, service_date=DATE)
_CHARGES_SCHEMA = build_schema(
    _DAILY_KEY_SCHEMA,
    transactionid=TEXT,
    amount=DOUBLE,
    paidamount=DOUBLE,
    load_date=DATE,
)
_TOTALS_SCHEMA = build_schema(
    transaction_count=LONG, total_billed=DOUBLE, total_revenue=DOUBLE, late_count=LONG
)


def _merge_totals(stored: Column, incoming: Column) -> Column:
    return struct(
        *((stored[name] + incoming[name]).alias(name) for name in _TOTALS_SCHEMA.names)
    )


class DailyRevenueStream(StreamJob):
    """Maintains daily revenue totals per department.

    Transactions loaded more than `max_delay_days` after their service date are quarantined and only count toward
    `late_count`. Lateness is derived from each row rather than a watermark, so it is independent of batch boundaries.
    """

    name = "daily_revenue"

    def __init__(self, warehouse: Warehouse, max_delay_days: int = 90):
        super().__init__(warehouse)
        self._max_delay_days = max_delay_days
        transactions_schema = build_schema(_CHARGES_SCHEMA, _is_quarantined=BOOLEAN)
        keys = ["transactionid", "datasource"]
        self._seen = warehouse.open(
            FactTable, "streams/revenue_transactions", transactions_schema, keys=keys
        )
        self._totals = warehouse.open(
            MergeOnReadTable,
            "streams/daily_revenue",
            build_schema(_DAILY_KEY_SCHEMA, _TOTALS_SCHEMA),
            keys=_DAILY_KEY_SCHEMA.names,
        )
        self.late_transactions = warehouse.open(
            Table, "quarantine/late_transactions", _CHARGES_SCHEMA
        )

    def source(self, input_path: str) -> DataFrame:
        return RawStreams(self.warehouse.spark, input_path).extracts("transactions")

    def take_in(self, batch_df: DataFrame, step: Step) -> None:
        deduplicated_df = get_first_loaded_records(batch_df, "transactions").withColumn(
            "service_date", epoch_ms_date("servicedate")
        )
        new_df = self._seen.add_new(deduplicated_df, step).filter("NOT _is_quarantined")
        is_late = datediff("load_date", "service_date") > self._max_delay_days

        def sum_on_time(column: str) -> Column:
            return zeroifnull(F.sum(when(~is_late, col(column))))

        batch_totals_df = new_df.groupBy(*_DAILY_KEY_SCHEMA.names).agg(
            count_if(~is_late).alias("transaction_count"),
            sum_on_time("amount").alias("total_billed"),
            sum_on_time("paidamount").alias("total_revenue"),
            count_if(is_late).alias("late_count"),
        )
        write_tasks = [
            partial(self._totals.upsert, batch_totals_df, _merge_totals, step),
            partial(self.late_transactions.append, new_df.filter(is_late), step),
        ]
        run_concurrently(self.warehouse.spark, write_tasks)

    def tables(self) -> list[Table]:
        return [self._seen, self._totals, self.late_transactions]

    def read(self) -> DataFrame:
        return self._totals.read().withColumns(
            {name: F.round(name, 2) for name in ("total_billed", "total_revenue")}
        )
