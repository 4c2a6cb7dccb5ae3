"""Alerts for new and updated registry entries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, isnull, lag, struct, when

from tallyward.functions.checks import differing_fields, empty_string_array
from tallyward.operators.dedup import first_per_key
from tallyward.operators.merge import take_latest
from tallyward.registry.responses import REGISTRY_FIELDS, parse_registry_entries
from tallyward.schemas import (
    DATE,
    LONG,
    TEXT,
    TEXT_ARRAY,
    build_schema,
    build_string_schema,
)
from tallyward.sources.raw import RawStreams
from tallyward.storage.keyed import UpsertTable
from tallyward.storage.table import Step, Table
from tallyward.storage.warehouse import Warehouse
from tallyward.storage.workspace import materialized
from tallyward.streaming.job import StreamJob

_MONITORED_FIELDS = [name.removeprefix("npi_") for name in REGISTRY_FIELDS]
_ENTRIES_SCHEMA = build_schema(
    npi=LONG, lookup_date=DATE, entry=build_string_schema(*_MONITORED_FIELDS)
)
_ALERTS_SCHEMA = build_schema(
    npi=LONG,
    lookup_date=DATE,
    change_type=TEXT,
    changed_fields=TEXT_ARRAY,
    previous_lookup_date=DATE,
)


def build_change_alerts(entries_df: DataFrame, last_known_df: DataFrame) -> DataFrame:
    """Detect changes between consecutive entries per NPI, comparing the first against `last_known_df`."""
    npi_window = Window.partitionBy("npi").orderBy("lookup_date")
    snapshot = struct("lookup_date", "entry")
    changes_df = (
        entries_df.join(
            last_known_df.select("npi", snapshot.alias("known")), "npi", "left"
        )
        .filter("known IS NULL OR lookup_date > known.lookup_date")
        .withColumn("before", coalesce(lag(snapshot).over(npi_window), "known"))
        .filter("before IS NULL OR before.entry IS DISTINCT FROM entry")
    )
    is_new = isnull("before")
    changed_fields = differing_fields(
        col("before.entry"), col("entry"), _MONITORED_FIELDS
    )
    return changes_df.select(
        "npi",
        "lookup_date",
        when(is_new, "NEW").otherwise("UPDATED").alias("change_type"),
        when(is_new, empty_string_array())
        .otherwise(changed_fields)
        .alias("changed_fields"),
        col("before.lookup_date").alias("previous_lookup_date"),
    )


class RegistryAlertStream(StreamJob):
    """Emits registry change alerts. Failed lookups and empty responses neither alert nor clear an NPI's state."""

    name = "registry_alerts"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._last_known = warehouse.open(
            UpsertTable, "streams/registry_entries", _ENTRIES_SCHEMA, keys=["npi"]
        )
        self._alerts = warehouse.open(Table, "streams/registry_alerts", _ALERTS_SCHEMA)

    def source(self, input_path: str) -> DataFrame:
        return RawStreams(self.warehouse.spark, input_path).registry_responses()

    def take_in(self, batch_df: DataFrame, step: Step) -> None:
        entry = struct(*(col(f"npi_{name}").alias(name) for name in _MONITORED_FIELDS))
        with materialized(
            parse_registry_entries(batch_df).select(
                "npi", "lookup_date", entry.alias("entry")
            )
        ) as entries_df:
            # Write alerts first, so a failure between the two writes preserves the state they were compared against.
            self._alerts.append(
                build_change_alerts(entries_df, self._last_known.read()), step
            )
            latest_df = first_per_key(entries_df, ["npi"], desc("lookup_date"))
            self._last_known.upsert(latest_df, take_latest("lookup_date"), step)

    def tables(self) -> list[Table]:
        return [self._last_known, self._alerts]

    def read(self) -> DataFrame:
        return self._alerts.read()
