"""Match encounters to claims as both arrive, to identify unclaimed encounters."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_union,
    col,
    collect_list,
    datediff,
    isnotnull,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tallyward.defaults import REPORT_DATE
from tallyward.functions.dates import epoch_ms_date
from tallyward.functions.text import strict_date
from tallyward.quality.rules import is_quarantined
from tallyward.schemas import DATE, TEXT, build_schema, build_string_schema
from tallyward.sources.raw import RawStreams
from tallyward.storage.keyed import MergeOnReadTable
from tallyward.storage.table import Step, Table
from tallyward.storage.warehouse import Warehouse
from tallyward.streaming.job import StreamJob

FILING_WINDOW_DAYS = 30

_ENCOUNTER_KEY = ["encounterid", "datasource"]
# Field order matters: the minimum delivery is the earliest, and the minimum filing is the best match.
# Quarantined deliveries have a null encounter_date.
_DELIVERY_SCHEMA = build_schema(load_date=DATE, encounter_date=DATE)
_FILING_SCHEMA = build_schema(claim_date=DATE, claimid=TEXT)
_MATCHES_SCHEMA = build_schema(
    build_string_schema(*_ENCOUNTER_KEY),
    delivery=_DELIVERY_SCHEMA,
    filings=ArrayType(_FILING_SCHEMA),
    match=_FILING_SCHEMA,
)


def _get_earliest_timely_filing(delivery: Column, filings: Column) -> Column:
    def is_within_filing_window(filing: Column) -> Column:
        return datediff(filing["claim_date"], delivery["encounter_date"]).between(
            0, FILING_WINDOW_DAYS
        )

    return array_min(F.filter(filings, is_within_filing_window))


def _merge_match_state(stored: Column, incoming: Column) -> Column:
    """Merge state and recompute the match from all filings, as the batch may have matched on a later correction."""
    delivery = least(stored["delivery"], incoming["delivery"])
    filings = array_union(stored["filings"], incoming["filings"])
    match = _get_earliest_timely_filing(delivery, filings)
    return struct(
        delivery.alias("delivery"), filings.alias("filings"), match.alias("match")
    )


class ClaimMatchStream(StreamJob):
    """Matches encounters to claims regardless of arrival order or delay. Both share one stream and checkpoint."""

    name = "claim_matches"

    def __init__(self, warehouse: Warehouse, report_date: date = REPORT_DATE):
        super().__init__(warehouse)
        self._report_date = report_date
        self._matches = warehouse.open(
            MergeOnReadTable,
            "streams/claim_matches",
            _MATCHES_SCHEMA,
            keys=_ENCOUNTER_KEY,
        )

    def source(self, input_path: str) -> DataFrame:
        streams = RawStreams(self.warehouse.spark, input_path)
        valid_date = when(
            ~is_quarantined("encounters"), epoch_ms_date("encounterdate")
        ).alias("encounter_date")
        deliveries_df = streams.extracts("encounters").select(
            *_ENCOUNTER_KEY, struct("load_date", valid_date).alias("delivery")
        )
        filings_df = (
            streams.claims()
            .select(
                *_ENCOUNTER_KEY, strict_date("claimdate").alias("claim_date"), "claimid"
            )
            .dropna()
        )
        return deliveries_df.unionByName(filings_df, allowMissingColumns=True)

    def take_in(self, batch_df: DataFrame, step: Step) -> None:
        # Keep one filing per day to bound the array size, however many claims reference an encounter.
        daily_df = batch_df.groupBy(*_ENCOUNTER_KEY, "claim_date").agg(
            *(F.min(name).alias(name) for name in ("claimid", "delivery"))
        )
        filings = collect_list(
            when(isnotnull("claim_date"), struct(*_FILING_SCHEMA.names))
        )
        batch_state_df = daily_df.groupBy(*_ENCOUNTER_KEY).agg(
            F.min("delivery").alias("delivery"), filings.alias("filings")
        )
        matches_df = batch_state_df.withColumn(
            "match", _get_earliest_timely_filing(col("delivery"), col("filings"))
        )
        self._matches.upsert(matches_df, _merge_match_state, step)

    def tables(self) -> list[Table]:
        return [self._matches]

    def read(self) -> DataFrame:
        encounters_df = self._matches.read().filter(
            "delivery.encounter_date IS NOT NULL"
        )
        matches_df = encounters_df.select(
            "datasource", "encounterid", "delivery.encounter_date", "match.*"
        )
        is_overdue = (
            datediff(lit(self._report_date), "encounter_date") > FILING_WINDOW_DAYS
        )
        status = (
            when(isnotnull("claimid"), "CLAIMED")
            .when(is_overdue, "OVERDUE")
            .otherwise("WAITING")
        )
        return matches_df.select(
            "datasource",
            "encounterid",
            "encounter_date",
            "claimid",
            "claim_date",
            status.alias("match_status"),
        )
