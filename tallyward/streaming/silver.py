"""Streaming alternatives to the daily silver loads for transactions, patients and claims."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct
from pyspark.sql.streaming import StreamingQuery

from tallyward import schemas
from tallyward.functions.dates import utc_date
from tallyward.functions.text import strict_amount, strict_date
from tallyward.parallel import run_concurrently
from tallyward.schemas import DATE, TEXT, build_schema, build_string_schema
from tallyward.silver import loads, tables
from tallyward.sources.arrivals import stream_new_file_paths, collect_escaped_paths
from tallyward.sources.csv_files import read_claim_files, reveal_csv_files
from tallyward.sources.hidden_files import keep_revealing
from tallyward.sources.raw import RawStreams
from tallyward.sources.records import CLAIM_KEY
from tallyward.storage.keyed import MergeOnReadTable
from tallyward.storage.table import Step, Table
from tallyward.storage.warehouse import Warehouse
from tallyward.streaming.job import StreamJob

# Column order matters: structs are compared field by field, so the maximum struct is the latest state.
_CLAIM_STATE_SCHEMA = build_schema(
    build_schema(modified_date=DATE), build_string_schema(*schemas.CLAIMS.names[1:])
)
_CLAIM_STATE_TABLE_SCHEMA = build_schema(
    build_string_schema(*CLAIM_KEY), _CLAIM_STATE_SCHEMA
)
_CLAIM_ROWS_SCHEMA = build_schema(schemas.CLAIMS, file_name=TEXT)


class TransactionStream(StreamJob):
    """Appends transactions to the silver table, keeping the first record and dropping duplicates however late."""

    name = "transactions"

    def source(self, inbox: str) -> DataFrame:
        return RawStreams(self.warehouse.spark, inbox).extracts("transactions")

    def take_in(self, batch_df: DataFrame, step: Step) -> None:
        loads.append_transactions(
            self.warehouse, loads.stamp_with_load_date(batch_df), step
        )

    def tables(self) -> list[Table]:
        return [tables.open_transactions(self.warehouse)]

    def read(self) -> DataFrame:
        return (
            tables.open_transactions(self.warehouse)
            .read()
            .select(
                "_source_system",
                "transaction_id",
                "patient_id",
                "provider_id",
                "claim_id",
                "service_date",
                "amount",
                "paid_amount",
                utc_date("_silver_updated_at").alias("load_date"),
                "_is_quarantined",
            )
        )


class PatientStream(StreamJob):
    """Maintains the silver patient history for both hospitals. A micro-batch may hold several changes per patient."""

    name = "patients"

    def source(self, inbox: str) -> DataFrame:
        return RawStreams(self.warehouse.spark, inbox).extracts("patients")

    def take_in(self, batch_df: DataFrame, step: Step) -> None:
        loads.track_patients(self.warehouse, loads.stamp_with_load_date(batch_df), step)

    def tables(self) -> list[Table]:
        return [tables.open_patients(self.warehouse)]

    def read(self) -> DataFrame:
        return (
            tables.open_patients(self.warehouse)
            .read()
            .selectExpr(
                "_source_system AS datasource",
                "src_patient_id AS patient_id",
                "effective_from",
                "effective_to",
                "is_current",
                "_row_hash",
                "last_name",
                "address",
            )
        )


class ClaimStream(StreamJob):
    """Upserts each claim's latest state from CSV files arriving in any order. Older rows never overwrite newer ones.

    The source streams file paths rather than rows. Streaming rows would require reading each file
    in a single task, because it might contain multiline fields.
    """

    name = "claims"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._states = warehouse.open(
            MergeOnReadTable,
            "streams/claim_states",
            _CLAIM_STATE_TABLE_SCHEMA,
            keys=CLAIM_KEY,
        )
        self.rows_without_id = warehouse.open(
            Table, "quarantine/claims_without_id", _CLAIM_ROWS_SCHEMA
        )

    def source(self, inbox: str) -> DataFrame:
        reveal_csv_files(self.warehouse.spark, inbox)
        return stream_new_file_paths(self.warehouse.spark, inbox)

    def start(self, inbox: str, interval: str | None = None) -> StreamingQuery:
        query = super().start(inbox, interval)
        return (
            keep_revealing(
                query, partial(reveal_csv_files, self.warehouse.spark, inbox)
            )
            if interval
            else query
        )

    def take_in(self, batch_df: DataFrame, step: Step) -> None:
        if not (paths := collect_escaped_paths(batch_df)):
            return
        claims_df = read_claim_files(self.warehouse.spark, paths)
        valid_df = claims_df.filter("claimid IS NOT NULL").withColumn(
            "modified_date", strict_date("modifieddate")
        )
        latest_df = valid_df.groupBy(*CLAIM_KEY).agg(
            F.max(struct(*_CLAIM_STATE_SCHEMA.names)).alias("state")
        )
        writes = [
            partial(
                self._states.upsert,
                latest_df.select(*CLAIM_KEY, "state.*"),
                greatest,
                step,
            ),
            partial(
                self.rows_without_id.append, claims_df.filter("claimid IS NULL"), step
            ),
        ]
        run_concurrently(self.warehouse.spark, writes)

    def tables(self) -> list[Table]:
        return [self._states, self.rows_without_id]

    def read(self) -> DataFrame:
        return self._states.read().select(
            "datasource",
            "claimid",
            col("claimstatus").alias("claim_status"),
            col("payorid").alias("payor_id"),
            strict_amount("claimamount").alias("claim_amount"),
            strict_amount("paidamount").alias("paid_amount"),
            "modified_date",
        )
