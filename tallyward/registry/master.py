"""Curated provider master: each provider's latest details and the last valid registry data for its NPI."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct

from tallyward import schemas
from tallyward.defaults import CUTOVER_DATE
from tallyward.operators.dedup import get_latest_records
from tallyward.operators.merge import take_latest
from tallyward.operators.skew import skew_join
from tallyward.parallel import run_concurrently
from tallyward.registry.responses import REGISTRY_FIELDS, parse_registry_entries
from tallyward.schemas import DATE, LONG, TEXT, build_schema, build_string_schema
from tallyward.sources.raw import RawTables, is_in_latest_extract, split_by_date
from tallyward.storage.keyed import UpsertTable
from tallyward.storage.warehouse import Warehouse

_PROVIDERS_SCHEMA = build_schema(schemas.PROVIDERS, datasource=TEXT, load_date=DATE)
# Structs compare field by field, so putting the date first makes the maximum entry the latest.
_ENTRY_SCHEMA = build_schema(
    build_schema(registry_date=DATE), build_string_schema(*REGISTRY_FIELDS)
)
_NPI_SCHEMA = build_schema(npi=LONG, last_asked=DATE, entry=_ENTRY_SCHEMA)


def _keep_latest_valid_entry(stored: Column, incoming: Column) -> Column:
    return struct(
        *(
            greatest(stored[name], incoming[name]).alias(name)
            for name in ("last_asked", "entry")
        )
    )


class ProviderMaster:
    """Stores providers and NPIs in separate tables, so a provider whose NPI changes gets the new NPI's registry data."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._providers = warehouse.open(
            UpsertTable,
            "master/providers",
            _PROVIDERS_SCHEMA,
            keys=["providerid", "datasource"],
        )
        self._numbers = warehouse.open(
            UpsertTable, "master/provider_numbers", _NPI_SCHEMA, keys=["npi"]
        )

    def take_in(self, extracts: DataFrame, responses: DataFrame) -> None:
        """Upsert provider extracts and registry responses. Older records and failed lookups never overwrite stored details."""
        entry = struct(
            col("lookup_date").alias("registry_date"), *REGISTRY_FIELDS
        ).alias("entry")
        registry_entries = parse_registry_entries(responses).select("npi", entry)
        npi_updates = (
            responses.select("npi", "lookup_date")
            .unionByName(registry_entries, allowMissingColumns=True)
            .groupBy("npi")
            .agg(
                F.max("lookup_date").alias("last_asked"), F.max("entry").alias("entry")
            )
        )
        upserts = [
            partial(
                self._providers.upsert,
                get_latest_records(extracts, "providerid"),
                take_latest("load_date"),
            ),
            partial(self._numbers.upsert, npi_updates, _keep_latest_valid_entry),
        ]
        run_concurrently(self._spark, upserts)

    def read(self) -> DataFrame:
        """Return one row per provider ever extracted, flagged as stale unless the latest lookup run found its NPI."""
        providers = self._providers.read()
        npis = self._numbers.read()
        latest_lookup_date = npis.agg(F.max("last_asked")).first()[0]
        enriched_providers = skew_join(
            providers, npis.filter("npi != 0"), ["npi"], spread_by=["providerid"]
        )
        return enriched_providers.select(
            "datasource",
            *schemas.PROVIDERS.names,
            is_in_latest_extract(providers).alias("is_active"),
            "entry.*",
            coalesce(col("entry.registry_date") != latest_lookup_date, lit(True)).alias(
                "is_stale"
            ),
        )


def provider_master_upsert(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str | None = None,
    cutover: date = CUTOVER_DATE,
) -> DataFrame:
    """Upsert the provider master, retaining the last valid registry data when a lookup fails."""
    raw = RawTables(spark, raw_folder)
    master = ProviderMaster(Warehouse.at(spark, warehouse_folder))
    extracts = split_by_date(raw.extracts("providers"), cutover)
    responses = split_by_date(raw.registry_responses(), cutover, "lookup_date")
    for batch in zip(extracts, responses, strict=True):
        master.take_in(*batch)
    return master.read()
