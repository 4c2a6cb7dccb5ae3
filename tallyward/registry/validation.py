"""Validate hospital providers against the NPI registry and detect changes between registry snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from tallyward.operators.skew import skew_join
from tallyward.registry.responses import REGISTRY_FIELDS, parse_registry_entries
from tallyward.schemas import BOOLEAN, TEXT, build_schema, build_string_schema

SNAPSHOT_SCHEMA = build_schema(
    build_schema(npi_id=TEXT, npi_found=BOOLEAN),
    build_string_schema(*REGISTRY_FIELDS, "enumeration_type", "refreshed_at"),
)

_PROVIDER_COLUMNS = ("firstname", "lastname", "specialization", "deptid", "npi")


def get_distinct_npis(providers: DataFrame) -> DataFrame:
    """Return the distinct NPIs to look up, excluding nulls and zero (the placeholder for a missing NPI)."""
    return providers.filter("npi != 0").select("npi").distinct()


def build_snapshot(providers: DataFrame, responses: DataFrame) -> DataFrame:
    """Build a registry snapshot of the providers' NPIs from a single day's `responses`."""
    npi_entries = get_distinct_npis(providers).join(
        parse_registry_entries(responses), "npi", "left"
    )
    derived_columns = {
        "npi_id": col("npi").cast("string"),
        "npi_found": isnotnull("lookup_date"),
    }
    return npi_entries.withColumns(derived_columns).select(*SNAPSHOT_SCHEMA.names)


def validate_providers(providers: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Join each provider to its registry entry and compare the names case-insensitively.

    If a null name on either side makes the comparison inconclusive, the status is NPI_NOT_FOUND.
    """
    keyed_providers = providers.withColumn("npi_id", col("npi").cast("string"))
    enriched_providers = skew_join(
        keyed_providers, snapshot, ["npi_id"], spread_by=["providerid"]
    ).fillna({"npi_found": False})
    name_match = expr(
        "upper(firstname) = upper(npi_first_name) AND upper(lastname) = upper(npi_last_name)"
    )
    status = (
        when(name_match.isNull(), "NPI_NOT_FOUND")
        .when(name_match, "VALID")
        .otherwise("NAME_MISMATCH")
    )
    return enriched_providers.select(
        "providerid",
        col("datasource").alias("_source_system"),
        *(col(name).alias(f"internal_{name}") for name in _PROVIDER_COLUMNS),
        *SNAPSHOT_SCHEMA.names[1:],
        name_match.alias("name_match"),
        status.alias("validation_status"),
    )


def detect_changes(snapshot: DataFrame, previous_snapshot: DataFrame) -> DataFrame:
    """Add `change_type`. An entry is UPDATED only if `npi_last_updated` is non-null in both snapshots and differs."""
    previous_entries = previous_snapshot.selectExpr(
        "npi_id", "true AS was_listed", "npi_last_updated AS updated_before"
    )
    is_updated = col("npi_last_updated") != col("updated_before")
    change_type = (
        when(is_updated, "UPDATED")
        .when(col("was_listed"), "UNCHANGED")
        .otherwise("NEW")
    )
    return snapshot.join(previous_entries, "npi_id", "left").select(
        *SNAPSHOT_SCHEMA.names, change_type.alias("change_type")
    )
