"""Parse and filter raw NPI registry responses."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, when
from pyspark.sql.types import ArrayType

from tallyward.functions.dates import format_utc_timestamp
from tallyward.operators.json_text import parse_objects
from tallyward.schemas import DOUBLE, TEXT, build_schema, build_string_schema

# Enumeration type for individuals. All other entries are organizations, represented by an authorized official.
_INDIVIDUAL_NPI_TYPE = "NPI-1"

_BASIC_SCHEMA = build_string_schema(
    "first_name",
    "last_name",
    "organization_name",
    "authorized_official_first_name",
    "authorized_official_last_name",
    "authorized_official_title_or_position",
    "last_updated",
)
_RESULT_SCHEMA = build_schema(
    enumeration_type=TEXT,
    basic=_BASIC_SCHEMA,
    taxonomies=ArrayType(build_string_schema("desc")),
)
_BODY_SCHEMA = build_schema(result_count=DOUBLE, results=ArrayType(_RESULT_SCHEMA))

REGISTRY_FIELDS = (
    "npi_first_name",
    "npi_last_name",
    "npi_organization_name",
    "npi_position",
    "npi_last_updated",
)


def parse_registry_entries(responses: DataFrame) -> DataFrame:
    """Parse the first result of each successful response, returning one row per `npi` and `lookup_date`.

    Responses with an error status, a malformed body or an empty result list are dropped.
    """
    result = get("record.results", 0)
    basic = result["basic"]

    def select_by_npi_type(
        individual_value: Column | None, organization_field: str
    ) -> Column:
        return when(
            result["enumeration_type"] == _INDIVIDUAL_NPI_TYPE, individual_value
        ).otherwise(basic[organization_field])

    parsed_responses = parse_objects(
        responses.filter("http_status = 200"), "response_body", _BODY_SCHEMA
    )
    entries = parsed_responses.filter(
        (col("record.result_count") > 0) & result.isNotNull()
    ).select(
        "npi",
        "lookup_date",
        select_by_npi_type(basic["first_name"], "authorized_official_first_name").alias(
            "npi_first_name"
        ),
        select_by_npi_type(basic["last_name"], "authorized_official_last_name").alias(
            "npi_last_name"
        ),
        select_by_npi_type(None, "organization_name").alias("npi_organization_name"),
        select_by_npi_type(
            get(result["taxonomies"], 0)["desc"],
            "authorized_official_title_or_position",
        ).alias("npi_position"),
        basic["last_updated"].alias("npi_last_updated"),
        result["enumeration_type"].alias("enumeration_type"),
        format_utc_timestamp("fetched_at").alias("refreshed_at"),
    )
    return entries.distinct()


def get_latest_lookup_dates(responses: DataFrame, limit: int) -> list[date]:
    """Return the latest `limit` distinct lookup dates in descending order."""
    return [
        row[0]
        for row in responses.select("lookup_date")
        .distinct()
        .orderBy(desc("lookup_date"))
        .take(limit)
    ]


def get_responses_for_date(responses: DataFrame, lookup_date: date | None) -> DataFrame:
    return responses.filter(col("lookup_date") == lookup_date)


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the responses for the latest lookup date."""
    return get_responses_for_date(
        responses, responses.agg(F.max("lookup_date")).first()[0]
    )
