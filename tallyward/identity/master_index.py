"""Master patient index: assigns one ID to all of a person's records, within and across hospitals.

Records are linked by a shared social security number, or by a shared phone number and date of
birth. Connected components runs on a graph with identifiers as nodes and records as edges, so
an identifier shared by many records adds a single node and needs no pairwise comparisons.
"""

import secrets
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    pmod,
    sha2,
    size,
    unix_date,
    when,
)

from tallyward.functions.dates import epoch_ms_date
from tallyward.functions.keys import record_id
from tallyward.functions.text import digits_of
from tallyward.operators.components import connected_components
from tallyward.operators.skew import skew_join, ensure_skew_profile
from tallyward.sources.raw import RawTables
from tallyward.storage.warehouse import Warehouse
from tallyward.storage.workspace import materialize, materialize_with_count

_SSN_DIGITS, _PHONE_DIGITS = 9, 10
_DAYS_IN_CALENDAR = date.max.toordinal()


def _parse_valid_number(column: str, length: int) -> Column:
    """Parse the digits as a long. Return null if the length is wrong or all digits are identical (a placeholder)."""
    digits = digits_of(column)
    return when(digits.rlike(rf"^(?!(.)\1*$).{{{length}}}$"), digits.try_cast("long"))


def _hash_identifiers(patients: DataFrame) -> DataFrame:
    """Hash each record's two match keys with SHA-256, using a random per-run salt that is never stored.

    This keeps plaintext identifiers out of intermediate files. SSN and phone keys differ in sign, so they never collide.
    """
    day_of_birth = pmod(unix_date(epoch_ms_date("dob")), lit(_DAYS_IN_CALENDAR))
    match_keys = {
        "by_ssn": -_parse_valid_number("ssn", _SSN_DIGITS),
        "by_phone": _parse_valid_number("phonenumber", _PHONE_DIGITS)
        * _DAYS_IN_CALENDAR
        + day_of_birth,
    }
    salt = lit(secrets.token_hex(16))
    hashes = (
        sha2(concat(salt, col(name).cast("string")), 256).alias(name)
        for name in match_keys
    )
    return patients.withColumns(match_keys).select(
        record_id("patientid").alias("record_id"), "datasource", *hashes
    )


def build_master_index(patients: DataFrame) -> DataFrame:
    """Return each record's master ID (the person's lowest record ID) and the person's record and hospital counts."""
    records, record_count = materialize_with_count(_hash_identifiers(patients))
    components = connected_components(records.select("by_ssn", "by_phone").dropna())

    record_nodes = records.select(
        "record_id", "datasource", coalesce("by_ssn", "by_phone").alias("node")
    )
    linked = skew_join(
        record_nodes,
        components,
        ensure_skew_profile(record_nodes, ["node"], record_count),
        spread_by=["record_id"],
    )
    members = materialize(
        linked.select(
            "record_id", "datasource", coalesce("component", "node").alias("person")
        )
    )
    person_stats = (
        members.filter("person IS NOT NULL")
        .groupBy("person")
        .agg(
            F.min("record_id").alias("least_id"),
            count("*").alias("records"),
            size(collect_set("datasource")).alias("hospitals"),
        )
    )
    return skew_join(
        members,
        person_stats,
        ensure_skew_profile(members, ["person"], record_count),
        spread_by=["record_id"],
    ).selectExpr(
        "record_id",
        "coalesce(least_id, record_id) AS master_id",
        "coalesce(records, 1) AS record_count",
        "coalesce(hospitals, 1) AS hospital_count",
    )


def patient_master_index(
    spark: SparkSession, raw_folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Assign a common master ID to all records that are transitively linked by shared identifiers."""
    index = build_master_index(RawTables(spark, raw_folder).current("patients"))
    return Warehouse.at(spark, warehouse_folder).replace("master/patient_index", index)
