"""Fuzzy duplicate detection for patient records with the same date of birth and similar names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    expr,
    greatest,
    least,
    levenshtein,
    lit,
    nullif,
    struct,
    trim,
    unix_date,
    upper,
)

from tallyward.functions.dates import epoch_ms_date
from tallyward.functions.keys import record_id
from tallyward.operators.similar_text import MAX_EDITS, generate_signatures
from tallyward.operators.skew import skew_join, ensure_skew_profile
from tallyward.session import get_shuffle_partitions
from tallyward.sources.raw import RawTables
from tallyward.storage.workspace import materialize, materialize_with_count

# Sentinel value the hospitals use for an unknown date of birth.
_PLACEHOLDER_BIRTH_DATE = "1900-01-01"
# Birth dates shared by many names use more segments, which limits the candidates per signature.
_SEGMENTS, _SEGMENTS_IN_A_CROWD = 3, 7
# Records with the same name are paired in chunks of about this size to spread common names across tasks.
_CHUNK_SIZE = 256


def find_similar_records(patients: DataFrame, crowd_size: int = 2000) -> DataFrame:
    """Return record pairs with the same birth date whose first and last names differ by at most two edits in total."""
    name = struct(
        epoch_ms_date("dob").alias("born"),
        upper(trim("firstname")).alias("first"),
        upper(trim("lastname")).alias("last"),
    )
    normalized = patients.select(record_id("patientid").alias("id"), name.alias("name"))
    valid = normalized.filter(
        f"name.first != '' AND name.last != '' AND name.born != DATE '{_PLACEHOLDER_BIRTH_DATE}'"
    )
    records, record_count = materialize_with_count(valid)
    names = materialize(
        records.groupBy("name").agg(ceil(count("*") / _CHUNK_SIZE).alias("portions"))
    )
    return _build_record_pairs(
        records, record_count, names, _find_similar_names(names, crowd_size)
    )


def _find_similar_names(names: DataFrame, crowd_size: int) -> DataFrame:
    """Return the distinct (name, other) pairs within the maximum edit distance, including self-pairs."""
    hot_date_counts = (
        names.groupBy("name.born").count().filter(col("count") > crowd_size)
    )
    # Safe to collect: there is at most one row per calendar day.
    hot_dates = [
        str(row[0]) for row in hot_date_counts.select(unix_date("born")).collect()
    ]
    is_hot_date = expr(
        f"unix_date(name.born) IN ({', '.join(hot_dates)})" if hot_dates else "false"
    )
    # Spark's size estimate misses the signature fan-out, so it would use too few tasks and broadcast the signatures.
    repartitioned = names.repartition(
        get_shuffle_partitions(names.sparkSession), "name"
    )
    full_names = repartitioned.select(
        "name", concat("name.first", "name.last").alias("text")
    )

    def build_signatures(as_longer: bool) -> DataFrame:
        regular = generate_signatures(
            full_names.filter(~is_hot_date), "text", ["name.born"], _SEGMENTS, as_longer
        )
        hot = generate_signatures(
            full_names.filter(is_hot_date),
            "text",
            ["name.born"],
            _SEGMENTS_IN_A_CROWD,
            as_longer,
        )
        return regular.union(hot).select("signature", "name").hint("merge")

    distance = _edit_distance("first") + _edit_distance("last")
    similar_pairs = (
        build_signatures(as_longer=False)
        .join(build_signatures(as_longer=True).toDF("signature", "other"), "signature")
        .filter((col("name") != col("other")) & (distance <= MAX_EDITS))
        .select(least("name", "other"), greatest("name", "other"), distance)
        .distinct()
    )
    return similar_pairs.union(names.select("name", "name", lit(0))).toDF(
        "name", "other", "name_distance"
    )


def _edit_distance(field: str) -> Column:
    """Return the edit distance for one name field, or null above `MAX_EDITS`. The threshold keeps long names cheap."""
    return nullif(levenshtein(f"name.{field}", f"other.{field}", MAX_EDITS), lit(-1))


def _build_record_pairs(
    records: DataFrame, record_count: int, names: DataFrame, name_pairs: DataFrame
) -> DataFrame:
    skew_profile = ensure_skew_profile(records, ["name"], record_count)
    right_records = skew_join(
        records, names, skew_profile, spread_by=["id"], how="inner"
    ).selectExpr(
        "name AS other", "pmod(xxhash64(id), portions) AS portion", "id AS other_id"
    )
    pairs_with_chunk_counts = name_pairs.join(names.toDF("other", "portions"), "other")
    left_records = skew_join(
        records, pairs_with_chunk_counts, skew_profile, spread_by=["id"], how="inner"
    )
    return (
        left_records.withColumn("portion", expr("explode(sequence(0L, portions - 1))"))
        .repartition(get_shuffle_partitions(records.sparkSession), "other", "portion")
        .join(right_records, ["other", "portion"])
        .filter("name != other OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS left_id",
            "greatest(id, other_id) AS right_id",
            "name.born AS date_of_birth",
            "name_distance",
        )
    )


def patient_fuzzy_duplicates(spark: SparkSession, raw_folder: str) -> DataFrame:
    """List pairs of patient records with the same birth date and similar names, for review."""
    return find_similar_records(RawTables(spark, raw_folder).current("patients"))
