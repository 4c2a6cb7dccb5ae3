"""Graph analytics on the provider referral network, inferred from each patient's consecutive encounters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from tallyward.functions.keys import record_id
from tallyward.operators.communities import detect_communities
from tallyward.operators.ordered import add_window_columns
from tallyward.operators.page_rank import page_rank
from tallyward.operators.skew import (
    Key,
    broadcast_if_small,
    skew_join,
    ensure_skew_profile,
)
from tallyward.sources.raw import RawTables
from tallyward.sources.records import PATIENT_KEY, get_accepted_encounters
from tallyward.storage.workspace import materialize, materialize_with_count


def with_previous_provider(
    encounters: DataFrame, patient_key: Key = PATIENT_KEY
) -> DataFrame:
    """Add `previous_provider`, the provider of the patient's preceding encounter."""
    visits = encounters.select(
        *PATIENT_KEY, "encounter_date", "encounterid", "providerid"
    )
    lag_cols = {"previous_provider": col("providerid")}
    return add_window_columns(
        visits, patient_key, ["encounter_date", "encounterid"], previous=lag_cols
    )


def compute_referral_pagerank(visits: DataFrame) -> DataFrame:
    """Compute each provider's PageRank within its hospital and its number of incoming referrals."""
    transitions = visits.groupBy(
        "datasource", "previous_provider", "providerid"
    ).count()
    transitions = materialize(transitions.toDF("graph", "node", "target", "weight"))
    is_referral = col("node") != col("target")
    providers = transitions.groupBy("graph", "target").agg(
        F.sum(when(is_referral, col("weight")).otherwise(0))
    )
    ranks = page_rank(
        providers.toDF("graph", "node", "incoming_count"),
        transitions.filter(is_referral),
    )
    return ranks.toDF("datasource", "providerid", "incoming_count", "score")


def detect_provider_communities(
    visits: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Assign each provider to a community, identified by its lowest provider id.

    Edges are weighted by the number of patients who moved directly from one provider to the other. A provider
    with no shared patients forms a singleton community. A higher `resolution` gives smaller communities.
    """
    visits_by_pair = visits.groupBy("datasource", "previous_provider", "providerid")
    transitions, pair_count = materialize_with_count(
        visits_by_pair.agg(count_distinct("patientid").alias("weight"))
    )
    referrals = transitions.filter("previous_provider != providerid")
    edges = referrals.select(
        record_id("previous_provider"), record_id("providerid"), "weight"
    )
    providers = transitions.select(
        "datasource", "providerid", record_id("providerid").alias("node")
    ).distinct()
    assignments = providers.join(
        broadcast_if_small(detect_communities(edges, resolution), pair_count),
        "node",
        "left",
    )
    members, provider_count = materialize_with_count(
        assignments.withColumn("community", coalesce("community", "node"))
    )
    communities = members.groupBy("community").agg(
        F.min("providerid").alias("community_id"), count("*").alias("community_size")
    )
    community_skew = ensure_skew_profile(members, ["community"], provider_count)
    labeled_members = skew_join(
        members,
        broadcast_if_small(communities, provider_count),
        community_skew,
        spread_by=["providerid"],
    )
    return labeled_members.select(
        "datasource", "providerid", "community_id", "community_size"
    )


def _read_visits(spark: SparkSession, raw_folder: str) -> DataFrame:
    extracts = RawTables(spark, raw_folder).extracts("encounters")
    return with_previous_provider(
        get_accepted_encounters(extracts), ensure_skew_profile(extracts, PATIENT_KEY)
    )


def provider_referral_rank(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Rank providers by their PageRank in the referral network."""
    return compute_referral_pagerank(_read_visits(spark, raw_folder))


def provider_communities(
    spark: SparkSession, raw_folder: str, resolution: float = 1.0
) -> DataFrame:
    """Find communities of providers who mostly share their patients with one another."""
    return detect_provider_communities(_read_visits(spark, raw_folder), resolution)
