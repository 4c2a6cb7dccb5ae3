"""Gap-based sessionization of patient encounters into episodes of care."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    greatest,
    lag,
    when,
)

from tallyward.functions.dates import epoch_ms_date
from tallyward.operators.skew import Key, skew_join, profile_key_skew
from tallyward.schemas import BOOLEAN, DATE, LONG, build_schema, build_string_schema
from tallyward.sources.raw import RawStreams
from tallyward.sources.records import PATIENT_KEY, get_first_loaded_records
from tallyward.storage.keyed import FactTable, MergeOnReadTable
from tallyward.storage.table import Step, Table
from tallyward.storage.warehouse import Warehouse
from tallyward.storage.workspace import materialized
from tallyward.streaming.job import StreamJob

MAX_GAP_DAYS = 14

_PATIENT_DAY_KEY = [*PATIENT_KEY, "encounter_date"]
_ENCOUNTERS_SCHEMA = build_schema(
    build_string_schema("encounterid", "datasource", "patientid", "providerid"),
    encounter_date=DATE,
    _is_quarantined=BOOLEAN,
)
_EPISODES_SCHEMA = build_schema(
    build_string_schema("datasource", "patientid"),
    episode_start=DATE,
    episode_end=DATE,
    encounter_count=LONG,
    provider_count=LONG,
)


def sessionize_encounters(
    encounters_df: DataFrame, patient_day_key: Key = _PATIENT_DAY_KEY
) -> DataFrame:
    """Split each patient's encounters into episodes at gaps over 14 days. The window runs on one row per day."""
    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy("encounter_date")
    continues_episode = (
        datediff("encounter_date", lag("encounter_date").over(patient_window))
        <= MAX_GAP_DAYS
    )
    patient_days_df = (
        encounters_df.select(*_PATIENT_DAY_KEY)
        .distinct()
        .withColumn(
            "opening", when(continues_episode, None).otherwise(col("encounter_date"))
        )
        .select(
            *_PATIENT_DAY_KEY,
            F.max("opening").over(patient_window).alias("episode_start")
        )
    )
    return (
        skew_join(
            encounters_df,
            patient_days_df,
            patient_day_key,
            spread_by=["encounterid"],
            how="inner",
        )
        .groupBy("datasource", "patientid", "episode_start")
        .agg(
            F.max("encounter_date").alias("episode_end"),
            count("*").alias("encounter_count"),
            count_distinct("providerid").alias("provider_count"),
        )
    )


class EpisodeStream(StreamJob):
    """Recomputes episodes within `MAX_GAP_DAYS` of a batch's encounters, so a late arrival can merge two episodes."""

    name = "care_episodes"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        table_options = {
            "keys": ["encounterid", "datasource"],
            "sort_by": ["encounter_date"],
        }
        self._encounters = warehouse.open(
            FactTable, "streams/episode_encounters", _ENCOUNTERS_SCHEMA, **table_options
        )
        self._episodes = warehouse.open(
            MergeOnReadTable,
            "streams/care_episodes",
            _EPISODES_SCHEMA,
            keys=PATIENT_KEY,
        )

    def source(self, input_path: str) -> DataFrame:
        return RawStreams(self.warehouse.spark, input_path).extracts("encounters")

    def take_in(self, batch_df: DataFrame, step: Step) -> None:
        deduplicated_df = get_first_loaded_records(batch_df, "encounters").withColumn(
            "encounter_date", epoch_ms_date("encounterdate")
        )
        new_df = self._encounters.add_new(deduplicated_df, step).filter(
            "NOT _is_quarantined"
        )
        if self._episodes.is_unwritten():
            self._episodes.append(sessionize_encounters(new_df), step)
        elif not self._episodes.holds(step):
            date_bounds = F.min("encounter_date").alias("first_day"), F.max(
                "encounter_date"
            ).alias("last_day")
            candidates_df = (
                new_df.groupBy(*PATIENT_KEY)
                .agg(*date_bounds)
                .join(self._episodes.matching(new_df), PATIENT_KEY, "left")
            )
            gap_days = greatest(
                datediff("episode_start", "last_day"),
                datediff("first_day", "episode_end"),
            )
            with materialized(
                candidates_df.withColumn("is_near", gap_days <= MAX_GAP_DAYS)
            ) as episodes_df:
                unaffected_df = episodes_df.filter("NOT is_near").select(
                    *_EPISODES_SCHEMA.names
                )
                self._episodes.revise(
                    unaffected_df.unionByName(self._recut(episodes_df)),
                    PATIENT_KEY,
                    step,
                )

    def _recut(self, episodes_df: DataFrame) -> DataFrame:
        """Recompute episodes over the date range covering each patient's new encounters and nearby stored episodes."""
        date_ranges_df = episodes_df.groupBy(*PATIENT_KEY).agg(
            expr("min(least(first_day, IF(is_near, episode_start, NULL))) AS since"),
            expr("max(greatest(last_day, IF(is_near, episode_end, NULL))) AS through"),
        )
        # Encounters are stored sorted by date, so predicate pushdown skips the Parquet pages of earlier ones.
        is_recent = (
            col("encounter_date") >= date_ranges_df.agg(F.min("since")).first()[0]
        )
        recent_df = self._encounters.read().filter(is_recent & ~col("_is_quarantined"))
        patient_key, patient_day_key = profile_key_skew(
            recent_df, PATIENT_KEY, _PATIENT_DAY_KEY
        )
        patient_encounters_df = skew_join(
            recent_df,
            date_ranges_df,
            patient_key,
            spread_by=["encounterid"],
            how="inner",
        )
        return sessionize_encounters(
            patient_encounters_df.filter("encounter_date BETWEEN since AND through"),
            patient_day_key,
        )

    def tables(self) -> list[Table]:
        return [self._encounters, self._episodes]

    def read(self) -> DataFrame:
        return self._episodes.read()
