"""Load history monitoring: daily load anomalies and late-arriving rows missed by the watermark."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    expr,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
)

from tallyward import schemas
from tallyward.functions.dates import epoch_ms_timestamp, timestamp_literal, local_date
from tallyward.ingestion.control import BEGINNING
from tallyward.operators.as_of import as_of_join
from tallyward.sources.raw import RawTables
from tallyward.storage.workspace import materialize

_TABLE_KEY = ["tablename", "datasource"]
_LOAD_KEY = [*_TABLE_KEY, "load_date"]


def daily_load_health(
    audit: DataFrame, lookback_days: int = 14, tolerance: float = 3
) -> DataFrame:
    """Summarize loads per table and day, with the days skipped since the last load and a row count anomaly flag.

    A count is anomalous if it is more than a factor of `tolerance` above or below the median of the
    table's previous `lookback_days` load days.
    """
    daily_loads = (
        audit.distinct()
        .groupBy(
            "data_source", "tablename", local_date("load_timestamp").alias("load_day")
        )
        .agg(
            F.count("*").alias("run_count"), F.sum("record_count").alias("record_count")
        )
    )
    table_window = Window.partitionBy("data_source", "tablename").orderBy("load_day")
    count = col("record_count").cast("double")
    baseline = col("usual_count")
    recent_counts = sort_array(
        collect_list(count).over(table_window.rowsBetween(-lookback_days, -1))
    )
    median = expr(
        "(get(recent, int((size(recent) - 1) / 2)) + get(recent, int(size(recent) / 2))) / 2"
    )
    return (
        daily_loads.withColumn(
            "days_skipped", datediff("load_day", lag("load_day").over(table_window)) - 1
        )
        .withColumn("recent", recent_counts)
        .withColumn("usual_count", median)
        .withColumn(
            "is_unusual",
            baseline.isNotNull()
            & ((count > baseline * tolerance) | (count < baseline / tolerance)),
        )
        .drop("recent")
    )


def _with_watermarks(source_rows: DataFrame, audit: DataFrame) -> DataFrame:
    """Deduplicate the source rows and add the `last_watermark` in effect on each row's `load_date`."""
    effective_from = date_add(local_date("load_timestamp"), 1).alias("since")
    watermarks = audit.groupBy(
        "tablename", col("data_source").alias("datasource"), effective_from
    ).agg(F.max("load_timestamp").alias("last_watermark"))
    # One row per table and day. Materialize it so Spark sees that it is small enough for a broadcast join.
    load_watermarks = materialize(
        as_of_join(
            source_rows.select(*_LOAD_KEY).distinct(),
            watermarks,
            _TABLE_KEY,
            "load_date",
            "since",
        )
    )
    joined = source_rows.distinct().join(load_watermarks, _LOAD_KEY)
    return joined.withColumn(
        "last_watermark", coalesce("last_watermark", timestamp_literal(BEGINNING))
    )


def _is_extracted(lookback_days: int = 0) -> Column:
    lookback_micros = timedelta(days=lookback_days) // timedelta(microseconds=1)
    return coalesce(
        unix_micros("modified_at") > unix_micros("last_watermark") - lookback_micros,
        lit(False),
    )


def find_missed_rows(source_rows: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the source rows that were not modified after the watermark in effect on their `load_date`.

    `source_rows` must have `tablename`, `datasource`, `record_id`, `load_date` and `modified_at`.
    A missed row is flagged `recovered` if the same record was extracted in a later load.
    """
    last_extracted = F.max(when(_is_extracted(), col("load_date"))).over(
        Window.partitionBy("record_id", *_TABLE_KEY)
    )
    return (
        _with_watermarks(source_rows, audit)
        .withColumn(
            "recovered", coalesce(last_extracted > col("load_date"), lit(False))
        )
        .filter(~_is_extracted())
        .select(
            *_TABLE_KEY,
            "record_id",
            "load_date",
            "modified_at",
            "last_watermark",
            "recovered"
        )
    )


def lookback_coverage(
    source_rows: DataFrame,
    audit: DataFrame,
    lookbacks: Sequence[int] = (0, 1, 7, 30, 90, 365),
) -> DataFrame:
    """Count the source rows an extract would still miss for each lookback, given in days before the watermark."""
    missed_counts = (
        struct(
            lit(days).alias("lookback_days"),
            count_if(~_is_extracted(days)).alias("missed_rows"),
        )
        for days in lookbacks
    )
    return (
        _with_watermarks(source_rows, audit)
        .groupBy(*_TABLE_KEY)
        .agg(
            F.count("*").alias("delivered_rows"), array(*missed_counts).alias("misses")
        )
        .select(*_TABLE_KEY, inline("misses"), "delivered_rows")
        .withColumn("coverage", 1 - col("missed_rows") / col("delivered_rows"))
    )


def _incremental_deliveries(raw: RawTables) -> DataFrame:
    def read_source_rows(table: str) -> DataFrame:
        key_cols = (
            lit(table).alias("tablename"),
            "datasource",
            col(schemas.get_id_column(table)).alias("record_id"),
        )
        return raw.extracts(table).select(
            *key_cols,
            "load_date",
            epoch_ms_timestamp("modifieddate").alias("modified_at")
        )

    incremental_tables = [
        table
        for table in schemas.SOURCE_TABLES
        if table not in schemas.FULL_LOAD_TABLES
    ]
    return reduce(DataFrame.unionByName, map(read_source_rows, incremental_tables))


def load_audit_health(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Flag gaps and anomalous row counts in each source table's load history."""
    return daily_load_health(RawTables(spark, raw_folder).audit_log())


def watermark_missed_rows(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Find late-arriving rows missed by an incremental extract that filters on the previous load time."""
    raw = RawTables(spark, raw_folder)
    return find_missed_rows(_incremental_deliveries(raw), raw.audit_log())


def watermark_lookback_coverage(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report how much watermark lookback each table needs to capture its late-arriving rows."""
    raw = RawTables(spark, raw_folder)
    return lookback_coverage(_incremental_deliveries(raw), raw.audit_log())
