"""Upsert and SCD Type 2 transformations. These functions do not write to storage."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lead, lit, struct, when

from tallyward.operators.skew import ensure_skew_profile

# Conflict resolver: takes a key's stored and incoming values as structs and returns the struct to keep.
Resolver = Callable[[Column, Column], Column]


def take_new(stored: Column, incoming: Column) -> Column:
    return incoming


def take_latest(column: str) -> Resolver:
    """Return a resolver that takes the incoming values unless they are older by `column`, as in a rerun."""
    return lambda stored, incoming: when(
        incoming[column] >= stored[column], incoming
    ).otherwise(stored)


def preserve_column(column: str) -> Resolver:
    """Return a resolver that takes the incoming values but preserves the stored value of `column`."""
    return lambda stored, incoming: incoming.withField(column, stored[column])


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    resolve: Resolver = take_new,
) -> DataFrame:
    """Update or insert rows by key. As in SQL MERGE, null keys never match and are inserted.

    Keys must be unique on each side. Columns found only in `stored` are preserved, and are null for inserted rows.
    """
    value_columns = [column for column in batch.columns if column not in keys]
    preserved_columns = [
        column for column in stored.columns if column not in batch.columns
    ]
    joined = stored.select(
        *keys, *preserved_columns, struct(*value_columns).alias("stored")
    ).join(
        batch.select(*keys, struct(*value_columns).alias("incoming")),
        list(keys),
        "full",
    )
    old, new = col("stored"), col("incoming")
    merged = (
        when(old.isNull(), new).when(new.isNull(), old).otherwise(resolve(old, new))
    )
    return joined.select(*keys, *preserved_columns, merged.alias("merged")).select(
        *keys, *preserved_columns, "merged.*"
    )


def build_scd2_versions(
    current: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `current` SCD Type 2 versions and their successors, given updates from any number of extracts.

    Each update holds a key's values, their `_row_hash`, and the time they were observed as
    `effective_from`. It opens a new version if its hash differs from the previous version's.
    Updates no newer than the key's current version are ignored, so applying a batch is idempotent.
    The window also removes duplicates, so only hot keys are deduplicated in a separate shuffle beforehand.
    """
    skew_profile = ensure_skew_profile(updates, keys)
    if skew_profile.is_skewed:
        updates = updates.filter(~skew_profile.is_hot()).union(
            updates.filter(skew_profile.is_hot()).distinct()
        )
    existing = current.select(*updates.columns).withColumn("_is_stored", lit(True))
    combined = existing.unionByName(updates.withColumn("_is_stored", lit(False)))
    version_window = Window.partitionBy(*keys).orderBy(
        desc("_is_stored"), "effective_from", "_row_hash"
    )
    max_prior_effective_from = F.max("effective_from").over(
        version_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        combined.withColumn(
            "_is_later",
            coalesce(col("effective_from") > max_prior_effective_from, lit(True)),
        )
        .filter("_is_later")
        .withColumn(
            "_is_change",
            ~lag("_row_hash").over(version_window).eqNullSafe(col("_row_hash")),
        )
        .filter("_is_change")
        .select(
            *updates.columns,
            lead("effective_from").over(version_window).alias("effective_to")
        )
        .withColumn("is_current", col("effective_to").isNull())
    )
