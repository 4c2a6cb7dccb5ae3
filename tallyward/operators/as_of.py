"""Point-in-time (as-of) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, last, struct


def as_of_join(
    df: DataFrame, states: DataFrame, keys: Sequence[str], date_column: str, since: str
) -> DataFrame:
    """Give each row the other columns of its key's latest state with `since` on or before its `day`.

    Both sides are merged into one timeline per key, which costs one shuffle and never pairs a
    row with several states. Aggregate both by key and day first: the calendar then bounds a timeline.
    """
    value_columns = [
        column for column in states.columns if column not in (*keys, since)
    ]
    changes = states.select(
        *keys, col(since).alias(date_column), struct(*value_columns).alias("_state")
    )
    combined = df.unionByName(changes, allowMissingColumns=True).withColumn(
        "_is_row", isnull("_state")
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_column, "_is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = combined.withColumn(
        "_state", last("_state", ignorenulls=True).over(running_window)
    )
    return filled.filter("_is_row").select(*df.columns, "_state.*")
