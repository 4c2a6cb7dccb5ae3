"""Running sums, lag values and exact medians for groups that may be too large for one task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    first,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallyward.operators.skew import Key, ensure_skew_profile
from tallyward.storage.workspace import materialize

_Expressions = Mapping[str, Column]


def add_window_columns(
    rows: DataFrame,
    key: Key,
    order_by: Sequence[str],
    *,
    running: _Expressions | None = None,
    previous: _Expressions | None = None,
    totals: _Expressions | None = None,
    firsts: _Expressions | None = None,
) -> DataFrame:
    """Add window function columns per group, splitting hot keys across tasks.

    `running` computes cumulative sums, `previous` lags by one row, `totals` sums over the whole
    group, and `firsts` takes values from the group's first row. Summed values must not be null,
    and `order_by` must have no ties within a group. Non-skewed groups use a regular window.
    """
    key = ensure_skew_profile(rows, key)
    scan = _BlockedWindowScan(
        key.columns, order_by, running or {}, previous or {}, totals or {}, firsts or {}
    )
    if not key.is_skewed:
        return scan.whole(rows)
    rows = materialize(rows)
    return scan.whole(rows.filter(~key.is_hot())).unionByName(
        scan.in_blocks(rows.filter(key.is_hot()))
    )


@dataclass(frozen=True)
class _BlockedWindowScan:
    keys: Sequence[str]
    order: Sequence[str]
    running: _Expressions
    previous: _Expressions
    totals: _Expressions
    firsts: _Expressions

    def whole(self, rows: DataFrame, *partition_columns: str) -> DataFrame:
        """Apply the window functions, partitioning by the group keys and any extra `partition_columns`."""
        group_window = Window.partitionBy(*partition_columns, *self.keys)
        ordered_window = group_window.orderBy(*self.order)
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.select(
            "*",
            *(
                F.sum(value).over(running_window).alias(name)
                for name, value in self.running.items()
            ),
            *(
                lag(value).over(ordered_window).alias(name)
                for name, value in self.previous.items()
            ),
            *(
                F.sum(value).over(full_window).alias(name)
                for name, value in self.totals.items()
            ),
            *(
                first(value).over(running_window).alias(name)
                for name, value in self.firsts.items()
            ),
        )

    def in_blocks(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows into blocks, compute windows per block, and apply carry values from the other blocks."""
        partitioned = rows.repartitionByRange(*self.keys, *self.order)
        # Range boundaries are sampled, so materialize to give both consumers below the same blocks.
        blocks = materialize(partitioned.withColumn("_block", spark_partition_id()))
        # Safe to broadcast: ranges are ordered by key, so each boundary splits at most one group. That gives
        # at most one row per block plus one per hot key, both of which are bounded by the number of tasks.
        carries = broadcast(self._carries(blocks))
        is_first = (
            row_number().over(
                Window.partitionBy("_block", *self.keys).orderBy(*self.order)
            )
            == 1
        )
        carry = col("_carry")
        adjusted_columns = {
            **{
                name: col(name) + coalesce(carry[name], lit(0)) for name in self.running
            },
            **{
                name: when(col("_is_first"), carry[name]).otherwise(col(name))
                for name in self.previous
            },
            **{name: carry[name] for name in (*self.totals, *self.firsts)},
        }
        block_results = self.whole(blocks, "_block").select(
            "*", is_first.alias("_is_first"), self._piece()
        )
        return (
            block_results.join(carries, "_piece")
            .withColumns(adjusted_columns)
            .select(*rows.columns, *adjusted_columns)
        )

    def _carries(self, blocks: DataFrame) -> DataFrame:
        block_aggregates = blocks.groupBy("_block", *self.keys).agg(
            *(
                F.sum(value).alias(name)
                for name, value in {**self.running, **self.totals}.items()
            ),
            *(
                max_by(value, struct(*self.order)).alias(name)
                for name, value in self.previous.items()
            ),
            *(
                min_by(value, struct(*self.order)).alias(name)
                for name, value in self.firsts.items()
            ),
        )
        group_window = Window.partitionBy(*self.keys)
        ordered_window = group_window.orderBy("_block")
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        carry = struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in self.running),
            *(lag(name).over(ordered_window).alias(name) for name in self.previous),
            *(F.sum(name).over(group_window).alias(name) for name in self.totals),
            *(first(name).over(ordered_window).alias(name) for name in self.firsts),
        )
        return block_aggregates.select(self._piece(), carry.alias("_carry"))

    def _piece(self) -> Column:
        """Return the join key for a group within one block. Using a struct makes the join null-safe."""
        return struct("_block", *self.keys).alias("_piece")


def exact_median(rows: DataFrame, key: Key, value_column: str) -> DataFrame:
    """Compute the exact `median` of each group's non-null values, averaging the middle two for even counts.

    Spark's built-in median holds a group's distinct values in a single task's memory. This instead
    finds the midpoint of a cumulative histogram computed with `add_window_columns`.
    """
    key = ensure_skew_profile(rows, key)
    histogram = (
        rows.filter(col(value_column).isNotNull())
        .groupBy(*key.columns, value_column)
        .agg(count("*").alias("_copies"))
    )
    frequency = col("_copies")
    cumulative_counts = add_window_columns(
        histogram,
        key,
        [value_column],
        running={"_through": frequency},
        totals={"_size": frequency},
    )
    middle_rows = cumulative_counts.filter(
        "2 * _through >= _size AND 2 * (_through - _copies) <= _size"
    )
    return middle_rows.groupBy(*key.columns).agg(avg(value_column).alias("median"))
