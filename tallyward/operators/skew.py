"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, pmod, sequence, when

from tallyward.session import get_shuffle_partitions

# A key with fewer rows than this setting is never treated as hot: a single task can handle it.
MIN_HOT_ROWS_SETTING = "spark.tallyward.hotKey.minRows"
_DEFAULT_MIN_HOT_ROWS = 20_000
# A key is hot above an eighth of the average rows per task, and is split into salt buckets of at most that size.
# This bounds the number of hot keys and salt buckets by the number of tasks, regardless of data volume.
_SALT_BUCKETS_PER_TASK = 8
_SAMPLED_ROWS_PER_HOT_KEY = 50
_SALT_COLUMN = "_salt"
# `broadcast_if_small` prevents broadcasting tables with more rows than this setting.
MAX_BROADCAST_ROWS_SETTING = "spark.tallyward.broadcast.maxRows"
_DEFAULT_MAX_BROADCAST_ROWS = 50_000


@dataclass(frozen=True)
class KeySkewProfile:
    """A key's columns and hot values. `pieces` maps the hash of each hot value to its salt bucket count.

    The profile affects only performance, never results.
    """

    columns: tuple[str, ...]
    pieces: Mapping[int, int]

    @property
    def is_skewed(self) -> bool:
        return bool(self.pieces)

    @property
    def join_columns(self) -> list[str]:
        return [*self.columns, _SALT_COLUMN] if self.is_skewed else list(self.columns)

    def under(self, *columns: str) -> Self:
        """Return a copy of this profile with different key column names."""
        return replace(self, columns=columns)

    def is_hot(self) -> Column:
        return expr(self._is_among(self.pieces))

    def piece_count(self) -> Column:
        cases = (
            f"WHEN {self._is_among(key_hash for key_hash in self.pieces if self.pieces[key_hash] == count)} THEN {count}"
            for count in sorted(set(self.pieces.values()), reverse=True)
        )
        return when(self.is_hot(), expr(f"CASE {' '.join(cases)} END")).otherwise(1)

    def _is_among(self, hashes: Iterable[int]) -> str:
        return f"{_build_hash_sql(self.columns)} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"


Key = KeySkewProfile | Sequence[str]


def _build_hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{column}`' for column in columns)})"


def profile_key_skew(
    df: DataFrame,
    *keys: Sequence[str],
    row_count: int | None = None,
    min_rows: int | None = None,
) -> list[KeySkewProfile]:
    """Detect the hot values of several keys from a small sample, in a single scan of their columns.

    Pass `row_count`, or an upper bound for it, to skip the scan when no key can be hot.
    """
    spark = df.sparkSession
    min_rows = min_rows or int(
        spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS))
    )
    if row_count is not None and row_count < min_rows:
        return [KeySkewProfile(tuple(key), {}) for key in keys]
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    total_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    # The trailing constant appears on every row, so the highest count is the sample size.
    hashes_sql = f"posexplode(array({', '.join(map(_build_hash_sql, keys))}, 0L)) AS (position, value)"
    counts_df = (
        df.sample(fraction, seed=0)
        .selectExpr(hashes_sql)
        .groupBy("position", "value")
        .count()
    )
    frequent_df = counts_df.filter(col("count") >= min_rows * fraction).orderBy(
        desc("count")
    )
    top_values = frequent_df.take(total_buckets * len(keys) + 1)

    buckets_per_key = [{} for _ in keys]
    for key_index, key_hash, count in top_values:
        required_buckets = count / top_values[0]["count"] * total_buckets
        if key_index < len(keys) and required_buckets > 1:
            # Round up to a power of two to limit the number of CASE branches in `piece_count`.
            buckets_per_key[key_index][key_hash] = 2 ** math.ceil(
                math.log2(required_buckets)
            )
    return [
        KeySkewProfile(tuple(key), buckets)
        for key, buckets in zip(keys, buckets_per_key, strict=True)
    ]


def ensure_skew_profile(
    df: DataFrame, key: Key, row_count: int | None = None
) -> KeySkewProfile:
    """Profile `key` unless it is already a profile. Callers profile upstream when that input is cheaper to scan."""
    return (
        key
        if isinstance(key, KeySkewProfile)
        else profile_key_skew(df, key, row_count=row_count)[0]
    )


def profile_skew_by_share(
    df: DataFrame, key: Sequence[str], row_count: int
) -> KeySkewProfile:
    """Profile a key with a threshold relative to `row_count`, so the sample doesn't grow with the table."""
    bucket_size = row_count // (
        _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    return profile_key_skew(
        df,
        key,
        row_count=row_count,
        min_rows=max(bucket_size, _SAMPLED_ROWS_PER_HOT_KEY),
    )[0]


def add_salt(
    df: DataFrame, profile: KeySkewProfile, spread_by: Sequence[str]
) -> DataFrame:
    """Add a salt column that distributes the rows of each hot key across its salt buckets.

    `spread_by` names columns that vary within a key. Hashing them keeps the salt deterministic:
    unlike with a random salt, a recomputed row goes to the same partition.
    """
    return (
        df.withColumn(_SALT_COLUMN, pmod(F.hash(*spread_by), profile.piece_count()))
        if profile.is_skewed
        else df
    )


def join_salted(
    salted_df: DataFrame,
    dimension_df: DataFrame,
    profile: KeySkewProfile,
    how: str = "left",
) -> DataFrame:
    """Join `dimension_df` to the output of `add_salt`, replicating only its hot key rows, once per salt bucket."""
    if profile.is_skewed:
        dimension_df = dimension_df.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), profile.piece_count() - 1))
        )
    return salted_df.join(dimension_df, profile.join_columns, how).drop(_SALT_COLUMN)


def skew_join(
    df: DataFrame,
    dimension_df: DataFrame,
    key: Key,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `dimension_df` to `df`, salting hot keys to spread them across tasks. A null key can also be hot."""
    key = ensure_skew_profile(df, key)
    return join_salted(add_salt(df, key, spread_by), dimension_df, key, how)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Allow a broadcast in the next join with `df` only if `row_count` is small; otherwise hint a sort-merge join.

    `row_count` is an upper bound for both sides of the join. Spark estimates a stored table's size from
    its compressed files, so it can broadcast tables that are many times larger in memory.
    """
    max_rows = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_SETTING, str(_DEFAULT_MAX_BROADCAST_ROWS)
        )
    )
    return df if row_count <= max_rows else df.hint("merge")
