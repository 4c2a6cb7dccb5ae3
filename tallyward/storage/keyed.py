"""Keyed tables with three write strategies: append-only, upsert and SCD Type 2."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from tallyward.operators import merge
from tallyward.storage.table import Step, Table
from tallyward.storage.workspace import materialized


class KeyedTable(Table):
    """A table whose rows are identified by the `keys` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        **layout_options
    ):
        super().__init__(spark, path, schema, **layout_options)
        self.keys = list(keys)

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return the existing rows whose key appears in `batch`, using a null-safe comparison."""
        join_key = struct(*self.keys)
        return self.read().join(
            batch.select(join_key.alias("_key")).distinct(),
            join_key == col("_key"),
            "left_semi",
        )


class AppendOnlyTable(KeyedTable):
    """A table with one immutable row per key."""

    def add_new(self, batch: DataFrame, step: Step | None = None) -> DataFrame:
        """Append and return the rows whose key is not yet in the table. `batch` must have one row per key.

        Only the key columns of existing rows are read. Retrying the latest step appends
        nothing and returns the same rows, so that downstream stages of that step can resume.
        """
        if self.is_unwritten():
            self.append(batch, step)
        elif not self.holds(step):
            with materialized(batch) as source_df:
                self.append(
                    source_df.join(
                        self._rivals_of(source_df).select(*self.keys),
                        self.keys,
                        "left_anti",
                    ),
                    step,
                )
        return self.last_written()

    def _rivals_of(self, batch: DataFrame) -> DataFrame:
        """Return the existing rows that could match a key in `batch`."""
        return self.read()


class FactTable(AppendOnlyTable):
    """An append-only table whose two `keys` are a record id and a low-cardinality source system.

    Sources assign increasing ids and redeliver only recent ones. A batch is therefore compared only with rows
    at or above its minimum id per source, which lets Parquet statistics skip older data. With unordered ids
    the result is the same, only slower.
    """

    def _rivals_of(self, batch: DataFrame) -> DataFrame:
        id_column, source_column = map(col, self.keys)
        is_recent = lit(False)
        for source_name, min_id in (
            batch.groupBy(source_column).agg(F.min(id_column)).collect()
        ):
            is_recent |= (source_column == source_name) & (id_column >= min_id)
        return self.read().filter(is_recent)


class UpsertTable(KeyedTable):
    """A copy-on-write table for batches that cover most keys. Each upsert rewrites the whole table."""

    def upsert(
        self,
        batch: DataFrame,
        resolver: merge.Resolver = merge.take_new,
        step: Step | None = None,
    ) -> None:
        """Upsert a batch with one row per key. `resolver` determines the result for keys that already exist."""
        target_df = self.read()
        self.replace(
            merge.upsert(
                target_df, batch.select(*target_df.columns), self.keys, resolver
            ),
            step,
        )


class MergeOnReadTable(KeyedTable):
    """Like `UpsertTable`, but for batches that are small relative to the table. Only the batch's keys are written."""

    def upsert(
        self,
        batch: DataFrame,
        resolver: merge.Resolver = merge.take_new,
        step: Step | None = None,
    ) -> None:
        """Upsert a batch with one row per key. `resolver` determines the result for keys that already exist."""
        if self.is_unwritten():
            self.append(batch, step)
        elif not self.holds(step):
            with materialized(batch.select(*self._schema.names)) as source_df:
                self.revise(
                    merge.upsert(
                        self.matching(source_df), source_df, self.keys, resolver
                    ),
                    self.keys,
                    step,
                )


class HistoryTable(KeyedTable):
    """An SCD Type 2 table that keeps every version of each key with its validity interval.

    The first column is the surrogate key. A write stores only the current and new versions of the batch's keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema, keys, partition_by=["is_current"])
        self.version_key = schema.names[:1]

    def current(self) -> DataFrame:
        return self.read().filter("is_current")

    def apply(
        self,
        batch: DataFrame,
        step: Step | None = None,
        surrogate_key: Column | None = None,
    ) -> None:
        """Expire old versions and insert new ones in one commit. See `merge.build_scd2_versions` for the input columns.

        If given, `surrogate_key` derives the first column from the others, which keeps that column out of the shuffle.
        """

        def build_versions(current_df: DataFrame, source_df: DataFrame) -> DataFrame:
            merged_df = merge.build_scd2_versions(current_df, source_df, self.keys)
            return (
                merged_df
                if surrogate_key is None
                else merged_df.withColumn(*self.version_key, surrogate_key)
            )

        if self.is_unwritten():
            self.append(build_versions(self.current(), batch), step)
        elif not self.holds(step):
            with materialized(batch) as source_df:
                current_df = self.matching(source_df).filter("is_current")
                self.revise(
                    build_versions(current_df, source_df), self.version_key, step
                )
