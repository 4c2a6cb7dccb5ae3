"""A Parquet table with atomic writes.

Spark cannot overwrite Parquet files it is reading, and a failed append leaves partial output behind.
Each write therefore goes to a new folder and becomes visible only once a numbered commit file lists it:

    PATH/data/write=NUMBER-ID/[partition=value/]part-....parquet
    PATH/commits/00000007.json

Files are never deleted or modified in place. A table supports only one writer at a time.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, rank
from pyspark.sql.types import StructType

from tallyward.functions.checks import any_null
from tallyward.functions.dates import to_micros
from tallyward.parallel import run_concurrently
from tallyward.schemas import LONG, TEXT, build_schema
from tallyward.storage.files import Files, generate_unique_name
from tallyward.storage.workspace import create_empty_df, write_parquet

TARGET_FILE_BYTES = 128 << 20
# An empty, schema-only write for readers that infer the schema from a file.
SCHEMA_WRITE = "write=schema"
# Merge revisions into the base data once they reach this fraction of its size, which bounds write amplification.
_COMPACTION_THRESHOLD_RATIO = 1 / 8
# These layers mostly hold IDs and hex hashes, which Spark's default codec compresses poorly.
_CODEC_BY_LAYER = {"bronze": "zstd", "silver": "zstd", "gold": "zstd"}

_logger = logging.getLogger(__name__)


class Step(NamedTuple):
    """The position of a write in an ordered series, such as load runs or streaming micro-batches.

    Makes writes idempotent: a table commits the step with the rows and skips steps it has already applied.
    """

    series: str
    position: int

    @classmethod
    def of_run(cls, run_time: datetime) -> "Step":
        return cls("runs", to_micros(run_time))


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. Rows in `revisions` supersede all earlier rows with the same `revised_by` key."""

    number: int
    schema: dict
    folders: list[str] = field(default_factory=list)
    last_written: list[str] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)
    sort_by: list[str] = field(default_factory=list)
    revisions: list[str] = field(default_factory=list)
    revised_by: list[str] = field(default_factory=list)

    @property
    def partition_columns(self) -> list[str]:
        """The partition columns of the existing data, or `partition_by` if there is no data."""
        if not self.folders:
            return self.partition_by
        return [segment.partition("=")[0] for segment in self.folders[0].split("/")[1:]]


def _new_write_folder_name(head: Commit) -> str:
    return f"write={head.number + 1:08}-{generate_unique_name()}"


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


def _group_files_by_size(
    file_sizes: Mapping[str, int], target_bytes: int
) -> list[list[str]]:
    """Pack files in order into groups that reach `target_bytes`. A remainder under half that joins the last group."""
    groups = [[]]
    group_bytes = 0
    remaining_bytes = sum(file_sizes.values())
    for path, size in file_sizes.items():
        if group_bytes >= target_bytes and 2 * remaining_bytes >= target_bytes:
            groups.append([])
            group_bytes = 0
        groups[-1].append(path)
        group_bytes = group_bytes + size
        remaining_bytes = remaining_bytes - size
    return groups


class Table:
    """A versioned Parquet table at `path`. If `schema` is omitted, it uses the schema of the rows written to it.

    Filters on `partition_by` columns prune partitions, and filters on `sort_by` columns skip most Parquet pages.
    Both settings are fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = schema
        self._absent = Commit(
            -1, {}, partition_by=list(partition_by), sort_by=list(sort_by)
        )
        self._files = Files(spark)
        self._last_seen: Commit | None = None

    def create(self) -> Self:
        """Create an empty table if none exists; otherwise validate the stored schema."""
        head = self._head()
        if head is None:
            self._publish(self._absent, schema=self._schema.jsonValue())
        elif StructType.fromJson(head.schema) != self._schema:
            raise ValueError(
                f"the table at {self.path} has other columns than declared"
            )
        return self

    def head(self) -> Commit:
        """Return the latest commit."""
        head = self._head()
        if head is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return head

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        head = self.head()
        base_df = self._scan(head, head.folders).drop("write")
        if not head.revisions:
            return base_df
        revised_keys_df = self._scan(head, head.revisions).select(*head.revised_by)
        return (
            base_df.join(revised_keys_df, head.revised_by, "left_anti")
            .select(*base_df.columns)
            .union(self._revised(head))
        )

    def last_written(self) -> DataFrame:
        """Return the rows from the most recent write."""
        head = self.head()
        return self._scan(head, head.last_written).drop("write")

    def is_unwritten(self) -> bool:
        """Return whether the table does not exist or was created but never written to."""
        head = self._head()
        return head is None or (head.number == 0 and not head.folders)

    def holds(self, step: Step | None) -> bool:
        head = self._head() if step else None
        is_committed = (
            head is not None
            and step.series in head.steps
            and head.steps[step.series] >= step.position
        )
        if is_committed:
            _logger.warning(
                "%s is skipped, because %s holds it or a later one", step, self.path
            )
        return is_committed

    def append(self, rows: DataFrame, step: Step | None = None) -> None:
        self._write(
            rows,
            step,
            lambda head, new_folders: {"folders": head.folders + new_folders},
        )

    def replace(self, rows: DataFrame, step: Step | None = None) -> None:
        self._write(
            rows,
            step,
            lambda head, new_folders: {"folders": new_folders, "revisions": []},
        )

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], step: Step | None = None
    ) -> None:
        """Atomically drop `partitions`, each given as 'column=value/column=value', and append `rows`."""

        def build_changes(head: Commit, new_folders: list[str]) -> dict:
            return {
                "folders": [
                    folder
                    for folder in head.folders
                    if _get_partition_path(folder) not in partitions
                ]
                + new_folders
            }

        self._write(rows, step, build_changes)

    def revise(
        self, rows: DataFrame, keys: Sequence[str], step: Step | None = None
    ) -> None:
        """Upsert `rows`, superseding all rows with the same `keys`. Existing data is not rewritten until `compact`."""

        def build_changes(head: Commit, new_folders: list[str]) -> dict:
            if not head.folders:
                return {"folders": new_folders}
            return {"revisions": head.revisions + new_folders, "revised_by": list(keys)}

        self._write(rows, step, build_changes)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Merge files under a quarter of `target_bytes`, leaving at most one per partition. The data is unchanged.

        Small files are concatenated in write order, which preserves each file's sort order and avoids a shuffle.
        """
        head = self.head()
        if head.revisions:
            revision_bytes, base_bytes = (
                sum(self._sizes(folders).values())
                for folders in (head.revisions, head.folders)
            )
            if revision_bytes >= _COMPACTION_THRESHOLD_RATIO * base_bytes:
                self._publish(
                    head, folders=self._store(head, self.read()), revisions=[]
                )
            elif len({folder.partition("/")[0] for folder in head.revisions}) > 1:
                self._publish(head, revisions=self._store(head, self._revised(head)))
        self._merge_small_files(self.head(), target_bytes)

    def rows_with_files(self) -> DataFrame:
        """Return all rows in the table's active files, with `file_path` and `file_size` columns."""
        head = self.head()
        if not head.folders:
            return create_empty_df(
                self.spark,
                build_schema(
                    StructType.fromJson(head.schema), file_path=TEXT, file_size=LONG
                ),
            )
        df = self._scan(head, head.folders + head.revisions)
        return df.select(
            *df.drop("write").columns, "_metadata.file_path", "_metadata.file_size"
        )

    def superseded_files(self) -> list[str]:
        """List obsolete data files that a retention policy can delete while no job is running."""
        head = self.head()
        # Retain the last write, because a replayed step reads its rows back from their original location.
        retained_folders = {
            *head.folders,
            *head.revisions,
            *(head.last_written if head.steps else []),
        }
        write_folders = [
            name
            for name in self._files.subfolders(f"{self.path}/data")
            if name != SCHEMA_WRITE
        ]
        return sorted(
            self._sizes(
                [
                    folder
                    for folder in self._partitions_in(head, write_folders)
                    if folder not in retained_folders
                ]
            )
        )

    def _write(
        self,
        rows: DataFrame,
        step: Step | None,
        build_changes: Callable[[Commit, list[str]], dict],
    ) -> None:
        if self.holds(step):
            return
        head = self._head() or self._absent
        if self._schema is not None:
            if missing_columns := set(self._schema.names) - set(rows.columns):
                raise ValueError(
                    f"rows for {self.path} lack the columns {sorted(missing_columns)}"
                )
            rows = rows.to(self._schema)
        new_folders = self._store(head, rows)
        schema = (self._schema or rows.schema).jsonValue()
        steps = head.steps | dict([step] if step else [])
        self._publish(
            head,
            schema=schema,
            last_written=new_folders,
            steps=steps,
            **build_changes(head, new_folders),
        )

    def _merge_small_files(self, head: Commit, target_bytes: int) -> None:
        fragmented_folders = defaultdict(list)
        small_file_counts = defaultdict(int)
        for folder in head.folders:
            file_sizes = self._sizes([folder]).values()
            if num_small_files := sum(4 * size < target_bytes for size in file_sizes):
                fragmented_folders[_get_partition_path(folder)].append(folder)
                small_file_counts[_get_partition_path(folder)] += num_small_files
        folders = head.folders
        for folders_to_merge in (
            fragmented_folders[partition]
            for partition, count in small_file_counts.items()
            if count > 1
        ):
            folders = [
                folder for folder in folders if folder not in folders_to_merge
            ] + self._joined(head, folders_to_merge, target_bytes)
        if folders != head.folders:
            self._publish(head, folders=folders)

    def _joined(self, head: Commit, folders: list[str], target_bytes: int) -> list[str]:
        """Compact folders from one partition into one file per file group and return the new folders."""
        data_fields = [
            column
            for column in StructType.fromJson(head.schema)
            if column.name not in head.partition_columns
        ]

        def merge_files(paths: list[str]) -> str:
            df = self.spark.read.schema(StructType(data_fields)).parquet(*paths)
            # Write directly to the partition folder to avoid the sort that a partitioned write requires.
            folder = f"{_new_write_folder_name(head)}/{_get_partition_path(folders[0])}".rstrip(
                "/"
            )
            write_parquet(
                df.coalesce(1), f"{self.path}/data/{folder}", codec=self._codec()
            )
            return folder

        return run_concurrently(
            self.spark,
            [
                partial(merge_files, paths)
                for paths in _group_files_by_size(self._sizes(folders), target_bytes)
            ],
        )

    def _codec(self) -> str | None:
        layer = self.path.rpartition("/")[0].rpartition("/")[2]
        return _CODEC_BY_LAYER.get(layer)

    def _store(self, head: Commit, rows: DataFrame) -> list[str]:
        """Stage rows in a new, uncommitted folder and return its partition folders."""
        write_folder = _new_write_folder_name(head)
        if head.sort_by:
            rows = rows.sortWithinPartitions(*head.partition_columns, *head.sort_by)
        write_parquet(
            rows,
            f"{self.path}/data/{write_folder}",
            head.partition_columns,
            self._codec(),
        )
        return self._partitions_in(head, [write_folder])

    def _partitions_in(self, head: Commit, write_folders: list[str]) -> list[str]:
        data_path, folders = f"{self.path}/data", write_folders
        for _ in head.partition_columns:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self._files.subfolders(f"{data_path}/{parent}")
            ]
        return folders

    def _sizes(self, folders: Sequence[str]) -> dict[str, int]:
        paths = (f"{self.path}/data/{folder}" for folder in folders)
        entries = (
            (path, entry) for path in paths for entry in self._files.entries(path)
        )
        return {
            f"{path}/{entry.name}": entry.size
            for path, entry in entries
            if entry.name.endswith(".parquet")
        }

    def _revised(self, head: Commit) -> DataFrame:
        """Return the latest revision for each key. Null keys never match, so all rows with a null key are kept."""
        recency_rank = rank().over(
            Window.partitionBy(*head.revised_by).orderBy(desc("write"))
        )
        ranked_df = self._scan(head, head.revisions).withColumn("write", recency_rank)
        return ranked_df.filter((col("write") == 1) | any_null(head.revised_by)).drop(
            "write"
        )

    def _scan(self, head: Commit, folders: list[str]) -> DataFrame:
        """Read `folders` with the `write` partition column, declared as a string to prevent type inference."""
        schema = StructType.fromJson(head.schema).add("write", "string")
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        df = reader.parquet(*(f"{self.path}/data/{folder}" for folder in folders))
        # Restore the column order, since Spark puts partition columns last.
        return df.select(*schema.names) if _get_partition_path(folders[0]) else df

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:08}.json"

    def _publish(self, head: Commit, **changes) -> None:
        commit = replace(head, number=head.number + 1, **changes)
        self._files.create_text(
            self._commit_file(commit.number), json.dumps(asdict(commit))
        )
        self._last_seen = commit

    def _head(self) -> Commit | None:
        """Find the latest commit by exponential search, which relies on commit numbers being contiguous."""
        cached_version = self._last_seen.number if self._last_seen else -1
        version, stride = cached_version, 1
        while stride:
            if self._files.exists(self._commit_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version > cached_version:
            self._last_seen = Commit(
                **json.loads(self._files.read_text(self._commit_file(version)))
            )
        return self._last_seen
