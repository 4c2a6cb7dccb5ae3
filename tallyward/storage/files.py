"""File and folder operations on any Hadoop-compatible file system: HDFS, an object store or local disk."""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import SparkSession

_CONCURRENT_MOVES = 16
_ROWS_PER_GZIP_FILE = 50_000
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class FileEntry(NamedTuple):
    name: str
    is_folder: bool
    size: int


def generate_unique_name() -> str:
    return uuid.uuid4().hex


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def get_text_compression_options(compressed: bool) -> dict[str, str | int]:
    """Return compression options for a JSON or CSV writer. Gzip is not splittable, so rows per file are capped."""
    return (
        {"compression": "gzip", "maxRecordsPerFile": _ROWS_PER_GZIP_FILE}
        if compressed
        else {"compression": "none"}
    )


@cache
def _get_hadoop_handles(context: SparkContext) -> tuple:
    """Return the Hadoop `Path` class and configuration, for which PySpark has no public accessors."""
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


class Files:
    """Hadoop FileSystem wrapper for metadata and small control files only. Spark tasks handle all data I/O."""

    def __init__(self, spark: SparkSession | SparkContext):
        self._path, self._configuration = _get_hadoop_handles(
            spark if isinstance(spark, SparkContext) else spark.sparkContext
        )

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._configuration), path

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        fs, path = self._resolve(pattern)
        return [status.getPath().toString() for status in fs.globStatus(path) or []]

    def entries(self, folder: str) -> list[FileEntry]:
        """List a folder's direct children, sorted by name. Return an empty list if the folder does not exist."""
        fs, path = self._resolve(folder)
        if not fs.exists(path):
            return []
        statuses = fs.listStatus(path)
        return sorted(
            FileEntry(status.getPath().getName(), status.isDirectory(), status.getLen())
            for status in statuses
        )

    def subfolders(self, folder: str) -> list[str]:
        return [entry.name for entry in self.entries(folder) if entry.is_folder]

    def file_names(self, folder: str, suffix: str | tuple[str, ...]) -> list[str]:
        return [
            entry.name
            for entry in self.entries(folder)
            if not entry.is_folder and entry.name.endswith(suffix)
        ]

    def path_below(self, folder: str) -> str:
        """Return a SQL expression for a row's source file path relative to `folder`, which must contain the file."""
        fs, path = self._resolve(folder)
        prefix = self._path(fs.makeQualified(path).toString()).toUri().toString()
        encoded = f"substr(_metadata.file_path, {len(prefix) + 2})"
        return f"IF(contains({encoded}, '%'), url_decode(replace({encoded}, '+', '%2B')), {encoded})"

    def make_folder(self, folder: str) -> None:
        fs, path = self._resolve(folder)
        fs.mkdirs(path)

    def make_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = f"{parent}/tallyward-{generate_unique_name()}"
        fs, path = self._resolve(folder)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return folder

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder and delete it when the context exits."""
        folder = f"{parent}/tallyward-{generate_unique_name()}"
        fs, path = self._resolve(folder)
        fs.mkdirs(path)
        try:
            yield folder
        finally:
            fs.delete(path, True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raise `FileExistsError` if the target exists."""
        fs, target_path = self._resolve(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, targets_by_source: Mapping[str, str]) -> None:
        """Move each source to its target. Moves run concurrently because object stores have high latency."""
        with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
            list(
                pool.map(
                    self.move, targets_by_source.keys(), targets_by_source.values()
                )
            )

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, location: str, text: str) -> None:
        self.create(location, text.encode())

    def create(self, location: str, content: bytes) -> None:
        """Create a file atomically, so readers never see a partial write."""
        staging_file = f"{location.rpartition('/')[0]}/_draft-{generate_unique_name()}"
        fs, path = self._resolve(staging_file)
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(staging_file, location)

    def publish(self, folder: str, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` on a hidden staging folder, then swap it in. Previous content is archived under `_replaced`.

        The swap takes two renames. A crash between them leaves the folder missing, but never partially written.
        """
        parent, _, name = folder.rstrip("/").rpartition("/")
        staging_folder = f"{parent}/_drafts/{generate_unique_name()}"
        write_fn(staging_folder)
        if self.exists(folder):
            self.move(folder, f"{parent}/_replaced/{generate_unique_name()}/{name}")
        self.move(staging_folder, folder)
