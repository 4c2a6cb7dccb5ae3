"""Incremental file discovery with Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyward.storage.files import escape_glob

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILES_PER_BATCH = 10_000


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a stream reader for files of any age. By default Spark skips files over a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def stream_new_file_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the `path` of each new file, for readers that must inspect a file before deciding how to split it."""
    reader = build_file_stream_reader(spark).option(
        "maxFilesPerTrigger", _FILES_PER_BATCH
    )
    return reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA).select("path")


def collect_escaped_paths(batch: DataFrame) -> list[str]:
    """Collect the paths in a `stream_new_file_paths` micro-batch, escaped so they are not read as glob patterns."""
    return [escape_glob(row.path) for row in batch.collect()]
