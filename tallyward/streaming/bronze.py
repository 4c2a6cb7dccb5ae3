"""Streaming ingestion of landing files into typed bronze tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallyward import schemas
from tallyward.bronze.hospital_tables import bronze_table_name
from tallyward.parallel import run_concurrently
from tallyward.schemas import BOOLEAN, TEXT, build_schema
from tallyward.sources.hidden_files import keep_revealing
from tallyward.sources.landing import LandingZone
from tallyward.storage.warehouse import Warehouse
from tallyward.streaming.job import build_stream_writer


class BronzeStreams:
    """Runs one stream per landing folder, using Spark's built-in file sink to ingest each file exactly once.

    Malformed lines go to a separate partition in the same write, so each file is parsed only once.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def start(
        self, landing_root: str, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the streams, polling for new files every `trigger_interval` (e.g. '5 minutes')."""
        landing_zone = LandingZone(self.warehouse.spark, landing_root)

        def start_query(source: tuple[str, str]) -> StreamingQuery:
            lines_df = landing_zone.arriving_lines(*source).withColumn(
                "_line", expr("IF(_is_bad, _line, NULL)")
            )
            writer = build_stream_writer(
                lines_df,
                self.warehouse,
                f"bronze/{bronze_table_name(*source)}",
                trigger_interval,
            )
            query = writer.partitionBy("_is_bad").start(self._folder(source), "parquet")
            return (
                keep_revealing(query, partial(landing_zone.readable_folder, *source))
                if trigger_interval
                else query
            )

        return run_concurrently(
            landing_zone.spark,
            [partial(start_query, source) for source in schemas.SOURCE_SCHEMAS],
        )

    def catch_up(self, landing_root: str) -> DataFrame:
        """Ingest all files that have arrived since the last run and return the per-file counts."""
        run_concurrently(
            self.warehouse.spark,
            [query.awaitTermination for query in self.start(landing_root)],
        )
        return self.read()

    def table(self, hospital: str, table_name: str) -> DataFrame:
        """Return the valid, typed rows of a bronze table, including `_file_path`."""
        return (
            self._lines((hospital, table_name))
            .filter("NOT _is_bad")
            .drop("_line", "_is_bad")
        )

    def bad_lines(self, hospital: str, table_name: str) -> DataFrame:
        return (
            self._lines((hospital, table_name))
            .filter("_is_bad")
            .select("_file_path", "_line")
        )

    def read(self) -> DataFrame:
        """Return the number of valid rows and malformed lines ingested from each file."""
        source_dfs = (
            self._lines(source).select(
                "_file_path", lit(bronze_table_name(*source)), "_is_bad"
            )
            for source in schemas.SOURCE_SCHEMAS
        )
        return (
            reduce(DataFrame.union, source_dfs)
            .toDF("file_path", "bronze_table", "_is_bad")
            .groupBy("file_path", "bronze_table")
            .agg(
                count_if(~col("_is_bad")).alias("good_rows"),
                count_if("_is_bad").alias("bad_lines"),
            )
        )

    def _folder(self, source: tuple[str, str]) -> str:
        return self.warehouse.path(f"bronze/{bronze_table_name(*source)}")

    def _lines(self, source: tuple[str, str]) -> DataFrame:
        schema = build_schema(
            schemas.SOURCE_SCHEMAS[source], _file_path=TEXT, _line=TEXT, _is_bad=BOOLEAN
        )
        return self.warehouse.spark.read.schema(schema).parquet(self._folder(source))
