"""Base class and shared helpers for streaming jobs.

Rows can arrive months late and must not be dropped, so a watermark could never evict state.
The jobs therefore keep state in tables instead of a state store. Analysts can query these tables,
and regular Spark joins and partial aggregations distribute the work across the cluster.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyward.storage.table import Step, Table
from tallyward.storage.warehouse import Warehouse

BATCHES_PER_COMPACTION = 16


def build_stream_writer(
    df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    trigger_interval: str | None,
) -> DataStreamWriter:
    """Build a writer that resumes from its checkpoint. Without `trigger_interval`, it stops once it has caught up."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return df.writeStream.option(
        "checkpointLocation", warehouse.path(f"checkpoints/{checkpoint_name}")
    ).trigger(**trigger)


class StreamJob(ABC):
    """Applies each micro-batch to stored tables exactly once.

    Spark replays the last batch after an interruption. Each table commits the batch ID with its rows,
    so tables that have already committed the batch skip it and the rest apply it.
    """

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def source(self, input_path: str) -> DataFrame:
        """Return a streaming DataFrame of the files arriving in `input_path`."""

    @abstractmethod
    def take_in(self, batch_df: DataFrame, step: Step) -> None:
        """Process one micro-batch."""

    @abstractmethod
    def tables(self) -> list[Table]:
        """Return the tables the job writes to. They are compacted every `BATCHES_PER_COMPACTION` batches."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, input_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the stream, polling for new files every `trigger_interval` (e.g. '5 minutes')."""
        return (
            build_stream_writer(
                self.source(input_path), self.warehouse, self.name, trigger_interval
            )
            .foreachBatch(self._apply)
            .start()
        )

    def catch_up(self, input_path: str) -> DataFrame:
        """Process all files that have arrived since the last run and return the current output."""
        self.start(input_path).awaitTermination()
        return self.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so scope them to the checkpoint ID.
        checkpoint_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.take_in(batch_df, Step(f"{self.name}/{checkpoint_id}", batch_id))
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in self.tables():
                table.compact()
