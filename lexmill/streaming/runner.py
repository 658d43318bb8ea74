"""Run streaming queries that write to incrementally maintained tables."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lexmill.sources.binding import bind
from lexmill.sources.filesystem import Location


class MaintainedTable(Protocol):
    """A materialized result that applies named loads idempotently."""

    folder: str

    def apply(self, load: str, rows: DataFrame) -> None:
        """Update the table with one batch of input rows."""

    def read(self) -> DataFrame:
        """Return the result across all committed loads."""


def start(
    stream: DataFrame, table: MaintainedTable, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch to the table as a load.

    The query triggers every ``interval`` if set; otherwise it processes available input and stops.
    The checkpoint is stored in the table's directory. On restart, Spark replays an unfinished batch
    with the same ID, so each batch is applied exactly once. Batch IDs are specific to a checkpoint,
    so the table rejects any checkpoint but its original one. Stateful streams emit only the rows
    updated by each batch.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        bind(Location(batch_df.sparkSession, table.folder), "checkpoints", query_id)
        table.apply(f"batch-{batch_id}", batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(apply_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{table.folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def catch_up(stream: DataFrame, table: MaintainedTable) -> DataFrame:
    """Process all input that has arrived since the last run and return the updated table."""
    start(stream, table).awaitTermination()
    return table.read()
