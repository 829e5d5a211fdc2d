"""Read a landing folder as a stream and apply each micro-batch to a database exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagesheaf.schemas import SCHEMAS
from pagesheaf.sources.database import Database
from pagesheaf.sources.upserts import MAX_FOLDERS, compact_tables

_STREAMS_FOLDER = "_streams"


@dataclass(frozen=True)
class Landing:
    """A folder of incoming Parquet files, processed oldest first, up to ``files_per_batch`` per micro-batch.

    Without ``poll_seconds``, a stream processes the available files and then stops.
    """

    folder: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the folder as a stream with the declared schema of ``table``."""
        reader = spark.readStream.schema(SCHEMAS[table]).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def start(
        self,
        stream_df: DataFrame,
        database: Database,
        name: str,
        process_batch: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``process_batch``, which writes to ``database``.

        The checkpoint is stored in the database folder, so that the two cannot be separated by accident.
        """
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(exactly_once(database, name, process_batch))
            .option("checkpointLocation", f"{database.root}/{_STREAMS_FOLDER}/{name}")
            .trigger(**trigger)
            .start()
        )


def await_and_compact(database: Database, query: StreamingQuery) -> None:
    """Wait for a query to terminate, then compact the tables in which it replaced rows."""
    query.awaitTermination()
    compact_tables(database)


def exactly_once(
    database: Database, name: str, process_batch: Callable[[DataFrame], object]
) -> Callable[[DataFrame, int], None]:
    """Make ``process_batch`` idempotent by committing the batch ID with its writes and skipping replayed batches.

    A stream may run indefinitely, so the database is also compacted every ``MAX_FOLDERS`` batches.
    """
    last_batch_key = f"{name}.last_batch"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= database.notes.get(last_batch_key, -1):
            # Stateful operators rebuild their state for a batch only if the batch is executed.
            batch.write.format("noop").mode("append").save()
            return
        with database.transaction():
            process_batch(batch)
            database.notes[last_batch_key] = batch_id
        if (batch_id + 1) % MAX_FOLDERS == 0:
            compact_tables(database)

    return process_batch_once
