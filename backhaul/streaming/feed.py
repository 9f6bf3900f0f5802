"""A streaming file source whose micro-batches are processed with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from backhaul.runtime import staging_scope
from backhaul.sources.tables import Table

Clock = Callable[[], datetime]


def wall_clock() -> datetime:
    """Return the current UTC time, used as a batch's processing time in production."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class FileFeed:
    """A stream of files landing in `folder`. Restarting with the same `progress` checkpoint location resumes it.

    With a trigger `interval` such as "1 minute", the stream keeps running. Without one, it processes the
    available files and stops, which suits scheduled runs.
    """

    folder: str
    progress: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the files as a streaming DataFrame with the table's schema."""
        reader = spark.readStream.schema(table.schema)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def start(
        self, stream_df: DataFrame, apply_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start a query that passes the new or updated rows of each micro-batch to `apply_batch`."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with staging_scope(batch_df.sparkSession):
                apply_batch(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        return (
            writer.option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .start()
        )
