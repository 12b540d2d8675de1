"""File-based streaming ingestion for raw tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.joins import without_match
from martwright.operators.rows import split_into_batches
from martwright.session import materialize_as_parquet
from martwright.sources.files import read_parquet, write_files
from martwright.sources.filesystem import Folder
from martwright.sources.raw import SCHEMAS, read_raw
from martwright.warehouse import Warehouse

# By default, Spark ignores files that are more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileStream:
    """Streams Parquet files from ``<warehouse>/inbox/<table>`` and calls ``load`` on each micro-batch.

    Rows with the same ``key`` are duplicates, and ``arrival`` names the ingestion timestamp column.
    ``max_batch_bytes`` limits the micro-batch size when processing a backlog.
    """

    name: str
    table: str
    key: str
    arrival: str
    load: Callable[[Warehouse, DataFrame], None]
    max_batch_bytes: int = 256 << 30

    def inbox(self, warehouse: Warehouse) -> str:
        """Return the landing directory that producers write files to."""
        return f"{warehouse.root}/inbox/{self.table}"

    def start(self, warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
        """Start a streaming query over the unprocessed files.

        If ``every`` is a trigger interval, such as ``"5 minutes"``, the query keeps running. Otherwise
        it stops after processing all available files. In both cases it resumes from its checkpoint.
        """
        reader = warehouse.spark.readStream.options(
            maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=self.max_batch_bytes
        )
        events_df = reader.schema(SCHEMAS[self.table]).parquet(self.inbox(warehouse))
        return (
            events_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: self.load(warehouse, batch_df)
            )
            .option("checkpointLocation", f"{warehouse.root}/streams/{self.name}")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def replay(self, warehouse: Warehouse, data_dir: str, num_batches: int) -> None:
        """Replay archived rows missing from the inbox in arrival order, running the stream after each batch."""
        spark = warehouse.spark
        inbox = self.inbox(warehouse)
        archive_df = read_raw(spark, data_dir, self.table)
        if Folder(spark, inbox).exists():
            existing_keys_df = read_parquet(
                spark, inbox, SCHEMAS[self.table], [self.key]
            )
            archive_df = materialize_as_parquet(
                without_match(
                    archive_df, existing_keys_df, [self.key], probe=archive_df
                )
            )
            if archive_df.isEmpty():
                self.start(warehouse).awaitTermination()
                return
        quantiles = [i / num_batches for i in range(1, num_batches)]
        boundaries = (
            archive_df.agg(F.percentile_approx(self.arrival, quantiles, 100)).first()[0]
            if quantiles
            else None
        )
        for batch_df in split_into_batches(archive_df, self.arrival, boundaries or []):
            write_files(batch_df, inbox, mode="append")
            self.start(warehouse).awaitTermination()
