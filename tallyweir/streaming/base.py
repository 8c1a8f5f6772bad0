"""Base class for streaming jobs: output folder, checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweir.schema import Schema, to_ddl
from tallyweir.sources.keyed_table import FOLDERS_PER_PARTITION, KeyedTable

# State never expires, so default to RocksDB to keep it off the heap. Session settings override this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using an explicit schema."""
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under `folder`."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[KeyedTable] = []

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering at an interval (`5 minutes`) or until caught up."""
        for name, value in _STATE_SETTINGS.items():
            self.spark.conf.set(name, self.spark.conf.get(name, value))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(stream_df).awaitTermination()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Write one micro-batch of `transform` output. Must be idempotent per batch label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def _table(
        self,
        name: str,
        schema: Schema,
        key_cols: Sequence[str],
        partition_col: str | None = None,
    ) -> KeyedTable:
        table = KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, key_cols, partition_col
        )
        self._tables.append(table)
        return table

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_label = f"batch_{batch_id}"
        if any(batch_label in table.labels() for table in self._tables):
            # A replayed batch is not rewritten, but Spark only commits state if it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        self.store(batch_df, batch_label)
        for table in self._tables:
            table.compact(FOLDERS_PER_PARTITION)
