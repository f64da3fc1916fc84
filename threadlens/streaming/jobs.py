"""Streaming query setup: file sources, triggers, checkpoints and state stores."""

from collections.abc import Callable, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadlens.sources import dumps, schemas

FILES_PER_BATCH = 1_000

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
# Use RocksDB with changelog checkpointing and one state store per join partition instead of four.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_CONF: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    fields: schemas.Fields,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in `folder`."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(schemas.to_ddl(fields)).parquet(
        folder, recursiveFileLookup=True
    )


def read_dump_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from raw dump files as they arrive in `folder`."""
    return dumps.read_lines(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), folder
    )


@dataclass(frozen=True)
class StreamOutput:
    """The output folder, trigger interval and checkpoint location of a streaming job.

    Without an `interval`, such as `"1 minute"`, the job processes all available input and stops. A
    job restarted with the same `checkpoints` resumes where it left off. Checkpoints are stored
    under `folder` by default.
    """

    folder: str
    interval: str | None = None
    checkpoints: str | None = None

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def append(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = ()
    ) -> "LiveJob":
        """Append a stream to a Parquet table with exactly-once semantics."""
        spark, path = df.sparkSession, self.path(table)
        writer = (
            df.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", path)
        )
        query = self.start(writer, table)
        return LiveJob([query], lambda: spark.read.schema(df.schema).parquet(path))

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.checkpoints or self.path('checkpoints')}/{name}"
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class LiveJob:
    """Running streaming queries, with a `read` callable that returns their output so far."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for all queries to terminate and return their output. Stop all if one fails."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@contextmanager
def state_on_disk(spark: SparkSession):
    """Use the RocksDB state store instead of on-heap state for queries started in this block.

    Intended for state that grows with the input. Has no effect if the session already configures
    a state store provider.
    """

    def is_unset(key: str) -> bool:
        return spark.conf.get(key, None) is None

    added_keys = (
        list(filter(is_unset, _ROCKSDB_STATE_SETTINGS))
        if is_unset(_STATE_STORE_PROVIDER_CONF)
        else []
    )
    for key in added_keys:
        spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)
