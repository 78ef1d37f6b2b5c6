"""Write streams to persisted tables with exactly-once semantics across restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from caremarts.session import defaulting_to
from caremarts.sources.scratch import ScratchTable

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_DEDUP_SALT_BUCKETS = 256


@dataclass(frozen=True)
class LiveTable:
    """A persisted table and the stream that updates it. ``read`` returns the current snapshot."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the stream with a trigger such as ``processingTime="1 minute"``."""
        writer = self.writer.trigger(**trigger)
        with defaulting_to(self.spark, _ROCKSDB_STATE_CONF):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[str, DataFrame], None]
) -> DataStreamWriter:
    """Call ``process_batch`` with each micro-batch's label and its new or updated rows.

    A batch replayed after a restart has the same label and rows, so writes to versioned tables
    are idempotent. The batch is materialized first, so the streaming operators run exactly once
    per batch and ``process_batch`` runs in the caller's session, where AQE is enabled.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized = ScratchTable(batch_df)
        process_batch(f"batch{batch_id}", materialized.read_in(stream.sparkSession))
        materialized.discard()

    return stream.writeStream.outputMode("update").foreachBatch(handle_batch)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key``, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side aggregation, so all duplicates of a hot key would go to
    one task. To avoid this skew, a salted first pass keeps one row per key and salt bucket.
    """
    salted = stream.withColumn("_lane", spark_partition_id() % _DEDUP_SALT_BUCKETS)
    return salted.dropDuplicates([key, "_lane"]).drop("_lane").dropDuplicates([key])
