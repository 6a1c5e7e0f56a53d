"""File source and query runner for Structured Streaming jobs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter

from cohortlake.session import temporary_settings
from cohortlake.sources.scratch import new_scratch_path
from cohortlake.sources.storage import join_path
from cohortlake.sources.tables import SCHEMAS, read_table

REPLAY_BATCHES = 3

# There is no watermark, so state is never evicted. RocksDB keeps it on disk, and each micro-batch
# uploads only its changelog. Values set on the session override these defaults.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory for an input table's Parquet files, with its streaming options.

    Without a trigger `interval`, such as '15 minutes', a job processes all new files and stops.
    `partitions` overrides the session's shuffle partition count. A stateful job keeps the count
    from its first run, so choose it for the size that the state will reach.
    """

    spark: SparkSession
    folder: str
    table: str
    files_per_batch: int = 1000
    interval: str | None = None
    partitions: int | None = None

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def run(self, writer: DataStreamWriter, location: str) -> None:
        """Run a streaming query, resuming from the checkpoint under its output `location`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger)
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_STORE_SETTINGS.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        with temporary_settings(self.spark, settings):
            query = writer.start(checkpointLocation=join_path(location, "checkpoint"))
        try:
            query.awaitTermination()
        finally:
            query.stop()


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    partitions: int | None = None,
    columns: Sequence[str] = ("*",),
) -> FileStreamSource:
    """Copy a table's selected columns into `REPLAY_BATCHES` partitions to replay as a stream."""
    landing_path = new_scratch_path(spark, "arrivals")
    df = read_table(spark, data_dir, table).select(*columns)
    batch_index = monotonically_increasing_id() % REPLAY_BATCHES
    df.withColumn("turn", batch_index).write.partitionBy("turn").parquet(landing_path)
    num_files = len(spark.read.schema(df.schema).parquet(landing_path).inputFiles())
    files_per_batch = max(math.ceil(num_files / REPLAY_BATCHES), 1)
    return FileStreamSource(
        spark, landing_path, table, files_per_batch, partitions=partitions
    )
