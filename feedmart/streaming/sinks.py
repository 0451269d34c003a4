"""Streaming query runners and idempotent sinks that tolerate replayed batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feedmart.session import materialize
from feedmart.sources import folders
from feedmart.sources.warehouse import COMPRESSION, Warehouse, partition_by_system

# When set (e.g. "1 minute"), queries use a processing-time trigger and keep running after they catch up.
TRIGGER_INTERVAL_KEY = "spark.feedmart.triggerInterval"


def process_available_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Pass all data since the last checkpoint of query `name` to write_batch, then stop.

    After a failure, the uncommitted batch is replayed with the same rows and batch id.
    """
    _run_streaming_query(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch),
        warehouse,
        name,
    )


def append_available_batches(
    stream_df: DataFrame, warehouse: Warehouse, name: str, partition_by: Iterable[str]
) -> DataFrame:
    """Append all data since the last checkpoint to Spark's built-in file sink, and return the sink's contents."""
    path = warehouse.path(name)
    writer = stream_df.writeStream.format("parquet").partitionBy(*partition_by)
    _run_streaming_query(
        writer.options(path=path, compression=COMPRESSION), warehouse, name
    )
    return warehouse.spark.read.schema(stream_df.schema).parquet(path)


def _run_streaming_query(
    writer: DataStreamWriter, warehouse: Warehouse, name: str
) -> None:
    interval = warehouse.spark.conf.get(TRIGGER_INTERVAL_KEY, None)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", warehouse.path(f"_checkpoints/{name}")
    ).start().awaitTermination()


class UpsertSink:
    """A sink that upserts each batch into a table by key.

    Merged partitions are written to a staging directory before they overwrite the originals. If the job
    fails during the overwrite, the replayed batch recovers from the staged copy without data loss.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType, keys: Sequence[str]
    ):
        self.keys = list(keys)
        self.table = warehouse.table(name, schema, partition_by_system(*keys))
        self.aside = warehouse.path(f"_last_merge/{name}")

    def write(self, changes_df: DataFrame, batch_id: int) -> set[str]:
        """Upsert a batch and return the partitions that were rewritten."""
        spark = self.table.spark
        staged_batch_path = f"{self.aside}/batch_id={batch_id}"
        if batch_id == 0:
            return self.table.replace_partitions(changes_df)
        # Materialize the batch even if it is already staged: streaming state only advances when the batch is consumed.
        changes_df = materialize(changes_df)
        if not (
            folders.exists(spark, staged_batch_path)
            and folders.exists(spark, f"{self.aside}/_SUCCESS")
        ):
            stored_df = self.table.read(self.table.partitions_of(changes_df))
            merged_df = stored_df.join(changes_df, self.keys, "left_anti").unionByName(
                changes_df
            )
            writer = merged_df.withColumn("batch_id", F.lit(batch_id)).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(self.aside, mode="overwrite", partitionBy="batch_id")
        return self.table.replace_partitions(
            spark.read.schema(self.table.schema).parquet(self.aside)
        )
