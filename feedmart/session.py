"""Spark session configuration and shared scratch storage for truncating lineage."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from feedmart.sources import folders

T = TypeVar("T")

DEFAULT_SETTINGS = {
    # Polled JSON compresses about 30x, so file size greatly understates the data volume.
    # Use small splits and scale size estimates so the planner does not broadcast large inputs.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.sources.fileCompressionFactor": "30",
    # One document can take 500 KB; the default batch size of 4096 rows would need 2 GB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Python workers hold several copies of each batch, outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # With zstd, unshredded variants are as small as shredded ones and take a third of the time to write.
    "spark.sql.variant.inferShreddingSchema": "false",
    # The JVM does not JIT-compile methods over 8000 bytes, so keep generated code below that limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that requires an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state never expires in these jobs, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# These scale with the core count. By default, Spark gives every stream 200 state stores regardless of
# cluster size, and launches one task per file when listing a batch of landed files.
TASK_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

# These only take effect at startup, so they apply only to sessions created by start_session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A transform generates several hundred classes, and streams reuse theirs in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The application is single-user, so its streams can share classes and generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a configured Spark session. `settings` overrides this module's defaults."""
    builder = SparkSession.builder.appName("feedmart").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply defaults for settings not already set on the session. None of them affects query results."""
    context = spark.sparkContext
    num_tasks = (
        context.defaultParallelism
        if _is_local(context)
        else max(200, 2 * context.defaultParallelism)
    )
    for key, value in (
        DEFAULT_SETTINGS | dict.fromkeys(TASK_COUNT_SETTINGS, str(num_tasks))
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily apply a setting unless it is already set. The setting must not affect query results."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's part of the folder named by spark.checkpoint.dir.

    Only a local session may go without that setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = context.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        f"{folders.qualify_path(spark, configured_dir)}/"
    ):
        context.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not _is_local(context):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="feedmart-"))
    return context.getCheckpointDir()


def create_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in a new shared temporary directory that is deleted on application exit."""
    return f"{folders.create_temp_dir(spark, get_shared_dir(spark))}/{purpose}"


def materialize(rows: DataFrame, bulky: bool = False) -> DataFrame:
    """Materialize a DataFrame to shared storage, where it survives executor loss, and truncate its lineage.

    Set `bulky` for data that grows with history rather than just fleet size. It is written as Parquet, which has
    more setup overhead than a checkpoint but a much lower per-row cost. Iterative jobs must also set it: a
    checkpoint retains the plan's size estimate, which each self-join would square.
    """
    if not bulky:
        get_shared_dir(rows.sparkSession)
        return rows.checkpoint()
    path = create_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_job_properties(action)) for action in actions]
        return [future.result() for future in futures]


def _is_local(context: SparkContext) -> bool:
    return context.master.partition("[")[0] == "local"
