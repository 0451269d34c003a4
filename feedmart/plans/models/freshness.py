"""Freshness gate: trigger a transform once all three feeds have loaded since the last successful run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import INFORMATION, STATUS, WEATHER
from feedmart.functions.numbers import total
from feedmart.sources.inputs import Inputs
from feedmart.sources.warehouse import PartitionLayout, Table, Warehouse

# Label used for each feed in column names.
FEED_LABELS = {
    WEATHER.name: "weather",
    STATUS.name: "status",
    INFORMATION.name: "information",
}
RUN_LOG_SCHEMA = (
    "system_id bigint, outcome string, weather_rows bigint, station_rows bigint, next_mark timestamp_ntz, "
    "run_number int"
)


def transform_log(warehouse: Warehouse) -> tuple[Table, int]:
    """Return the warehouse's log table of triggered runs and the latest run number (0 if there are none)."""
    run_log = warehouse.table(
        "transform_log", RUN_LOG_SCHEMA, PartitionLayout("run_number", regroup=False)
    )
    return run_log, max(map(int, run_log.partitions()), default=0)


def get_current_watermarks(inputs: Inputs, warehouse_dir: str | None) -> DataFrame:
    """Return each system's latest watermark across the scheduler log and the input and warehouse transform logs."""
    watermarks = get_success_watermarks(inputs.transform_runs())
    for directory in {inputs.data_dir, warehouse_dir or inputs.data_dir}:
        # Every run logs the watermarks of all systems, so only the latest run needs to be read.
        run_log, last_run = transform_log(Warehouse(inputs.spark, directory))
        if last_run:
            combined = watermarks.union(
                run_log.read([str(last_run)]).select("system_id", "next_mark")
            )
            watermarks = combined.groupBy("system_id").agg(F.max("mark").alias("mark"))
    return watermarks


def get_success_watermarks(runs: DataFrame) -> DataFrame:
    """Return each system's watermark: the start of its last successful run, up to which loads have been processed."""
    success_started_at = F.when(F.col("run_state") == "success", F.col("started_at"))
    return runs.groupBy("system_id").agg(F.max(success_started_at).alias("mark"))


def evaluate_freshness_gate(loads: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Check whether every feed has new documents, for each system with finished loads or a watermark.

    Returns system_id, mark, a new document count per feed, gate_open, has_loads and last_loaded_at.
    """
    is_new = F.coalesce(
        F.col("loaded_at") > F.col("mark"), F.col("loaded_at").isNotNull()
    )
    new_counts = {
        f"new_{label}": total(
            F.when(is_new & (F.col("feed") == feed), F.col("documents"))
        )
        for feed, label in FEED_LABELS.items()
    }
    return (
        loads.join(watermarks, "system_id", "left")
        .unionByName(watermarks, allowMissingColumns=True)
        .groupBy("system_id")
        .agg(
            F.max("mark").alias("mark"),
            *(count.alias(name) for name, count in new_counts.items()),
            (F.least(*new_counts.values()) > 0).alias("gate_open"),
            (F.count("feed") > 0).alias("has_loads"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def freshness_gate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report whether each system is due a mart rebuild, along with the number of new loads per feed."""
    inputs = Inputs(spark, data_dir)
    freshness = evaluate_freshness_gate(
        inputs.finished_loads(), get_current_watermarks(inputs, warehouse_dir)
    )
    return freshness.drop("has_loads", "last_loaded_at").withColumnRenamed(
        "mark", "last_success_at"
    )
