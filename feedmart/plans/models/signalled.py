"""Event-driven transforms that consume load completion signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import FEEDS
from feedmart.operators.data_tests import passed
from feedmart.operators.ranking import get_top_rows_per_key
from feedmart.operators.sizing import broadcast_if_small
from feedmart.plans.models.marts import MARTS, stage_for_marts
from feedmart.plans.models.quality import DATA_TESTS
from feedmart.plans.models.staging import STAGING_MODELS, STG_INFORMATION, StagingModel
from feedmart.plans.models.transform import rebuild_marts
from feedmart.session import materialize
from feedmart.sources.inputs import Inputs
from feedmart.sources.warehouse import PartitionLayout, Warehouse

SIGNAL_KEY = ["system_id", "feed", "load_id"]
RUNS_SCHEMA = (
    f"system_id bigint, outcome string, {', '.join(f'{mart.name}_tries int' for mart in MARTS)}, "
    "used_signals array<struct<feed: string, load_id: string>>, run_number int"
)


def signalled_transform_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Rebuild the marts for systems with a pending signal from every feed, and log the signals as consumed.

    data_dir is a warehouse populated by the load jobs. Unlike triggered_transform_run, this tracks load IDs
    rather than timestamps, so a backfill also triggers a rebuild, and a system that fails its tests waits
    for new data. The run log is written last, so an interrupted run consumes no signals.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_log = warehouse.table(
        "signalled_runs", RUNS_SCHEMA, PartitionLayout("run_number", regroup=False)
    )
    pending_signals = inputs.signals().join(
        run_log.read().select("system_id", F.inline("used_signals")), SIGNAL_KEY, "anti"
    )
    signals_by_system = pending_signals.groupBy("system_id").agg(
        F.sort_array(F.collect_set(F.struct(*SIGNAL_KEY[1:]))).alias("used_signals")
    )
    triggered = materialize(
        signals_by_system.filter(
            F.size(F.array_distinct("used_signals.feed")) == len(FEEDS)
        )
    )
    if triggered.isEmpty():
        return run_log.read([])
    triggered_system_ids = broadcast_if_small(triggered.select("system_id"))

    def stage_model(model: StagingModel) -> DataFrame:
        raw = inputs.raw(model.feed, extra=["response_id"]).join(
            triggered_system_ids, "system_id", "semi"
        )
        if model is STG_INFORMATION:
            # If several station lists share a loaded_at, keep the one that arrived last.
            raw = get_top_rows_per_key(raw, ["system_id"], ["loaded_at", "response_id"])
        return stage_for_marts(model, raw.drop("response_id"), strict)

    results = rebuild_marts(
        warehouse, {model: stage_model(model) for model in STAGING_MODELS}, triggered
    )
    run_columns = {
        "outcome": F.when(passed(*DATA_TESTS), "success").otherwise("failed"),
        "run_number": F.lit(max(map(int, run_log.partitions()), default=0) + 1),
    }
    return run_log.read(
        run_log.replace_partitions(
            triggered.join(results, "system_id").withColumns(run_columns)
        )
    )
