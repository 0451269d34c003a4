"""End-to-end transform runs: stage and test the inputs, then write and test the marts.

Tests are evaluated per system, so a bad feed in one city never blocks the marts of another.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.data_tests import passed, run_tests
from feedmart.operators.sizing import broadcast_if_small
from feedmart.plans.models import marts
from feedmart.plans.models.freshness import (
    get_current_watermarks,
    evaluate_freshness_gate,
    transform_log,
)
from feedmart.plans.models.marts import AVAILABILITY_MART, WEATHER_MART, Mart
from feedmart.plans.models.quality import DATA_TESTS, parse_once
from feedmart.plans.models.staging import STAGING_MODELS, StagingModel
from feedmart.retries import with_retries
from feedmart.session import run_concurrently, materialize
from feedmart.sources.documents import as_text
from feedmart.sources.inputs import Inputs
from feedmart.sources.responses import responses_to_raw_rows
from feedmart.sources.warehouse import PartitionLayout, Warehouse, partition_by_system


def build_all_models(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Build and test all five models regardless of freshness, and report each model's outcome per system."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for model in STAGING_MODELS:
        model.publish(inputs, strict)
    staged = {
        model: marts.stage_for_marts(model, inputs.raw(model.feed), strict)
        for model in STAGING_MODELS
    }
    return publish_outcomes(warehouse, rebuild_marts(warehouse, staged, inputs.loads()))


def triggered_transform_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Run and log the scheduled transform, rebuilding the marts for systems whose three feeds are all fresh.

    A system's watermark advances to its latest load only if all its tests pass, so a failed system is
    retried on the next run and a successful one waits for new data. Data for waiting systems is never
    parsed, and if all systems are waiting, no mart is written.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_log, last_run_number = transform_log(warehouse)
    watermarks = get_current_watermarks(inputs, warehouse_dir)
    freshness = materialize(
        evaluate_freshness_gate(inputs.finished_loads(), watermarks).filter("has_loads")
    )
    null_row_counts = dict.fromkeys(
        ["weather_rows", "station_rows"], F.lit(None).cast("bigint")
    )
    run_results = freshness.filter("NOT gate_open").withColumns(
        {"outcome": F.lit("waiting"), **null_row_counts}
    )
    if not (triggered := freshness.filter("gate_open")).isEmpty():
        run_results = run_results.unionByName(
            _transform_systems(inputs, warehouse, triggered, strict)
        )
    next_watermark = F.when(
        F.col("outcome") == "success", F.col("last_loaded_at")
    ).otherwise(F.col("mark"))
    written_partitions = run_log.replace_partitions(
        run_results.withColumns(
            {"next_mark": next_watermark, "run_number": F.lit(last_run_number + 1)}
        )
    )
    return run_log.read(written_partitions).drop("run_number")


def responses_to_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all pending responses on top of the raw history, rebuild both marts and return station availability.

    The source history is not modified. Each feed's working_<feed>_raw view unions that history, read in place,
    with the responses appended in the warehouse. Values that cannot be cast become null.
    Systems whose station tests fail are excluded from the result, even if an earlier run stored rows for them.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    new_raw = responses_to_raw_rows(inputs.responses()).drop("response_id")
    appended = warehouse.publish(
        "appended_raw", new_raw, PartitionLayout("feed", regroup=False)
    )

    def create_working_view(model: StagingModel) -> DataFrame:
        new_rows = appended.filter(F.col("feed") == model.feed.name).drop("feed")
        df = as_text(inputs.raw(model.feed)).unionByName(new_rows)
        df.createOrReplaceTempView(f"working_{model.feed.raw_table}")
        return df

    staged = {
        model: marts.stage_for_marts(model, create_working_view(model), strict=False)
        for model in STAGING_MODELS
    }
    results = rebuild_marts(
        warehouse, staged, inputs.loads().unionByName(appended.drop("raw_json"))
    )
    outcomes = publish_outcomes(warehouse, results)
    passing_systems = outcomes.filter(
        (F.col("model_name") == AVAILABILITY_MART.name) & (F.col("outcome") == "passed")
    )
    return (
        AVAILABILITY_MART.table(warehouse)
        .read()
        .join(passing_systems, "system_id", "left_semi")
    )


def rebuild_marts(
    warehouse: Warehouse, staged: Mapping[StagingModel, DataFrame], systems: DataFrame
) -> DataFrame:
    """Test the staged rows, rebuild each mart for the systems whose inputs pass, and test the marts.

    Returns the test results of all five models for each system_id in `systems`, with nulls for skipped marts.
    The raw tables are parsed once for both the tests and the marts. A failed step is retried up to twice,
    and <mart>_tries records the number of write attempts for each mart.
    """
    (test_inputs, mart_dfs), _ = with_retries(partial(parse_once, staged))
    staging_results = materialize(run_tests(test_inputs, DATA_TESTS, systems))

    def rebuild_mart(mart: Mart) -> tuple[DataFrame, int]:
        passing_systems = staging_results.filter(_upstream_tests_passed(mart)).select(
            "system_id"
        )
        return with_retries(
            partial(
                _overwrite_system_rows, warehouse, mart, mart_dfs[mart], passing_systems
            )
        )

    tables, attempts = zip(
        *run_concurrently(
            warehouse.spark, *(partial(rebuild_mart, mart) for mart in mart_dfs)
        )
    )
    written_marts = {mart.name: table for mart, table in zip(mart_dfs, tables)}
    return (
        staging_results.join(
            run_tests(written_marts, DATA_TESTS, staging_results), "system_id"
        )
        .withColumns(
            {
                mart.name: F.when(_upstream_tests_passed(mart), F.col(mart.name))
                for mart in mart_dfs
            }
        )
        .withColumns(
            {
                f"{mart.name}_tries": F.when(_upstream_tests_passed(mart), count)
                for mart, count in zip(mart_dfs, attempts)
            }
        )
    )


def publish_outcomes(warehouse: Warehouse, results: DataFrame) -> DataFrame:
    """Store and return each model's outcome (passed, failed or skipped) and row_count per system."""

    def build_outcome_struct(model_name: str) -> Column:
        outcome = (
            F.when(F.isnull(model_name), "skipped")
            .when(passed(model_name), "passed")
            .otherwise("failed")
        )
        return F.struct(
            F.lit(model_name).alias("model_name"),
            outcome.alias("outcome"),
            f"{model_name}.row_count",
        )

    outcomes = results.select(
        "system_id", F.inline(F.array(*map(build_outcome_struct, DATA_TESTS)))
    )
    return warehouse.publish("model_outcomes", outcomes, partition_by_system())


def _transform_systems(
    inputs: Inputs, warehouse: Warehouse, systems: DataFrame, strict: bool
) -> DataFrame:
    """Rebuild the marts for the given systems, and return `systems` with the outcome and rebuilt row counts."""
    system_ids = broadcast_if_small(systems.select("system_id"))
    staged = {
        model: model.stage(
            inputs.raw(model.feed).join(system_ids, "system_id", "left_semi"), strict
        )
        for model in STAGING_MODELS
    }
    return systems.join(rebuild_marts(warehouse, staged, systems), "system_id").select(
        *systems.columns,
        F.when(passed(*DATA_TESTS), "success").otherwise("failed").alias("outcome"),
        F.col(f"{WEATHER_MART.name}.row_count").alias("weather_rows"),
        F.col(f"{AVAILABILITY_MART.name}.row_count").alias("station_rows"),
    )


def _upstream_tests_passed(mart: Mart) -> Column:
    return passed(*(model.name for model in mart.inputs))


def _overwrite_system_rows(
    warehouse: Warehouse, mart: Mart, rows: DataFrame, systems: DataFrame
) -> DataFrame:
    """Overwrite a mart's rows for the given systems, preserve all other rows, and return the table."""
    unchanged_rows = (
        mart.table(warehouse).read().join(systems, "system_id", "left_anti")
    )
    return mart.store(
        warehouse,
        rows.join(systems, "system_id", "left_semi").unionByName(unchanged_rows),
    )
