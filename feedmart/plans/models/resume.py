"""Resumable mart builds."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.numbers import total
from feedmart.plans.models.marts import AVAILABILITY_MART, MARTS, WEATHER_MART, Mart
from feedmart.retries import RETRY_WAIT_S, with_retries
from feedmart.sources.inputs import Inputs
from feedmart.sources.warehouse import PartitionLayout, Table, Warehouse

JOURNAL_SCHEMA = "build_id string, model_name string, built_in_run int"


def build_marts(
    inputs: Inputs,
    warehouse: Warehouse,
    build_id: str,
    stop_before: Mart | None = None,
    retry_wait_s: float = RETRY_WAIT_S,
) -> DataFrame:
    """Build the marts not yet completed for build_id, and return the build's journal entries.

    A mart is recorded in the journal only after its table is published. If a run crashes in between, that
    mart is rebuilt on resume, which is safe because rebuilds are idempotent.
    """
    journal = _get_journal_table(warehouse)

    def read_journal_entries() -> DataFrame:
        return journal.read().filter(F.col("build_id") == build_id).drop("build_id")

    completed_marts = dict(read_journal_entries().collect())
    run_number = max(completed_marts.values(), default=0) + 1
    for mart in MARTS:
        if mart is stop_before:
            break
        if mart.name not in completed_marts:
            with_retries(
                partial(mart.rebuild, inputs, warehouse, strict=False), retry_wait_s
            )
            entry = inputs.spark.sql(
                "VALUES (?, ?, ?)", [build_id, mart.name, run_number]
            )
            journal.append(entry.toDF(*journal.schema.names), build_id)
    return read_journal_entries()


def get_or_create_build_id(warehouse: Warehouse) -> str:
    """Return the ID of a partially completed build, or generate a new one."""
    incomplete_builds = (
        _get_journal_table(warehouse)
        .read()
        .groupBy("build_id")
        .count()
        .filter(F.col("count") < len(MARTS))
    )
    return (
        incomplete_builds.agg(F.max("build_id")).first()[0]
        or f"build-{uuid.uuid4().hex}"
    )


def transform_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    build_id: str | None = None,
) -> DataFrame:
    """Build the marts in two runs, stopping after the first mart, and report which run built each one.

    The row counts and control totals (observations summarised, bikes available) are read from the final
    tables, so they can be reconciled with an uninterrupted run. Without a build_id, an incomplete build is
    resumed if one exists; otherwise a new build is started.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    build_id = build_id or get_or_create_build_id(warehouse)
    build_marts(inputs, warehouse, build_id, stop_before=AVAILABILITY_MART)
    journal = build_marts(inputs, warehouse, build_id)

    def read_control_values(mart: Mart, column: str) -> DataFrame:
        df = mart.table(warehouse).read()
        return df.select(
            "system_id",
            F.lit(mart.name).alias("model_name"),
            F.col(column).alias("control"),
        )

    return (
        read_control_values(WEATHER_MART, "observation_count")
        .union(read_control_values(AVAILABILITY_MART, "num_bikes_available"))
        .join(F.broadcast(journal.limit(len(MARTS))), "model_name")
        .groupBy("system_id", "model_name", "built_in_run")
        .agg(F.count("*").alias("row_count"), total("control").alias("control_total"))
    )


def _get_journal_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "finished_models", JOURNAL_SCHEMA, PartitionLayout("model_name", regroup=False)
    )
