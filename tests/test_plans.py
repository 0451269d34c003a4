"""Test the query plan properties that determine whether the jobs scale."""

import inspect
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedmart.feeds import INFORMATION, STATUS, WEATHER
from feedmart.jobs import discover_jobs
from feedmart.operators.incremental import ProcessedFileLog
from feedmart.operators.sizing import broadcast_if_small
from feedmart.plans.loading.loads import create_raw_tables
from feedmart.plans.loading.upkeep import first_copies, upsert_polls
from feedmart.plans.models.freshness import freshness_gate
from feedmart.plans.models.marts import latest_status_per_station
from feedmart.plans.models.staging import (
    newest_documents,
    stg_station_status,
    stg_weather,
)
from feedmart.plans.usage.flows import busiest_stations, station_daily_flows
from feedmart.plans.usage.patterns import availability_anomalies, station_weekly_profile
from feedmart.plans.usage.timelines import status_change_log
from feedmart.plans.weather.temperature import weather_hourly_filled
from feedmart.sources.inputs import Inputs
from feedmart.sources.warehouse import Warehouse
from tests.tables import at, make_observation, raw, make_response, rows, write_tables

REPORT_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "warehouse_dir" not in inspect.signature(job).parameters
}


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, awkward, plan, name
):
    forbidden_pattern = (
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython"
    )
    assert not re.search(forbidden_pattern, plan(REPORT_JOBS[name](spark, awkward)))


def test_json_is_parsed_once_and_unused_fields_are_pruned(spark, sample, plan):
    plan_text = plan(station_daily_flows(spark, sample))
    assert plan_text.count("from_json(") == 1 and "num_docks_available" not in plan_text


def test_staging_view_filters_are_pushed_down_to_scan(spark, sample, plan):
    assert "EqualTo(system_id,7)" in plan(
        stg_station_status(spark, sample).filter(F.col("system_id") == 7)
    )


def test_load_date_filter_prunes_warehouse_partitions(spark, awkward, warehouse, plan):
    create_raw_tables(spark, awkward, warehouse)
    date_filter = F.col("load_date") == date(2026, 6, 2)
    input_df, stored_df = (
        Inputs(spark, folder).raw(WEATHER, date_filter)
        for folder in (awkward, warehouse)
    )
    assert re.search(r"PartitionFilters: .*load_date#\d+ = 2026-06-02", plan(stored_df))
    assert stored_df.count() == input_df.count() > 0


def test_freshness_gate_does_not_read_raw_json(spark, sample, plan):
    assert "raw_json" not in plan(freshness_gate(spark, sample))


def test_latest_status_is_partially_aggregated_before_its_only_shuffle(
    spark, sample, plan
):
    operators = re.findall(
        "Exchange|partial_max", plan(latest_status_per_station(spark, sample), "simple")
    )
    assert operators == ["Exchange", "partial_max"]


def test_weekly_profile_shuffles_once_by_station_weekday_and_hour(spark, sample, plan):
    [shuffle] = re.findall(
        "Exchange .*", plan(station_weekly_profile(spark, sample), "simple")
    )
    assert re.search("system_id.*station_id.*weekday.*hour", shuffle)


def test_anomaly_detection_parses_and_shuffles_readings_once(spark, sample, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    anomalies_df = availability_anomalies(session, sample)
    assert anomalies_df.collect()
    executed_plan = plan(anomalies_df, "simple").partition("Initial Plan")[0]
    assert executed_plan.count("FileScan") == executed_plan.count("ReusedExchange") == 1
    # The other two shuffles are for the value counts and the anomalous days.
    assert executed_plan.count("- Exchange") == 3


def test_change_log_shuffles_entries_once_and_deduplicates_before_sorting(
    spark, sample, write_plans
):
    status_change_log(spark, sample)
    [write_plan] = write_plans
    operators = re.findall(r"\b(?:Exchange|HashAggregate|Sort|Window)\b", write_plan)[
        ::-1
    ]
    assert operators[: operators.index("Window")] == [
        "Exchange",
        "HashAggregate",
        "HashAggregate",
        "Sort",
    ]
    # The other two shuffles move only status runs: one merges them across blocks, the other partitions them by date.
    assert operators.count("Exchange") == 3


def test_top_stations_limit_is_applied_before_shuffle(spark, sample, plan):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        plan(busiest_stations(spark, sample), "simple"),
    )


@pytest.mark.parametrize("model", [stg_weather, stg_station_status])
def test_conversion_codegen_stays_below_jit_method_size_limit(
    spark, sample, plan, model
):
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", plan(model(spark, sample), "codegen")
                ),
            )
        )
        < 8000
    )


@pytest.mark.parametrize("count, hinted", [(5, True), (6, False)])
def test_broadcast_hint_is_applied_only_within_row_limit(spark, plan, count, hinted):
    assert (
        "strategy=broadcast"
        in plan(broadcast_if_small(spark.range(count), max_rows=5), "extended")
    ) == hinted


@pytest.mark.parametrize(
    "choose, feed", [(newest_documents, INFORMATION), (first_copies, STATUS)]
)
def test_only_documents_with_duplicate_keys_are_sorted_or_grouped(
    spark, sample, plan, choose, feed
):
    lines = plan(choose(Inputs(spark, sample).raw(feed)), "simple").splitlines()
    [aggregate_index] = [
        i for i, line in enumerate(lines) if "partial_" in line and "raw_json" in line
    ]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi",
        "\n".join(lines[aggregate_index:]).partition("FileScan")[0],
    )


def test_upsert_writes_existing_polls_without_shuffle(spark, data, write_plans):
    newer_response = make_response(1, "weather", {}, fetched_at=at(1))
    write_tables(
        data, weather=[raw(at(0), {}), raw(at(0, 1), {})], responses=[newer_response]
    )
    assert rows(upsert_polls(spark, data), "merge_action") == [("kept",), ("updated",)]
    # The first scan reads the history in the initial load plan, and the unchanged rows in the merge plan.
    plans_above_scan = [plan.partition("FileScan")[0] for plan in write_plans]
    assert len(plans_above_scan) == 2 and not any(
        "Exchange" in fragment for fragment in plans_above_scan
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_processed_files_are_not_reopened(spark, data, warehouse):
    def make_file_log() -> ProcessedFileLog:
        return ProcessedFileLog(
            Warehouse(spark, warehouse),
            "job",
            Inputs(spark, data).raw(WEATHER, extra=["file"]),
        )

    write_tables(data, weather=[raw(at(5), {})])
    [processed_file] = Path(data, "weather_raw.parquet").iterdir()
    make_file_log().commit()
    write_tables(data, weather=[raw(at(1), {})])
    is_unprocessed = make_file_log().is_unmerged()
    # Corrupted on purpose, so that reading it would fail this test.
    processed_file.write_bytes(b"not Parquet")
    assert rows(Inputs(spark, data).raw(WEATHER, is_unprocessed), "loaded_at") == [
        (at(1),)
    ]


def test_hourly_fill_distributes_multi_decade_gap_across_tasks(spark, data):
    write_tables(
        data, weather=[raw(at(), make_observation(at(day))) for day in (-20_000, 0)]
    )
    rows_per_task = [
        count
        for _, count in rows(
            weather_hourly_filled(spark, data).groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(rows_per_task) == 480_001 and max(rows_per_task) < 160_000
