"""Test the staging views, marts and data tests against hand-computed results."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedmart.plans.models.freshness import freshness_gate
from feedmart.plans.models.marts import (
    WEATHER_MART,
    latest_status_per_station,
    mart_station_availability,
    mart_weather_daily,
)
from feedmart.plans.models.quality import (
    audit_stored_marts,
    data_tests_report,
    not_null_failing_rows,
    unique_grain_violations,
)
from feedmart.plans.models.staging import (
    stg_station_information,
    stg_station_status,
    stg_weather,
)
from feedmart.plans.models.trigger_replay import transform_trigger_replay
from feedmart.sources.warehouse import Warehouse
from tests.compare import assert_matches_reference
from tests.tables import (
    at,
    to_epoch_seconds,
    files,
    listing,
    make_observation,
    raw,
    rows,
    make_station_list,
    status,
    write_tables,
)


@pytest.mark.parametrize(
    "model", [stg_weather, stg_station_status, stg_station_information]
)
def test_staging_models_are_views_on_raw_tables(spark, awkward, model):
    staged_df = model(spark, awkward)
    view_df = spark.table(model.__name__)
    assert view_df.schema == staged_df.schema and all(
        "_raw.parquet/" in path for path in view_df.inputFiles()
    )


def test_daily_weather_aggregates(spark, data):
    late = make_observation(
        at(minutes=24 * 60 - 1 / 60), 0.1, temp_min=-3, temp_max=1, humidity=60
    )
    early = make_observation(
        at(), 0.2, temp_min=0, temp_max=4, humidity=61, pressure=1000.5
    )
    loads = [raw(at(2), late), raw(at(), early)] * 2 + [
        raw(at(1), make_observation(at(1), -0.25)),
        raw(None, None),
    ]
    assert rows(mart_weather_daily(spark, write_tables(data, weather=loads))) == [
        (1, date(2026, 6, 1), 4, 0.2, -3.0, 4.0, 61, None, 1001, at(2)),
        (1, date(2026, 6, 2), 1, -0.3, None, None, None, None, None, at(1)),
        (1, None, 1, None, None, None, None, None, None, None),
    ]


def test_daily_average_includes_extreme_temperatures(spark, data):
    temps = [(0, 3.4e38), (0, 1), (1, 1e30), (1, -1e30), (1, 3)]
    loads = [raw(at(), make_observation(at(day), temp)) for day, temp in temps]
    daily_rows = rows(
        mart_weather_daily(spark, write_tables(data, weather=loads)),
        "weather_date",
        "avg_temp_c",
    )
    assert [mean for _, mean in daily_rows] == [1.7e38, 1.0]


def test_quality_checks_detect_corrupted_mart_without_modifying_it(
    spark, data, warehouse
):
    write_tables(
        data, weather=[raw(at(day), make_observation(at(day))) for day in (0, 1)]
    )
    daily_df = mart_weather_daily(spark, data, warehouse)
    extra_row_df = daily_df.limit(1).withColumn("weather_date", F.lit(date(2000, 1, 1)))
    WEATHER_MART.store(
        Warehouse(spark, warehouse), daily_df.union(extra_row_df).union(extra_row_df)
    )
    write_tables(data, information=[raw(at(), make_station_list(listing("a")))])
    files_before = files(warehouse)
    failed_df = data_tests_report(spark, data, warehouse).filter("NOT passed")
    assert rows(failed_df) == [
        (1, "mart_weather_daily", "weather_date", "unique", 1, False)
    ]
    assert rows(audit_stored_marts(spark, data, warehouse)) == [
        (1, "mart_station_availability", 0, 0, 0, True, 1, 0),
        (1, "mart_weather_daily", 4, 0, 1, False, 0, 1),
    ]
    assert files(warehouse) == files_before


def test_weather_mart_is_stored_in_date_order(spark, sample, warehouse):
    mart_weather_daily(spark, sample, warehouse)
    [file] = files(warehouse)
    dates = pq.read_table(Path(warehouse, file))["weather_date"].drop_null().to_pylist()
    assert len(set(dates)) > 1 and dates == sorted(dates)


def test_availability_joins_latest_station_list_with_latest_status_per_station(
    spark, data
):
    capacities = {
        "dropped": 8,
        "no docks": 0,
        "overfull": 30,
        "silent": 5,
        "tied": 40,
        None: 5,
    }
    information = [
        raw(at(0), make_station_list(listing("closed"))),
        *[
            raw(
                at(1),
                make_station_list(
                    *(listing(*station) for station in capacities.items())
                ),
            )
        ]
        * 2,
        raw(at(0), make_station_list(listing("overfull")), system_id=2),
        raw(at(1), make_station_list(), system_id=2),
    ]
    tied = status("tied", 9, last_reported=to_epoch_seconds(at(1))), status(
        "tied", 1, last_reported=None
    )
    others = (
        status("overfull", 35),
        status("no docks", 2),
        status("closed", 3),
        status("SILENT", 3),
        status(None, 3),
    )
    statuses = [
        raw(at(0), make_station_list(status("dropped", 1), status("overfull", 99))),
        raw(at(1), make_station_list(*tied, *others)),
    ]
    mart_df = mart_station_availability(
        spark, write_tables(data, information=information, status=statuses)
    )
    assert rows(
        mart_df, "station_id", "num_bikes_available", "pct_bikes_available"
    ) == [
        ("dropped", 1, 12.5),
        ("no docks", 2, None),
        ("overfull", 35, 116.7),
        ("silent", None, None),
        ("tied", 1, 2.5),
        (None, None, None),
    ]


def test_invalid_value_fails_mart_only_if_column_is_used(spark, data, warehouse):
    write_tables(
        data, weather=[raw(at(), make_observation(at(), 20, feels_like="n/a"))]
    )
    assert rows(mart_weather_daily(spark, data, warehouse), "avg_temp_c") == [(20.0,)]
    with pytest.raises(Exception, match="Cannot read feels_like_c"):
        stg_weather(spark, data).collect()

    write_tables(data, weather=[raw(at(), make_observation(at(), "n/a"))])
    with pytest.raises(Exception, match="Cannot read temp_c"):
        mart_weather_daily(spark, data, warehouse)
    assert rows(
        WEATHER_MART.table(Warehouse(spark, warehouse)).read(), "avg_temp_c"
    ) == [(20.0,)]


def test_data_tests_count_null_rows_and_duplicate_values(spark, data):
    station_list = make_station_list(
        *map(listing, ["a", "a", "a", "A", "", None, None]), listing("b", name=None)
    )
    write_tables(
        data,
        weather=[
            raw(None, make_observation(None)),
            raw(at(), None),
            raw(at(), make_observation(at()), system_id=2),
        ],
        status=[raw(at(), make_station_list({}, status("", 1)))] * 3,
        information=[raw(at(), station_list)],
    )
    report = rows(data_tests_report(spark, data))
    assert [row[1:] for row in report[:10]] == [
        ("mart_station_availability", "station_id", "not_null", 2, False),
        ("mart_station_availability", "station_id", "unique", 1, False),
        ("mart_weather_daily", "weather_date", "not_null", 1, False),
        ("mart_weather_daily", "weather_date", "unique", 0, True),
        ("stg_station_information", "station_id", "not_null", 2, False),
        ("stg_station_information", "station_id", "unique", 1, False),
        ("stg_station_information", "station_name", "not_null", 1, False),
        ("stg_station_status", "station_id", "not_null", 3, False),
        ("stg_weather", "loaded_at", "not_null", 1, False),
        ("stg_weather", "observed_at", "not_null", 2, False),
    ]
    assert [(row[0], *row[4:]) for row in report[10:]] == [(2, 0, True)] * 10


def test_freshness_gate_passes_only_when_all_feeds_are_newer_than_last_success(
    spark, data
):
    fresh_loads = [raw(at(2), None, system_id) for system_id in (1, 2)]
    runs = [(1, 1, at(1), "success"), (2, 1, at(3), "failed"), (3, 2, at(1), "success")]
    information = [raw(at(2), None), raw(at(1), None, 2), raw(None, None, 2)]
    write_tables(
        data,
        weather=fresh_loads,
        status=fresh_loads * 2,
        information=information,
        runs=runs,
    )
    assert rows(freshness_gate(spark, data)) == [
        (1, at(1), 1, 2, 1, True),
        (2, at(1), 1, 2, 0, False),
    ]


def test_replay_handles_blocks_with_many_or_no_triggers(spark, data):
    def make_loads(minutes: int, gap_day: int) -> list[tuple]:
        return [
            raw(at(minutes=offset), None)
            for offset in range(0, 6 * 1440, minutes)
            if offset // 1440 != gap_day
        ]

    write_tables(
        data,
        weather=make_loads(14, gap_day=1),
        status=make_loads(10, gap_day=3) * 2,
        information=make_loads(12, 4),
    )
    assert_matches_reference(
        transform_trigger_replay(spark, data), "transform_trigger_replay", data
    )


def test_replay_handles_multiple_block_levels(spark, data):
    def make_loads(step: int) -> list[tuple]:
        return [
            raw(at(day), None)
            for day in [*range(0, 300, step), 50_000 + step, 2_000_000 * step // 11]
        ]

    write_tables(
        data, weather=make_loads(3), status=make_loads(7), information=make_loads(11)
    )
    assert_matches_reference(
        transform_trigger_replay(spark, data), "transform_trigger_replay", data
    )


def test_trigger_consumes_all_loads_up_to_trigger_time(spark, data):
    load_days = {
        "weather": [0, 1, 1, 2, 5, 9],
        "status": [2, 3, 9],
        "information": [1, 4],
    }
    write_tables(
        data,
        **{
            feed: [raw(None, None), *(raw(at(day), None) for day in days)]
            for feed, days in load_days.items()
        },
    )
    assert rows(transform_trigger_replay(spark, data)) == [
        (1, 1, at(2), 4, 1, 1),
        (1, 2, at(5), 1, 1, 1),
    ]


def test_latest_status_comes_from_single_entry_and_ranks_nulls_highest(spark, data):
    tied = status("b", 1), status("b", None, is_renting=0)
    document = make_station_list(
        status("a", 9, last_reported=to_epoch_seconds(at(5))), *tied, {}
    )
    write_tables(
        data,
        status=[
            raw(at(0), document),
            raw(None, make_station_list(status("a", 1), status(None, 2))),
        ],
    )
    columns = "station_id", "num_bikes_available", "is_renting", "entry_count"
    latest_rows = rows(latest_status_per_station(spark, data), *columns)
    assert latest_rows == [("a", 1, True, 2), ("b", None, False, 2), (None, 2, True, 2)]


def test_not_null_failures_report_source_load_and_position(spark, data):
    information = [
        raw(at(0), make_station_list({})),
        *[raw(at(1), make_station_list(listing("", name=""), {}))] * 2,
    ]
    statuses = [raw(at(), make_station_list(status("", 1), None))] * 2 + [
        raw(at(), None)
    ]
    write_tables(
        data, weather=[(1, at(), None, None)], status=statuses, information=information
    )
    assert rows(not_null_failing_rows(spark, data)) == [
        ("stg_station_information", "station_id", 1, at(1), at(1), 1),
        ("stg_station_information", "station_name", 1, at(1), at(1), 1),
        *[("stg_station_status", "station_id", 1, at(), at(), 1)] * 2,
        ("stg_weather", "loaded_at", 1, at(), None, None),
        ("stg_weather", "observed_at", 1, at(), None, None),
    ]


def test_duplicate_key_check_is_case_sensitive_and_ignores_nulls(spark, data):
    document = make_station_list(*map(listing, ["a", "a", "A", None, None]))
    weather = [
        raw(at(day), make_observation(observed_at))
        for day in (0, 1)
        for observed_at in (at(), None)
    ]
    statuses = [raw(at(), document), raw(None, document)]
    information = [raw(at(1), document)] * 2
    write_tables(data, weather=weather, status=statuses, information=information)
    assert rows(unique_grain_violations(spark, data)) == [
        ("station_information", 1, "A", at(1), 2),
        ("station_information", 1, "a", at(1), 4),
        ("station_status", 1, "a", at(), 2),
        ("weather", 1, None, at(), 2),
    ]
