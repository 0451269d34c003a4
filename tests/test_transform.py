"""End-to-end transform tests against a warehouse that persists between runs."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from feedmart import retries
from feedmart.feeds import FEEDS, INFORMATION, STATUS, WEATHER
from feedmart.plans.loading.loads import create_raw_tables, load_station_status_raw
from feedmart.plans.models.freshness import freshness_gate
from feedmart.plans.models.incremental import (
    latest_status_incremental_upsert,
    weather_daily_incremental_merge,
)
from feedmart.plans.models.marts import AVAILABILITY_MART, MARTS, WEATHER_MART, Mart
from feedmart.plans.models.resume import build_marts, transform_resume_after_stop
from feedmart.plans.models.signalled import signalled_transform_run
from feedmart.plans.models.transform import (
    build_all_models,
    responses_to_marts,
    triggered_transform_run,
)
from feedmart.plans.stations.history import availability_daily_backfill
from feedmart.sources.inputs import RAW_TEXT_SCHEMA, Inputs
from feedmart.sources.raw_tables import RawTable
from feedmart.sources.warehouse import Warehouse
from feedmart.streaming.current import stream_freshness_gate
from tests.compare import assert_matches_reference
from tests.tables import (
    at,
    files,
    create_df,
    listing,
    make_observation,
    raw,
    make_response,
    rows,
    make_station_list,
    status,
    write_tables,
)


def poll(data: str, day: int, system_id: int, value: int, station_ids=("a",)) -> None:
    """Write one load per feed, using `value` as both the temperature and the bike count."""
    write_tables(
        data,
        weather=[raw(at(day), make_observation(at(day), value), system_id)],
        status=[raw(at(day), make_station_list(status("a", value)), system_id)],
        information=[
            raw(at(day), make_station_list(*map(listing, station_ids)), system_id)
        ],
    )


def stored(spark, warehouse: str, mart: Mart, column: str) -> list[tuple]:
    return rows(mart.table(Warehouse(spark, warehouse)).read(), "system_id", column)


def test_skipped_mart_keeps_its_rows_while_others_are_overwritten(
    spark, data, warehouse
):
    for system_id in (1, 2, 900):
        poll(data, 0, system_id, 5)
    build_all_models(spark, data, warehouse)
    poll(data, 1, 1, 6)
    poll(data, 1, 2, 6, station_ids=["a", "a"])
    poll(data, 1, 900, 6, station_ids=[])

    outcomes_df = build_all_models(spark, data, warehouse)
    assert rows(outcomes_df.filter("outcome != 'passed'")) == [
        (2, "mart_station_availability", "skipped", None),
        (2, "stg_station_information", "failed", 2),
    ]
    assert stored(spark, warehouse, AVAILABILITY_MART, "num_bikes_available") == [
        (1, 6),
        (2, 5),
    ]
    assert stored(spark, warehouse, WEATHER_MART, "avg_temp_c") == [
        (s, t) for s in (1, 2, 900) for t in (5, 6)
    ]


def test_system_watermark_advances_only_on_success(spark, data, warehouse):
    poll(data, 0, 1, 5)
    poll(data, 0, 2, 5, station_ids=[None])
    assert rows(triggered_transform_run(spark, data, warehouse)) == [
        (1, "success", 1, 1, at(0)),
        (2, "failed", 1, None, None),
    ]
    write_tables(
        data,
        status=[raw(at(1), make_station_list(status("a", 9)))],
        information=[raw(at(1), make_station_list(listing("a")), system_id=2)],
    )
    assert rows(triggered_transform_run(spark, data, warehouse)) == [
        (1, "waiting", None, None, at(0)),
        (2, "success", 1, 1, at(1)),
    ]
    assert (
        rows(triggered_transform_run(spark, data, warehouse), "outcome")
        == [("waiting",)] * 2
    )
    assert stored(spark, warehouse, AVAILABILITY_MART, "num_bikes_available") == [
        (1, 5),
        (2, 5),
    ]


def test_transform_reads_loaded_raw_tables(spark, data, warehouse):
    poll(data, -1000, 1, 5)
    write_tables(
        data,
        responses=[
            make_response(1, "station_status", make_station_list(status("a", "7.5")))
        ],
    )
    create_raw_tables(spark, data, warehouse)
    load_station_status_raw(spark, data, warehouse)
    assert rows(triggered_transform_run(spark, warehouse, warehouse), "outcome") == [
        ("success",)
    ]
    assert stored(spark, warehouse, AVAILABILITY_MART, "pct_bikes_available") == [
        (1, 40.0)
    ]


def test_system_with_invalid_response_is_excluded_but_keeps_stored_rows(
    spark, data, warehouse
):
    poll(data, -1, 1, 5)
    assert rows(responses_to_marts(spark, data, warehouse), "num_bikes_available") == [
        (5,)
    ]
    write_tables(
        data,
        responses=[
            make_response(1, "station_status", make_station_list(status("a", 6), {}))
        ],
    )
    assert responses_to_marts(spark, data, warehouse).isEmpty()
    assert stored(spark, warehouse, AVAILABILITY_MART, "num_bikes_available") == [
        (1, 5)
    ]


def test_restart_rebuilds_only_the_mart_that_failed_three_attempts(
    spark, awkward, warehouse, monkeypatch
):
    attempts, original_rebuild = [], Mart.rebuild

    def flaky_rebuild(mart, *args, **kwargs):
        attempts.append(mart)
        if mart is AVAILABILITY_MART and attempts.count(mart) <= 5:
            raise PySparkException("an executor was lost")
        return original_rebuild(mart, *args, **kwargs)

    monkeypatch.setattr(Mart, "rebuild", flaky_rebuild)
    build_args = Inputs(spark, awkward), Warehouse(spark, warehouse), "nightly"
    with pytest.raises(PySparkException):
        build_marts(*build_args, retry_wait_s=0)
    assert attempts == [WEATHER_MART, *[AVAILABILITY_MART] * 3]
    assert not Path(warehouse, AVAILABILITY_MART.name).exists()

    assert rows(build_marts(*build_args, retry_wait_s=0)) == [
        (AVAILABILITY_MART.name, 2),
        (WEATHER_MART.name, 1),
    ]
    assert attempts.count(WEATHER_MART) == 1
    for mart in MARTS:
        assert_matches_reference(
            mart.table(Warehouse(spark, warehouse)).read(), mart.name, awkward
        )


def test_incremental_merge_matches_full_rebuild(spark, data, warehouse):
    def merge_and_verify(*loads: tuple) -> list[tuple]:
        write_tables(
            data,
            weather=[
                raw(loaded_at, make_observation(observed_at, temp))
                for loaded_at, observed_at, temp in loads
            ],
        )
        merged_df = weather_daily_incremental_merge(spark, data, warehouse)
        assert_matches_reference(merged_df, "weather_daily_incremental_merge", data)
        return rows(merged_df)

    initial_rows = merge_and_verify(
        (at(0), at(0), 1), (at(1), at(1), 2), (at(2), at(1), 3), (at(2), at(2), 4)
    )
    oldest_partition_dir = Path(
        warehouse, "weather_daily_merged", "weather_date=2026-06-01"
    )
    files_before = files(oldest_partition_dir)
    assert merge_and_verify() == initial_rows
    merge_and_verify(
        (at(2, hours=5), at(2), 5),
        (at(3), at(3), 6),
        (at(4), at(2), 7),
        (None, None, 8),
    )
    assert files_before and files(oldest_partition_dir) == files_before


def test_upsert_does_not_overwrite_status_with_older_record(spark, data, warehouse):
    history = (
        1,
        at(0),
        at(3),
        raw(None, make_station_list(status("late", 1)))[3],
    ), raw(at(0), make_station_list(status("a", 1)))
    batch = raw(
        at(1), make_station_list(status("late", 2), status("a", 2), status("new", 2))
    )
    write_tables(data, status=[*history, batch])
    expected = [("a", 2, "updated"), ("late", 1, "kept"), ("new", 2, "inserted")]
    columns = "station_id", "num_bikes_available", "merge_action"
    assert (
        rows(latest_status_incremental_upsert(spark, data, warehouse), *columns)
        == expected
    )

    batch_only_dir = write_tables(f"{data}-batch", status=[batch])
    assert (
        rows(
            latest_status_incremental_upsert(spark, batch_only_dir, warehouse), *columns
        )
        == expected
    )


def test_backfill_rerun_overwrites_only_requested_date(spark, data, warehouse):
    for day in range(3):
        poll(data, day, 1, day)
    availability_daily_backfill(spark, data, warehouse)
    write_tables(
        data,
        status=[
            raw(at(day, hours=23), make_station_list(status("a", 10 + day)))
            for day in range(3)
        ],
    )
    backfilled_df = availability_daily_backfill(
        spark, data, warehouse, dates=[date(2026, 6, 2)]
    )
    assert [
        bikes for _, bikes in rows(backfilled_df, "as_of_date", "num_bikes_available")
    ] == [0, 11, 2]


def load(
    spark, warehouse: str, day: int, feeds=FEEDS, write_fn=RawTable.append
) -> None:
    """Write one load per feed to the warehouse, using `day` as the bike count."""
    payloads = dict(
        zip(
            FEEDS,
            [
                make_observation(at(day)),
                make_station_list(status("a", day)),
                make_station_list(listing("a")),
            ],
        )
    )
    for feed in feeds:
        raw_df = create_df(
            spark,
            [(*raw(at(day), payloads[feed]), day)],
            f"{RAW_TEXT_SCHEMA}, response_id bigint",
        )
        write_fn(RawTable(Warehouse(spark, warehouse), feed), raw_df, f"day-{day}")


@pytest.fixture
def unreliable_mart_writes(monkeypatch):
    """Make the first two writes to the availability mart fail, and skip the retry delay."""
    failures = iter(range(2))
    original_store = Mart.store

    def flaky_store(mart, *args):
        if mart is AVAILABILITY_MART and next(failures, None) is not None:
            raise OSError("the disk went away")
        return original_store(mart, *args)

    monkeypatch.setattr(Mart, "store", flaky_store)
    monkeypatch.setattr(retries, "time", SimpleNamespace(sleep=lambda seconds: None))


def test_batch_and_streaming_gates_match_run_outcome_across_cycles(
    spark, warehouse, unreliable_mart_writes
):
    def check_gates_and_run() -> tuple:
        [(is_open,)] = rows(freshness_gate(spark, warehouse), "gate_open")
        stream_gate_rows = rows(
            stream_freshness_gate(spark, warehouse, warehouse),
            "fresh_feeds",
            "ready_at",
        )
        [(outcome,)] = rows(
            triggered_transform_run(spark, warehouse, warehouse), "outcome"
        )
        return is_open, stream_gate_rows, outcome

    def list_mart_files() -> set[str]:
        return {name for name in files(warehouse) if name.startswith("mart_")}

    load(spark, warehouse, 1)
    assert check_gates_and_run() == (True, [(3, at(1))], "success")
    files_before = list_mart_files()
    assert check_gates_and_run() == (False, [], "waiting")
    load(spark, warehouse, 2, [STATUS, INFORMATION])
    load(spark, warehouse, 3, [WEATHER], RawTable.store)
    assert (
        check_gates_and_run() == (False, [(2, None)], "waiting")
        and list_mart_files() == files_before
    )
    load(spark, warehouse, 3, [WEATHER])
    assert check_gates_and_run() == (True, [(3, at(3))], "success")
    assert stored(spark, warehouse, WEATHER_MART, "observation_count") == [(1, 1)] * 2


def test_signals_are_consumed_once_regardless_of_load_time(
    spark, warehouse, unreliable_mart_writes
):
    def run_transform() -> list[tuple]:
        run_log_df = signalled_transform_run(spark, warehouse, warehouse)
        return rows(
            run_log_df.selectExpr("* EXCEPT (used_signals)", "used_signals.load_id")
        )

    load(spark, warehouse, 5)
    assert run_transform() == [(1, "success", 1, 3, 1, ["day-5"] * 3)]
    load(spark, warehouse, 1, [STATUS, INFORMATION])
    files_before = files(warehouse)
    assert run_transform() == [] and files(warehouse) == files_before
    load(spark, warehouse, 1, [WEATHER])
    assert run_transform() == [(1, "success", 1, 1, 2, ["day-1"] * 3)]
    assert stored(spark, warehouse, AVAILABILITY_MART, "num_bikes_available") == [
        (1, 5)
    ]


def test_out_of_range_timestamp_fails_run_even_if_unused_by_marts(spark, data):
    poll(data, 0, 1, 5)
    write_tables(
        data,
        status=[
            raw(at(), make_station_list(status("a", 1)) | {"last_updated": 10**18})
        ],
    )
    with pytest.raises(Exception, match="Cannot read feed_last_updated_at"):
        triggered_transform_run(spark, data)


def test_resume_starts_new_build_if_previous_build_completed(spark, data, warehouse):
    for day, bikes in enumerate([5, 7]):
        poll(data, day, 1, bikes)
        assert rows(
            transform_resume_after_stop(spark, data, warehouse), "control_total"
        ) == [(day + 1,), (bikes,)]


def test_upsert_handles_date_boundary_skipped_day_and_late_load(spark, data, warehouse):
    def upsert(*loads: tuple) -> dict:
        write_tables(data, status=loads)
        return dict(
            rows(
                latest_status_incremental_upsert(spark, data, warehouse),
                "station_id",
                "num_bikes_available",
            )
        )

    def make_load(loaded_at, **bikes: int) -> tuple:
        return raw(
            loaded_at, make_station_list(*(status(*pair) for pair in bikes.items()))
        )

    assert upsert(make_load(at(hours=23), a=2, b=2)) == {"a": 2, "b": 2}
    assert upsert(make_load(at(hours=23.75), a=3, b=3, c=3), make_load(at(1), a=4)) == {
        "a": 4,
        "b": 3,
        "c": 3,
    }
    late_load = 1, at(-9), *make_load(at(4), c=7)[2:]
    assert upsert(make_load(at(2), b=5), make_load(at(3), a=6), late_load) == {
        "a": 6,
        "b": 5,
        "c": 7,
    }


def test_merge_picks_up_backdated_loads_and_skips_already_merged_loads(
    spark, warehouse
):
    for day in (1, 2):
        load(spark, warehouse, day, [WEATHER])
    weather_daily_incremental_merge(spark, warehouse, warehouse)
    files_before = files(
        Path(warehouse, "weather_daily_merged_partials", f"weather_date={at(2).date()}")
    )
    late_rows = [(*raw(at(day), make_observation(at(day), 25)), None) for day in (1, 3)]
    table = RawTable(Warehouse(spark, warehouse), WEATHER)
    table.append(
        create_df(spark, late_rows, f"{RAW_TEXT_SCHEMA}, response_id bigint"), "late"
    )
    merged_rows = rows(weather_daily_incremental_merge(spark, warehouse, warehouse))
    assert [row[2:4] for row in merged_rows] == [(2, 20), (1, 15), (1, 25)]
    assert (
        files(
            Path(
                warehouse,
                "weather_daily_merged_partials",
                f"weather_date={at(2).date()}",
            )
        )
        == files_before
        != set()
    )
