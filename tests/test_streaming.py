"""Test that streaming jobs converge to the batch result regardless of arrival order or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedmart.jobs import discover_jobs
from feedmart.sources.warehouse import Table
from feedmart.streaming.alerts import stream_empty_station_alerts
from feedmart.streaming.current import (
    stream_freshness_gate,
    stream_latest_status,
    stream_station_availability,
)
from feedmart.streaming.ingest import (
    stream_distinct_reports,
    stream_load_responses,
    stream_status_staging,
)
from feedmart.streaming.sinks import TRIGGER_INTERVAL_KEY
from feedmart.streaming.summaries import (
    stream_sliding_availability,
    stream_status_weather_hourly,
    stream_weather_daily,
)
from tests.tables import (
    MICROSECOND_IN_MINUTES,
    at,
    files,
    listing,
    make_observation,
    raw,
    readings,
    make_response,
    rows,
    make_station_list,
    status,
    write_tables,
)

STREAMING_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__.startswith("feedmart.streaming")
}


def simulate_crash_before_commit(warehouse: str, batch_id: int) -> None:
    """Delete a batch's checkpoint commit files to simulate a crash between the write and the commit."""
    [commits_dir] = Path(warehouse).glob("_checkpoints/*/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink()


def test_crash_during_partition_swap_loses_no_stations(
    spark, data, warehouse, monkeypatch
):
    write_tables(
        data, status=[raw(at(0), make_station_list(status("a", 1), status("b", 1)))]
    )
    stream_latest_status(spark, data, warehouse)
    write_tables(data, status=[raw(at(1), make_station_list(status("b", 2)))])
    replace_partitions = Table.replace_partitions

    def truncate_and_fail(table, *_):
        replace_partitions(table, table.read([]), table.partitions())
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "replace_partitions", truncate_and_fail)
        stream_latest_status(spark, data, warehouse)
    resumed_df = stream_latest_status(spark, data, warehouse)
    assert rows(resumed_df, "station_id", "num_bikes_available") == [("a", 1), ("b", 2)]


def test_availability_updates_when_either_feed_arrives(spark, data, warehouse):
    def ingest_and_collect(**feed_rows) -> list[tuple]:
        write_tables(data, **feed_rows)
        return rows(
            stream_station_availability(spark, data, warehouse),
            "station_id",
            "num_bikes_available",
        )

    assert (
        ingest_and_collect(status=[raw(at(1), make_station_list(status("a", 1)))]) == []
    )
    assert ingest_and_collect(
        information=[raw(at(1), make_station_list(listing("a"), listing("b")))]
    ) == [("a", 1), ("b", None)]
    late_rows = {
        "status": [raw(at(0), make_station_list(status("a", 9), status("b", 2)))],
        "information": [raw(at(0), make_station_list(listing("c")))],
    }
    assert ingest_and_collect(**late_rows) == [("a", 1), ("b", 2)]
    assert ingest_and_collect(information=[raw(at(2), make_station_list())]) == []


def test_late_reading_merges_alerts_that_started_days_apart(spark, data, warehouse):
    def ingest_and_collect(quarter_hours) -> list[tuple]:
        write_tables(
            data,
            status=[
                raw(at(minutes=15 * n), make_station_list(status("a", 0)))
                for n in quarter_hours
            ],
        )
        return rows(
            stream_empty_station_alerts(spark, data, warehouse),
            "started_at",
            "last_seen_at",
            "sightings",
        )

    assert ingest_and_collect([*range(401), *range(402, 407)]) == [
        (at(), at(hours=100), 401),
        (at(hours=100.5), at(hours=101.5), 5),
    ]
    first_partition_dir = Path(
        warehouse, "empty_station_spells", "start_date=2026-06-01"
    )
    files_before = files(first_partition_dir)
    assert ingest_and_collect([401]) == [(at(), at(hours=101.5), 407)]
    assert files_before and files(first_partition_dir) == files_before


def test_twenty_minute_session_gap_is_inclusive_across_midnight(spark, data):
    within_gap = [at(1, minutes=minutes) for minutes in (-30, -10, 10, 30)]
    beyond_gap = within_gap[:2] + [
        ts + timedelta(microseconds=1) for ts in within_gap[2:]
    ]
    timestamps = {"on time": within_gap, "too late": beyond_gap}
    write_tables(
        data,
        status=[
            raw(ts, make_station_list(status(name, 0)))
            for name in timestamps
            for ts in timestamps[name]
        ],
    )
    assert rows(stream_empty_station_alerts(spark, data)) == [
        (1, "on time", within_gap[0], within_gap[-1], 4)
    ]


def test_stream_reads_raw_tables_written_by_another_stream(spark, data, warehouse):
    for temp in (10, 20):
        write_tables(
            data,
            responses=[make_response(temp, "weather", make_observation(at(), temp))],
        )
        stream_load_responses(spark, data, warehouse)
        daily_df = stream_weather_daily(spark, warehouse, warehouse)
    assert rows(daily_df, "observation_count", "avg_temp_c") == [(2, 15)]


def test_stream_with_trigger_interval_keeps_ingesting_new_files(spark, data, warehouse):
    session = spark.newSession()
    deadline = time.monotonic() + 120
    session.conf.set(TRIGGER_INTERVAL_KEY, "100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_weather_daily, session, write_tables(data), warehouse
        )
        try:
            for day in (0, 1):
                write_tables(
                    data, weather=[raw(at(day), make_observation(at(day), day))]
                )
                while not Path(
                    warehouse, "live_weather_daily", f"weather_date={at(day).date()}"
                ).exists():
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
            session.streams.active[0].processAllAvailable()
        finally:
            for query in session.streams.active:
                query.stop()
    assert rows(future.result(), "avg_temp_c") == [(0,), (1,)]


def test_new_reading_does_not_rewrite_alerts_of_other_stations(spark, data, warehouse):
    def make_empty_readings(
        station_id: str, quarter_hours, system_id: int = 1
    ) -> list[tuple]:
        return [
            raw(at(minutes=15 * n), make_station_list(status(station_id, 0)), system_id)
            for n in quarter_hours
        ]

    nightly_rows = make_empty_readings(
        "every night", (96 * day + n for day in range(20) for n in range(5))
    )
    write_tables(
        data,
        status=make_empty_readings("for 20 days", range(96 * 20))
        + nightly_rows
        + make_empty_readings("other", range(1920, 1924), 2),
    )
    assert stream_empty_station_alerts(spark, data, warehouse).count() == 21
    files_before = files(Path(warehouse, "empty_station_alerts"))
    write_tables(data, status=make_empty_readings("other", [1924], 2))
    assert stream_empty_station_alerts(spark, data, warehouse).count() == 22
    assert files_before < files(Path(warehouse, "empty_station_alerts"))


def test_staging_rejects_entries_without_station_id(spark, data):
    payload = make_station_list(
        status("a", 3), status("A", None, is_renting=2), status(None, 9)
    )
    write_tables(
        data,
        status=[raw(at(), payload)] * 2
        + [raw(None, make_station_list({})), raw(at(1), None)],
    )
    assert rows(stream_status_staging(spark, data)) == [
        (1, at().date(), 4, 2, 2, 2, 6),
        (1, None, 0, 1, 0, 0, 0),
    ]


def test_system_is_ready_once_every_feed_has_loaded_past_its_watermark(spark, data):
    def make_loads(*days: int) -> list[tuple]:
        return [
            raw(at(day), None, system_id) for day in days for system_id in (1, 2, 3)
        ]

    runs = [(1, 1, at(9), "failed"), (2, 2, at(3), "success"), (3, 3, at(5), "success")]
    write_tables(
        data,
        weather=make_loads(1, 5),
        status=make_loads(2, 3),
        information=[*make_loads(0), raw(None, None, 2)],
        runs=runs,
    )
    expected = [(1, 3, "", at(2)), (2, 1, "station_information,station_status", None)]
    assert rows(stream_freshness_gate(spark, data)) == expected


def test_reports_are_deduplicated_on_typed_values(spark, data):
    null_timestamp_rows = readings("a", {60: 1}, last_reported=None)
    write_tables(
        data,
        status=readings("a", {0: 7, 15: "7", 30: None, 45: None}) + null_timestamp_rows,
    )
    assert rows(stream_distinct_reports(spark, data)) == [
        (1, "a", at(), 7, 10),
        (1, "a", at(), None, 10),
    ]


def test_sliding_window_includes_start_and_excludes_end(spark, data):
    write_tables(
        data,
        status=readings("a", {-MICROSECOND_IN_MINUTES: 0})
        + readings("a", {0: 4}, num_docks_available=0),
    )
    expected = {
        -60: (1, 0, 1, 0),
        **dict.fromkeys([-45, -30, -15], (2, 2, 0.5, 0.5)),
        0: (1, 4, 0, 1),
    }
    assert rows(stream_sliding_availability(spark, data)) == [
        (1, at(minutes=n), *row) for n, row in expected.items()
    ]


def test_hourly_status_weather_join_does_not_fan_out(spark, data):
    weather = [
        raw(at(9), make_observation(at(), temp) | {"wind": {"speed": temp}})
        for temp in (2, 6, None)
    ]
    write_tables(
        data,
        weather=weather,
        status=readings("a", {0: 1, 60 - MICROSECOND_IN_MINUTES: 2, 60: 5}),
    )
    expected = [(1, at(), 2, 3, 1.5, 4, 6), (1, at(hours=1), 1, 0, 5, None, None)]
    assert rows(stream_status_weather_hourly(spark, data)) == expected


def test_responses_are_loaded_without_caching_bodies(spark, data, write_plans):
    write_tables(
        data,
        responses=[
            make_response(1, "weather", {}),
            make_response(2, "weather", {}, http_status=500),
        ],
    )
    assert rows(stream_load_responses(spark, data), "loaded", "rejected") == [(1, 1)]
    assert write_plans and not any("InMemoryRelation" in plan for plan in write_plans)
