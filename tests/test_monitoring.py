"""Test the monitoring jobs against hand-computed results."""

from datetime import date, datetime

from feedmart.plans.monitoring.payloads import (
    numeric_field_profile,
    payload_schema_drift,
    unconvertible_values,
)
from feedmart.plans.monitoring.polls import (
    feed_load_delay_daily,
    frozen_feed_periods,
    missed_poll_gaps,
    poll_retry_outcomes,
    source_freshness,
)
from feedmart.plans.monitoring.stations import capacity_violations, stale_stations
from tests.tables import (
    MICROSECOND_IN_MINUTES,
    at,
    to_epoch_seconds,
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


def test_poll_gaps_are_reported_between_covered_slots(spark, data):
    polls = [
        raw(at(minutes=minutes), None)
        for minutes in (15 - MICROSECOND_IN_MINUTES, 45, 60, 120)
    ]
    information = [raw(at(day), {}) for day in (0, 2)]
    write_tables(
        data,
        status=polls[:3],
        weather=[*polls, raw(None, None)],
        information=information,
    )
    assert rows(missed_poll_gaps(spark, data)) == [
        ("station_information", 1, at(1), at(2), 1),
        ("station_status", 1, at(minutes=15), at(minutes=45), 2),
    ]


def test_load_delay_percentiles_are_not_interpolated(spark, data):
    loads = [(1, at(), at(minutes=minutes), None) for minutes in (-1, 5, 5.125, 60)]
    write_tables(data, weather=[*loads, (1, at(), None, None)])
    assert rows(feed_load_delay_daily(spark, data)) == [
        ("weather", 1, date(2026, 6, 1), 4, 2, 300, 3600, 3600)
    ]


def test_poll_outcome_is_classified_by_first_response(spark, data):
    attempts = [(0, 200), (0, 200), (1, 500), (1, 200), (2, None), (2, 429)]
    responses = [
        make_response(n, "weather", {}, f"{at(day)}+00:00", code)
        for n, (day, code) in enumerate(attempts)
    ]
    write_tables(
        data,
        responses=[
            *responses,
            make_response(8, "weather", {}, None),
            make_response(9, "weather", {}, None),
        ],
    )
    assert rows(poll_retry_outcomes(spark, data)) == [(1, "weather", 4, 8, 1, 1, 2, 1)]


def test_frozen_feed_requires_three_loads_spanning_thirty_minutes(spark, data):
    loads = {
        1: [0, 15, 15, 30],
        2: [0, 15, 30 - MICROSECOND_IN_MINUTES],
        3: [0, 90, 90],
    }
    write_tables(
        data,
        status=[
            raw(at(minutes=n), make_station_list(), system)
            for system in loads
            for n in loads[system]
        ],
    )
    assert rows(frozen_feed_periods(spark, data)) == [
        (1, at(), at(), at(minutes=30), 3, 1800)
    ]


def test_as_of_freshness_detects_total_outage_and_ignores_later_loads(spark, data):
    write_tables(
        data,
        weather=[raw(at(), {}), raw(at(9000), {})],
        status=[raw(at(minutes=30), {})],
    )
    assert [
        row[1:] for row in rows(source_freshness(spark, data, as_of=at(hours=2)))
    ] == [
        ("station_information", None, None, "never_loaded"),
        ("station_status", at(minutes=30), 6, "stopped"),
        ("weather", at(), 2, "late"),
    ]
    before_threshold_df = source_freshness(
        spark, data, as_of=at(minutes=120 - MICROSECOND_IN_MINUTES)
    )
    assert rows(before_threshold_df.dropna(), "polls_behind", "freshness") == [
        (1, "fresh"),
        (5, "late"),
    ]


def test_schema_drift_reports_raw_field_names_and_types(spark, data):
    weather = [
        raw(time, {"main": {"temp": temp}})
        for time, temp in [(at(), 1.0), (None, "1"), (at(1), 2)]
    ]
    write_tables(
        data,
        weather=weather,
        status=[raw(at(), make_station_list({"ID": None, "on": True, "x": []}, 7))],
    )
    assert [row[2:] for row in rows(payload_schema_drift(spark, data))] == [
        ("ID", "null", 1, at(), at()),
        ("on", "boolean", 1, at(), at()),
        ("x", "array", 1, at(), at()),
        ("main", "object", 3, at(), at(1)),
        ("main.temp", "number", 2, at(), at(1)),
        ("main.temp", "string", 1, None, None),
    ]


def test_numeric_profile_compares_values_after_casting(spark, data):
    entries = (listing(None, capacity) for capacity in (7, "7", 6.5, -1, None, "n/a"))
    write_tables(data, information=[raw(None, make_station_list(*entries))])
    assert rows(numeric_field_profile(spark, data)) == [
        (1, "capacity", 6, 2, 2, -1, 7, 5)
    ]


def test_unconvertible_values_are_reported_only_if_they_would_fail_a_build(spark, data):
    write_tables(
        data,
        weather=[raw(at(), make_observation(at()) | {"timezone": "n/a"})],
        information=[
            raw(at(0), make_station_list(listing("a", "old"))),
            raw(at(1), make_station_list({}, listing("a", "new"))),
        ],
        responses=[
            make_response(7, "station_status", make_station_list(status("a", [1])))
        ],
    )
    assert rows(unconvertible_values(spark, data)) == [
        ("station_information", 1, at(1), None, 1, "capacity", "new"),
        ("station_status", 1, at(), 7, 0, "num_bikes_available", "[1]"),
    ]


def test_station_is_stale_only_when_a_threshold_is_exceeded(spark, data):
    now = to_epoch_seconds(at())
    min_valid_time = to_epoch_seconds(datetime(2000, 1, 1))
    reports = dict(
        zip(
            "abcdefg",
            [
                now - 3600,
                now - 3601,
                now + 300,
                now + 301,
                min_valid_time - 1,
                min_valid_time,
                None,
            ],
        )
    )
    history = [
        row
        for station_id, time in reports.items()
        for row in readings(station_id, {0: 1}, last_reported=time)
    ]
    history += readings("h", {-60: 1}, last_reported=now - 3600) + readings(
        "i", {-60 - MICROSECOND_IN_MINUTES: 1}
    )
    assert dict(
        rows(
            stale_stations(spark, write_tables(data, status=history)),
            "station_id",
            "problem",
        )
    ) == {
        "b": "silent",
        "d": "clock_ahead",
        "e": "never_reported",
        "f": "silent",
        "g": "never_reported",
        "i": "dropped",
    }


def test_capacity_check_uses_capacity_as_of_load_time(spark, data):
    capacities = [(15, 12), (15, 14), (30, None), (9000, 0)]
    history = (
        readings("a", {0: 9, 15: 4, 30: 5, 45: None})
        + readings("a", {9000: -1}, num_ebikes_available=0) * 2
    )
    information = [
        raw(at(minutes=minutes), make_station_list(listing("a", capacity)))
        for minutes, capacity in capacities
    ]
    write_tables(data, status=history, information=information)
    assert rows(capacity_violations(spark, data)) == [(1, "a", 6, 1, 3, 2, 2)]
