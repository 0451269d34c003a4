"""Test usage flows, patterns and timelines against hand-computed results."""

from datetime import date

import pytest

from feedmart.plans.usage.flows import (
    busiest_stations,
    rebalancing_events,
    station_daily_flows,
)
from feedmart.plans.usage.patterns import availability_anomalies, station_weekly_profile
from feedmart.plans.usage.timelines import (
    station_daily_service_level,
    station_outage_episodes,
    status_change_log,
    system_availability_timeline,
)
from tests.tables import (
    MICROSECOND_IN_MINUTES,
    at,
    listing,
    raw,
    readings,
    rows,
    make_station_list,
    status,
    write_tables,
)

SUNDAY = date(2026, 5, 31)
MONDAY = date(2026, 6, 1)


def make_invalid_status_rows() -> list[tuple]:
    """Return status rows missing a payload, station entries, a station ID or a load timestamp."""
    payloads = [None, {}, make_station_list(), make_station_list({}, status(None, 99))]
    return [raw(at(), payload) for payload in payloads] + [
        raw(None, make_station_list(status("a", 99)))
    ]


def with_null_system_id(history: list[tuple]) -> list[tuple]:
    return [(None, *row[1:]) for row in history]


def test_flows_span_gaps_up_to_thirty_minutes_and_count_on_later_date(spark, data):
    duplicates = readings("a", {15: 2, 30: 4})
    write_tables(
        data,
        status=readings(
            "a", {-15: 9, 15: 4, 30: 4, 45: 6, 75 + MICROSECOND_IN_MINUTES: 0}
        )
        + duplicates,
    )
    assert rows(station_daily_flows(spark, data)) == [(1, "a", MONDAY, 3, 5, 2, -3)]


def test_rebalancing_groups_same_direction_changes_of_at_least_eight_bikes(spark, data):
    write_tables(
        data, status=readings("a", {0: 0, 15: 8, 30: 20, 45: 12, 60: 5, 91: 30})
    )
    assert rows(rebalancing_events(spark, data)) == [
        (1, "a", at(), at(minutes=30), "delivery", 0, 20, 2),
        (1, "a", at(minutes=30), at(minutes=45), "removal", 20, 12, 1),
    ]


def test_busiest_stations_returns_top_five_listed_with_ties_broken_by_lowest_id(
    spark, data
):
    turnover = {"unlisted": 9, "f": 8, "b": 4, "a": 4, "B": 4, "d": 0, "e": 0}
    station_list = make_station_list(
        listing("f", 0), listing("B", None), *map(listing, "abde"), listing("a", 8)
    )
    history = [
        row
        for station_id, delta in turnover.items()
        for row in readings(station_id, {0: 9, 15: 9 - delta})
    ]
    busiest_df = busiest_stations(
        spark, write_tables(data, status=history, information=[raw(at(), station_list)])
    )
    expected = [
        (1, "f", 8, None),
        (2, "B", 4, None),
        (3, "a", 4, 0.5),
        (4, "b", 4, 0.2),
        (5, "d", 0, 0),
    ]
    assert (
        rows(busiest_df, "station_rank", "station_id", "turnover", "turnover_per_dock")
        == expected
    )


def test_weekly_profile_deduplicates_readings_and_interpolates_median(spark, data):
    write_tables(
        data,
        status=readings("a", {-MICROSECOND_IN_MINUTES: 7, 0: -1, 15: 0, 30: 3, 45: 10})
        + readings("a", {45: 10}),
    )
    assert rows(station_weekly_profile(spark, data)) == [
        (1, "a", 1, 0, 4, 3, 1.5, 0.5),
        (1, "a", 7, 23, 1, 7, 7, 0),
    ]


def test_weekly_profile_uses_max_count_per_load_across_weeks_despite_invalid_rows(
    spark, data
):
    load_with_duplicates = raw(
        at(),
        make_station_list(
            status("a", 8), status("a", None), status("a", -3), status("b", None)
        ),
    )
    history = readings("a", {0: 2, 7 * 1440: 0, 14 * 1440: 1}) * 2 + [
        load_with_duplicates
    ]
    write_tables(
        data, status=history + with_null_system_id(history) + make_invalid_status_rows()
    )
    assert rows(station_weekly_profile(spark, data)) == [
        (system_id, "a", 1, 0, 3, 3, 1, 1 / 3) for system_id in (1, None)
    ]


def test_anomaly_requires_deviation_above_threshold_and_at_least_eight_samples(
    spark, data
):
    counts = dict(enumerate([10] * 6 + [16, 5]))
    write_tables(
        data,
        status=readings("eight", counts)
        + readings("seven", counts)[:7]
        + readings("seven", {180: 10}),
    )
    assert rows(availability_anomalies(spark, data)) == [
        (1, "eight", at(minutes=6), 16, 10, 0)
    ]


def test_anomalies_use_full_history_baseline_and_are_deduplicated_despite_invalid_rows(
    spark, data
):
    baseline = readings("a", {1440 * day: 10 for day in range(7)})
    outliers = readings("a", {15: 30, 30: 30, 45: 0, 1455: 30})
    lower_ranked_duplicates = [
        raw(
            at(), make_station_list(status("a", 0), status("a", None), status("a", -50))
        )
    ]
    history = (
        (baseline + outliers) * 2
        + lower_ranked_duplicates
        + readings("a", {60: None, 180: 99})
    )
    write_tables(
        data, status=history + with_null_system_id(history) + make_invalid_status_rows()
    )
    expected = [
        (1, "a", at(minutes=minute), bikes, 10, 0)
        for minute, bikes in [(15, 30), (30, 30), (45, 0), (1455, 30)]
    ]
    assert rows(availability_anomalies(spark, data)) == expected


def test_service_level_caps_reading_duration_at_thirty_minutes_and_splits_at_midnight(
    spark, data
):
    daily_rows = rows(
        station_daily_service_level(
            spark, write_tables(data, status=readings("a", {-10: 0, 15: 6, 120: 3}))
        )
    )
    assert daily_rows == [
        (1, "a", SUNDAY, 600, 600, 0, 0),
        (1, "a", MONDAY, 4500, 900, *map(pytest.approx, (0.8, 3.6))),
    ]


def test_outage_ends_on_state_change_or_stays_open_after_gap(spark, data):
    closed = readings("a", {45: 0}, is_renting=0)
    full = readings("a", {75 + MICROSECOND_IN_MINUTES: 9}, num_docks_available=0)
    write_tables(
        data, status=readings("a", {0: 0, 30: -1, 45: 5, 90: None}) + closed + full
    )
    assert [row[2:] for row in rows(station_outage_episodes(spark, data))] == [
        (at(), "empty", at(minutes=30), at(minutes=45), 2),
        (at(minutes=45), "closed", at(minutes=45), None, 1),
        (full[0][2], "full", full[0][2], at(minutes=90), 1),
    ]


def test_change_log_ignores_gaps_and_ranks_nulls_highest(spark, data):
    tied_rows = readings("a", {9015: None})
    write_tables(
        data,
        status=readings("a", {0: 1, 9000: 1, 9015: 5, 9030: None, 9045: 1}) + tied_rows,
    )
    expected = [(at(), 1, 2), (at(minutes=9015), None, 2), (at(minutes=9045), 1, 1)]
    assert (
        rows(
            status_change_log(spark, data),
            "loaded_at",
            "num_bikes_available",
            "loads_covered",
        )
        == expected
    )


def test_change_log_counts_each_load_once_across_blocks_despite_invalid_rows(
    spark, data
):
    payload_with_duplicates = make_station_list(
        status("a", 2),
        status("a", 2, is_returning=None),
        status("a", 1),
        {"station_id": "b"},
    )
    history = (
        readings("a", {-MICROSECOND_IN_MINUTES: 1, 0: 1, 360: 1, 720: 1}) * 2
        + [raw(at(minutes=375), payload_with_duplicates)] * 2
    )
    write_tables(
        data, status=history + with_null_system_id(history) + make_invalid_status_rows()
    )
    assert rows(status_change_log(spark, data)) == [
        (1, "a", at(minutes=-MICROSECOND_IN_MINUTES), 1, None, 10, True, True, 3),
        (1, "a", at(minutes=375), 2, None, 10, True, None, 1),
        (1, "a", at(minutes=720), 1, None, 10, True, True, 1),
        (1, "b", at(minutes=375), None, None, None, None, None, 1),
    ]


def test_timeline_deduplicates_by_station_and_load(spark, data):
    top_ranked = status("a", 4, num_ebikes_available=1, last_reported=None)
    payload = make_station_list(
        status("a", 9),
        top_ranked,
        status("b", 0, num_docks_available=0, is_renting=2),
        status(None, 7),
    )
    write_tables(
        data,
        status=[raw(at(), payload)] * 2 + [raw(None, payload)] + readings("a", {15: 0}),
    )
    assert rows(system_availability_timeline(spark, data)) == [
        (1, at(), 2, 1, 1, 1, 4, 1, 10, 0.25),
        (1, at(minutes=15), 1, 1, 1, 0, 0, None, 10, None),
    ]
