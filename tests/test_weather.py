"""Tests for the weather jobs against hand-calculated expected results."""

from datetime import date

import pytest

from feedmart.plans.weather.corrections import late_weather_corrections
from feedmart.plans.weather.demand import (
    daily_weather_and_availability,
    demand_by_weather_condition,
    status_with_weather_asof,
    weather_conditions_daily,
    weather_demand_regression,
)
from feedmart.plans.weather.temperature import (
    temperature_spikes,
    weather_hourly_filled,
    weather_rolling_week,
)
from tests.tables import (
    MICROSECOND_IN_MINUTES,
    at,
    make_observation,
    raw,
    readings,
    rows,
    write_tables,
)

FIRST, SECOND = date(2026, 6, 1), date(2026, 6, 2)


def observed(
    hours: float,
    temp: object = 15,
    condition: str | None = "Clear",
    **overrides: object
) -> tuple:
    return raw(
        at(hours=hours), make_observation(at(hours=hours), temp, condition) | overrides
    )


def test_conditions_are_counted_once_per_row_case_insensitively(spark, data):
    conditions = [{"main": name} for name in (None, "RAIN", "rain", "Mist")]
    write_tables(
        data,
        weather=[
            observed(0, weather=conditions),
            *[observed(1, 9, "Rain")] * 2,
            observed(2, weather=[]),
        ],
    )
    expected = [(1, FIRST, "mist", 1, 0, 0.25), (1, FIRST, "rain", 3, 2, 0.75)]
    assert rows(weather_conditions_daily(spark, data)) == expected


def test_rolling_week_spans_seven_equally_weighted_calendar_days(spark, data):
    write_tables(
        data,
        weather=[
            observed(24 * day, temp) for day, temp in [(0, 10), (0, 30), (6, 2), (7, 6)]
        ],
    )
    assert [row[2:] for row in rows(weather_rolling_week(spark, data))] == [
        (20, 30, 1, 20, 30, None),
        (2, 2, 2, 11, 30, None),
        (6, 6, 2, 4, 6, 4),
    ]


def test_interpolates_gaps_of_up_to_six_hours(spark, data):
    write_tables(
        data,
        weather=[observed(0, 0), observed(6, 3), observed(6, 12), observed(12.25, 0)],
    )
    interpolated = [(2 * hour, "interpolated") for hour in range(1, 6)]
    expected = [
        (0, "observed"),
        *interpolated,
        (12, "observed"),
        *[(None, "missing")] * 6,
    ]
    assert rows(weather_hourly_filled(spark, data)) == [
        (1, at(hours=hour), *row) for hour, row in enumerate(expected)
    ]


def test_spike_differs_by_over_ten_degrees_from_both_neighbours_within_three_hours(
    spark, data
):
    temps_by_hour = {
        0: 10.1,
        1: 20.1,
        2: 10.1,
        5: 0,
        8: 10.1,
        9: 10.1,
        10: 40,
        13.25: 10,
    }
    write_tables(data, weather=[observed(*point) for point in temps_by_hour.items()])
    assert rows(temperature_spikes(spark, data)) == [(1, at(hours=5), 0, 10.1, 10.1)]


def test_asof_join_matches_latest_weather_within_preceding_two_hours(spark, data):
    tied_observations = [
        raw(None, make_observation(at(), 99)),
        observed(0, 5),
        raw(at(3), make_observation(at(), 1)),
    ]
    write_tables(
        data,
        weather=tied_observations,
        status=readings(
            "a",
            {-MICROSECOND_IN_MINUTES: 1, 0: 2, 120: 3, 120 + MICROSECOND_IN_MINUTES: 4},
        ),
    )
    assert rows(status_with_weather_asof(spark, data), "bikes", "temp_c") == [
        (1, None),
        (2, 1),
        (3, 1),
        (4, None),
    ]


def test_daily_summary_includes_days_with_only_status_or_only_weather(spark, data):
    weather = [
        observed(24, 4, "SNOW"),
        observed(25, None, None),
        raw(at(), make_observation(None)),
    ]
    write_tables(data, weather=weather, status=readings("a", {0: 0, 15: 6}) * 2)
    expected = [
        (1, FIRST, 1, 3, 0.5, 0, None, None),
        (1, SECOND, 0, None, None, 2, 4, 0.5),
    ]
    assert rows(daily_weather_and_availability(spark, data)) == expected


def test_demand_uses_latest_non_null_condition_per_hour(spark, data):
    weather = [
        observed(0, 9, "Snow"),
        observed(0.5, 9, "Clear"),
        observed(0.5, 9, "RAIN"),
        observed(0.75, 9, None),
    ]
    write_tables(
        data, weather=weather, status=readings("a", {15: 9, 30: 12, 45: 10, 60: 6})
    )
    expected = [(1, "rain", 1, 2, 2, 1, 0.5), (1, "unknown", 1, 1, 4, 4, 2)]
    assert rows(demand_by_weather_condition(spark, data)) == expected


def test_regression_requires_six_hours_and_applies_ridge_penalty(spark, data):
    temps = [9, 11, 9, 11, 9, 60.5]
    constant_wind = {"speed": 2}
    status_rows = [
        row
        for hour in range(6)
        for row in readings("a", {60 * hour: 9, 60 * hour + 15: 9 - 7 * (hour % 2)})
    ]
    write_tables(
        data,
        status=status_rows,
        weather=[
            observed(hour, temp, wind=constant_wind) for hour, temp in enumerate(temps)
        ],
    )
    assert rows(weather_demand_regression(spark, data)) == []
    # The centred temperatures have a sum of squares of 6 and a dot product with demand of 21, so slope = 21 / (6 + 1).
    write_tables(data, weather=[observed(5, 11, wind=constant_wind)])
    assert rows(weather_demand_regression(spark, data)) == [
        pytest.approx((1, 6, -26.5, 3, 0))
    ]


def test_loads_at_or_after_next_midnight_count_as_late_corrections(spark, data):
    loads = [
        (None, 0, 10),
        (at(1), 0, 10.1),
        (at(1), 1, 5),
        (at(2, minutes=1), 1, 5),
        (at(9), 2, 7),
    ]
    write_tables(
        data,
        weather=[
            raw(loaded_at, make_observation(at(day), temp))
            for loaded_at, day, temp in loads
        ],
    )
    corrections_df = late_weather_corrections(spark, data)
    columns = (
        "settle_seconds",
        "on_time_count",
        "late_count",
        "avg_temp_c_change",
        "values_changed",
    )
    assert rows(corrections_df, *columns) == [
        (0, 1, 1, 0.1, True),
        (60, 1, 1, 0, False),
        (6 * 86400, 0, 1, None, True),
    ]
