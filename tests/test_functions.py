import math
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from feedmart.functions.geo import EARTH_RADIUS_M, haversine_distance_m
from feedmart.functions.numbers import percent
from feedmart.functions.times import (
    HOUR,
    floor_time,
    parse_time_with_offset,
    seconds_between,
    utc_now,
)
from tests.tables import create_df, rows


def test_percent_rounds_exact_quotient_half_away_from_zero(spark):
    def compute_expected_percent(part, whole):
        tenths = Fraction(1000 * part, whole)
        return math.copysign(math.floor(abs(tenths) + Fraction(1, 2)), tenths) / 10

    pairs = [
        (part, whole) for part in range(-45, 90) for whole in (1, 7, 16, 80, 2000, -16)
    ]
    pairs.append((499_999_999_999, 10**15))
    result_df = create_df(spark, pairs, "part bigint, whole bigint").select(
        "*", percent("part", "whole")
    )
    assert rows(result_df) == sorted(
        (*pair, compute_expected_percent(*pair)) for pair in pairs
    )


def test_percent_is_null_for_zero_denominator_or_null_input(spark):
    pairs_df = create_df(
        spark, [(1, 0), (1, None), (None, 1)], "part bigint, whole bigint"
    )
    assert rows(pairs_df.select(percent("part", "whole"))) == [(None,)] * 3


def test_timestamps_with_offset_are_converted_to_utc(spark):
    expected = {
        "2026-06-02 05:15:00+00:00": datetime(2026, 6, 2, 5, 15),
        "2026-06-02 01:15:00.250000-04:00": datetime(2026, 6, 2, 5, 15, 0, 250000),
        "2026-06-02 00:00:00+05:30": datetime(2026, 6, 1, 18, 30),
        "2026-06-02 00:00:00-00:30": datetime(2026, 6, 2, 0, 30),
        **dict.fromkeys(
            [
                "None",
                "",
                "2026-06-02",
                "2026-06-02 05:15:00",
                "2026-02-30 00:00:00+00:00",
                None,
            ]
        ),
    }
    texts_df = create_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(rows(texts_df.select("text", parse_time_with_offset(F.col("text")))))
        == expected
    )


@pytest.mark.parametrize(
    "time",
    # The last timestamp falls in a daylight saving gap, so it does not exist in the session time zone.
    [
        datetime(2026, 6, 1, 23, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 30),
        datetime(2026, 9, 27, 3, 10),
    ],
)
def test_floor_time_rounds_down_and_ignores_session_time_zone(spark, time):
    hour = floor_time("time", HOUR)
    expected = time.replace(minute=0, second=0, microsecond=0)
    result_df = create_df(spark, [(time,)], "time timestamp_ntz").select(
        hour, seconds_between(hour, F.col("time"))
    )
    assert rows(result_df) == [(expected, (time - expected).total_seconds())]


def test_utc_now_returns_current_utc_time(spark):
    [(now,)] = rows(spark.range(1).select(utc_now()))
    assert abs(
        now.replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=5)


@pytest.mark.parametrize(
    "here, there, degrees",
    [
        ((0, 179.5), (0, -179.5), 1),
        ((89.5, 0), (89.5, 180), 1),
        ((30, 10), (-30, -170), 180),
        ((5, 5), (5, 5), 0),
    ],
)
def test_haversine_returns_great_circle_distance(spark, here, there, degrees):
    point_type = "struct<latitude: double, longitude: double>"
    points_df = create_df(
        spark, [(here, there)], f"here {point_type}, there {point_type}"
    )
    [(distance_m,)] = rows(
        points_df.select(haversine_distance_m(F.col("here"), F.col("there")))
    )
    assert distance_m == pytest.approx(EARTH_RADIUS_M * math.radians(degrees))
