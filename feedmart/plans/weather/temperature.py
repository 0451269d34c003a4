"""Per-system temperature time series: spike detection, hourly resampling and rolling statistics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.times import (
    HOUR,
    MICROSECOND,
    to_date,
    interval,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from feedmart.operators.series import with_neighbours, with_next
from feedmart.operators.sizing import repartition_without_coalescing
from feedmart.sources.inputs import Inputs

SPIKE_THRESHOLD_C = 10
MAX_SPIKE_NEIGHBOUR_GAP = timedelta(hours=3)
MAX_INTERPOLATION_GAP = timedelta(hours=6)
# An outlier timestamp can create a gap of centuries, so hours are generated in chunks distributed across tasks.
HOURS_PER_CHUNK = 10_000


def get_temperature_observations(inputs: Inputs) -> DataFrame:
    return inputs.weather("observed_at", "temp_c").dropna(
        subset=["observed_at", "temp_c"]
    )


def observations(inputs: Inputs) -> DataFrame:
    """Return one temperature per system and observation time, taking the maximum across duplicates."""
    return (
        get_temperature_observations(inputs)
        .groupBy("system_id", "observed_at")
        .agg(F.max("temp_c").alias("temp_c"))
    )


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations more than ten degrees above, or below, both the previous and next observations."""
    series = observations(Inputs(spark, data_dir))
    with_adjacent = with_neighbours(
        series,
        ["system_id"],
        "observed_at",
        ["temp_c"],
        MAX_SPIKE_NEIGHBOUR_GAP,
        MAX_SPIKE_NEIGHBOUR_GAP,
    )
    prev_diff, next_diff = (
        F.round(F.col("temp_c") - F.col(f"{side}.temp_c"), 6)
        for side in ("previous", "next")
    )
    is_peak = (prev_diff > SPIKE_THRESHOLD_C) & (next_diff > SPIKE_THRESHOLD_C)
    is_dip = (prev_diff < -SPIKE_THRESHOLD_C) & (next_diff < -SPIKE_THRESHOLD_C)
    return with_adjacent.filter(is_peak | is_dip).select(
        *series.columns,
        F.col("previous.temp_c").alias("previous_temp_c"),
        F.col("next.temp_c").alias("next_temp_c"),
    )


def weather_hourly_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperatures to whole hours, interpolating short gaps and marking long ones as missing.

    Each observation generates the hours from its own timestamp (inclusive) to the next observation (exclusive).
    """
    pairs = with_next(
        observations(Inputs(spark, data_dir)), ["system_id"], "observed_at", ["temp_c"]
    )
    start = F.col("observed_at")
    end = F.col("next.observed_at")
    epsilon = interval(MICROSECOND)
    hour_bounds = {
        "first": time_bucket_index(start - epsilon, HOUR) + 1,
        "last": time_bucket_index(F.coalesce(end - epsilon, start), HOUR),
    }
    chunk_end = F.least(F.col("piece") + (HOURS_PER_CHUNK - 1), "last")
    spans = pairs.withColumns(hour_bounds).filter(F.col("first") <= F.col("last"))
    chunks = spans.withColumn(
        "piece", F.explode(F.sequence("first", "last", F.lit(HOURS_PER_CHUNK)))
    )
    hourly = (
        repartition_without_coalescing(chunks, "system_id", "piece")
        .withColumn("hour", F.explode(F.sequence("piece", chunk_end)))
        .withColumn("hour_start", time_bucket_start(F.col("hour"), HOUR))
    )
    hour_start = F.col("hour_start")
    temperature = F.col("temp_c")
    is_observed = hour_start == start
    can_interpolate = end <= start + interval(MAX_INTERPOLATION_GAP)
    elapsed_fraction = seconds_between(start, hour_start) / seconds_between(start, end)
    interpolated_temp = (
        temperature + (F.col("next.temp_c") - temperature) * elapsed_fraction
    )
    return hourly.select(
        "system_id",
        hour_start,
        F.when(is_observed, temperature)
        .when(can_interpolate, interpolated_temp)
        .alias("temp_c"),
        F.when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
        .alias("origin"),
    )


def weather_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day temperature means and highs, plus the day-over-day change in the high."""
    daily_stats = (
        get_temperature_observations(Inputs(spark, data_dir))
        .groupBy("system_id", to_date("observed_at").alias("weather_date"))
        .agg(F.avg("temp_c").alias("day_avg_c"), F.max("temp_c").alias("day_high_c"))
    )
    # Window partitions stay small: each system has one row per day, regardless of its observation count.
    date_window = Window.partitionBy("system_id").orderBy(F.unix_date("weather_date"))
    week_window = date_window.rangeBetween(-6, 0)
    previous_day_window = date_window.rangeBetween(-1, -1)
    return daily_stats.select(
        "*",
        F.count("*").over(week_window).cast("int").alias("days_present"),
        F.avg("day_avg_c").over(week_window).alias("week_avg_c"),
        F.max("day_high_c").over(week_window).alias("week_high_c"),
        (F.col("day_high_c") - F.max("day_high_c").over(previous_day_window)).alias(
            "high_change_c"
        ),
    )
