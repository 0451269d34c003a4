"""Impact of late-arriving observations on daily weather summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.times import DAY, to_date, interval, seconds_between
from feedmart.plans.models import marts
from feedmart.session import materialize
from feedmart.sources.inputs import Inputs

SUMMARY_COLUMNS = [
    "avg_temp_c",
    "min_temp_c",
    "max_temp_c",
    "avg_humidity_pct",
    "avg_wind_speed_ms",
    "avg_pressure_hpa",
]


def late_weather_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with late-arriving observations, their last load time and the change in each summary metric."""
    weather = (
        Inputs(spark, data_dir)
        .weather(*marts.DAILY_WEATHER_FIELDS)
        .dropna(subset="observed_at")
    )
    is_late = F.coalesce(to_date("loaded_at") > to_date("observed_at"), F.lit(False))
    partials = materialize(marts.weather_partials(weather, is_late.alias("late")))
    final = marts.summarise_weather(partials, F.bool_or("late").alias("late")).filter(
        "late"
    )
    on_time = marts.summarise_weather(partials.filter(~F.col("late")))
    comparison = final.join(
        on_time.select(*marts.WEATHER_DAY_KEY, F.struct("*").alias("first")),
        marts.WEATHER_DAY_KEY,
        "left",
    )

    def compute_change(name: str) -> Column:
        difference = F.col(name) - F.col(f"first.{name}")
        return (
            F.round(difference, 1) if name.startswith("avg_") else difference
        ).alias(f"{name}_change")

    on_time_count = F.coalesce("first.observation_count", F.lit(0))
    day_end = F.col("weather_date").cast("timestamp_ntz") + interval(DAY)
    unchanged_flags = F.array(
        *(F.col(name).eqNullSafe(F.col(f"first.{name}")) for name in SUMMARY_COLUMNS)
    )
    return comparison.select(
        *marts.WEATHER_DAY_KEY,
        on_time_count.alias("on_time_count"),
        (F.col("observation_count") - on_time_count).alias("late_count"),
        F.col("last_loaded_at").alias("settled_at"),
        seconds_between(day_end, F.col("last_loaded_at")).alias("settle_seconds"),
        *map(compute_change, SUMMARY_COLUMNS),
        F.array_contains(unchanged_flags, False).alias("values_changed"),
    )
