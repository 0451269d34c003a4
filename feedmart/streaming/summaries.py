"""Streaming jobs that incrementally update time series aggregates.

Late rows must always be counted, so windows are never finalized and a state store would grow without bound.
State is kept in date-partitioned tables instead, and each batch reads only the affected partitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.times import HOUR, MINUTE, to_date, floor_time, interval
from feedmart.operators.incremental import DailySummary
from feedmart.plans.models import marts
from feedmart.plans.usage.readings import get_bike_counts
from feedmart.sources.inputs import Inputs
from feedmart.sources.warehouse import Warehouse, partition_by_date
from feedmart.streaming.sinks import process_available_batches

WINDOW = timedelta(minutes=60)
SLIDE = timedelta(minutes=15)


def stream_weather_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily weather summary, including arbitrarily late observations."""
    warehouse = Warehouse(spark, warehouse_dir)
    weather_df = Inputs(spark, data_dir, streaming=True).weather(
        *marts.DAILY_WEATHER_FIELDS
    )
    layout = partition_by_date("weather_date")
    summary = DailySummary(
        warehouse,
        "live_weather_daily",
        layout,
        weather_df,
        marts.weather_partials,
        marts.summarise_weather,
    )
    process_available_batches(weather_df, warehouse, "weather_daily", summary.absorb)
    return summary.table.expose()


def stream_sliding_availability(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each system's share of empty and full stations over a one-hour window sliding every 15 minutes."""
    warehouse = Warehouse(spark, warehouse_dir)
    bike_counts_df = get_bike_counts(
        Inputs(spark, data_dir, streaming=True), "num_docks_available"
    )
    aggregations = {
        "entries": F.count("*"),
        "bikes": F.sum("bikes"),
        "empty": F.count_if(F.col("bikes") <= 0),
        "full": F.count_if(F.col("num_docks_available") <= 0),
    }
    window_duration, slide_duration = (
        f"{duration // MINUTE} minutes" for duration in (WINDOW, SLIDE)
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        """Aggregate entries into 15-minute buckets, with one row per date on which a containing window starts."""
        buckets = batch_df.groupBy(
            "system_id", F.window("loaded_at", slide_duration)["start"].alias("quarter")
        )
        window_dates = F.array(
            F.col("quarter") - interval(WINDOW - SLIDE), "quarter"
        ).cast("array<date>")
        partials_df = buckets.agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        return partials_df.withColumn(
            "window_date", F.explode(F.array_distinct(window_dates))
        )

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        windows_df = partials_df.withColumn(
            "window_start",
            F.window("quarter", window_duration, slide_duration)["start"],
        )
        same_date_df = windows_df.filter(
            to_date("window_start") == F.col("window_date")
        )
        total_entries = F.sum("entries")
        return same_date_df.groupBy("system_id", "window_start", "window_date").agg(
            total_entries.alias("entries"),
            (F.sum("bikes") / total_entries).alias("avg_bikes"),
            (F.sum("empty") / total_entries).alias("empty_share"),
            (F.sum("full") / total_entries).alias("full_share"),
        )

    layout = partition_by_date("window_date")
    summary = DailySummary(
        warehouse,
        "live_sliding_availability",
        layout,
        bike_counts_df,
        aggregate_batch,
        merge_partials,
    )
    process_available_batches(
        bike_counts_df, warehouse, "sliding_availability", summary.absorb
    )
    return summary.table.expose().drop("window_date")


def stream_status_weather_hourly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Combine the status and weather streams into one hourly series per system.

    The streams are unioned and aggregated rather than joined, so neither blocks the other and rows do not fan out.
    """
    inputs = Inputs(spark, data_dir, streaming=True)
    warehouse = Warehouse(spark, warehouse_dir)
    status_df = get_bike_counts(inputs).select(
        "system_id", floor_time("loaded_at", HOUR).alias("hour_start"), "bikes"
    )
    observations_df = inputs.weather("observed_at", "temp_c", "wind_speed_ms").dropna(
        subset="observed_at"
    )
    weather_df = observations_df.select(
        "system_id",
        floor_time("observed_at", HOUR).alias("hour_start"),
        "temp_c",
        "wind_speed_ms",
    )
    combined_df = status_df.unionByName(weather_df, allowMissingColumns=True)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("system_id", "hour_start").agg(
            F.count("bikes").alias("status_entries"),
            F.count_if(F.col("bikes").isNull()).alias("weather_rows"),
            F.sum("bikes").alias("bikes_sum"),
            F.sum("temp_c").alias("temp_sum"),
            F.count("temp_c").alias("temp_count"),
            F.max("wind_speed_ms").alias("max_wind_speed_ms"),
        )

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("system_id", "hour_start").agg(
            F.sum("status_entries").alias("status_entries"),
            F.sum("weather_rows").alias("weather_rows"),
            F.try_divide(F.sum("bikes_sum"), F.sum("status_entries")).alias(
                "avg_bikes"
            ),
            F.try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("avg_temp_c"),
            F.max("max_wind_speed_ms").alias("max_wind_speed_ms"),
        )

    layout = partition_by_date("hour_date", "hour_start")
    summary = DailySummary(
        warehouse,
        "live_status_weather_hourly",
        layout,
        combined_df,
        aggregate_batch,
        merge_partials,
    )
    process_available_batches(
        combined_df, warehouse, "status_weather_hourly", summary.absorb
    )
    return summary.table.expose()
