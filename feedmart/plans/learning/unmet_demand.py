"""Estimate the trips lost because a station was empty or full."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.feeds import STATION_KEYS
from feedmart.functions.numbers import total
from feedmart.functions.times import HOUR, floor_time, seconds_between
from feedmart.operators.series import with_neighbours
from feedmart.plans.stations.listing import get_listed_stations
from feedmart.plans.usage.flows import MIN_REBALANCING_BIKES
from feedmart.plans.usage.readings import MAX_POLL_GAP, get_bike_counts
from feedmart.plans.weather.demand import SYSTEM_HOUR_KEY, is_wet
from feedmart.session import materialize
from feedmart.sources.inputs import Inputs

HOURS_PER_BLOCK = 3
# Additive smoothing for observed/expected trip ratios: shrinks ratios from small samples towards 1.
PRIOR_TRIPS = 2.0


def unmet_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rentals each listed station lost while empty and the returns it lost while full.

    Demand is only observable while a station can serve it. From those periods, an hourly trip rate is
    estimated as the product of three factors: the system's base rate for that part of the day, the system's
    wet or dry weather factor, and the station's demand relative to its system for that part of the day.
    Lost trips are that rate multiplied by the hours the station was blocked (empty or full).

    docks_to_add is the average number of lost returns per day.
    """
    inputs = Inputs(spark, data_dir)
    observations = materialize(aggregate_demand_observations(inputs))
    with_rates = observations.join(
        compute_system_trip_rates(observations),
        ["system_id", "side", "part_of_day", "wet"],
    )
    daypart_window = Window.partitionBy(*STATION_KEYS, "side", "part_of_day")
    station_factor = _smoothed_ratio(
        F.sum("trips").over(daypart_window),
        F.sum(F.col("open_hours") * F.col("rate")).over(daypart_window),
    )
    lost_trips = with_rates.withColumn(
        "lost", F.col("blocked_hours") * F.col("rate") * station_factor
    )

    def sum_for_side(side: str, value: Column) -> Column:
        return total(F.when(F.col("side") == side, value))

    station_totals = lost_trips.groupBy(*STATION_KEYS).agg(
        sum_for_side("rentals", F.col("open_hours") + F.col("blocked_hours")).alias(
            "observed_hours"
        ),
        sum_for_side("rentals", F.col("blocked_hours")).alias("empty_hours"),
        sum_for_side("returns", F.col("blocked_hours")).alias("full_hours"),
        sum_for_side("rentals", F.col("trips")).alias("seen_rentals"),
        sum_for_side("returns", F.col("trips")).alias("seen_returns"),
        sum_for_side("rentals", F.col("lost")).alias("lost_rentals"),
        sum_for_side("returns", F.col("lost")).alias("lost_returns"),
    )
    observed_days = F.greatest(F.col("observed_hours") / 24, F.lit(1.0))
    estimates = station_totals.withColumn(
        "docks_to_add", F.round(F.col("lost_returns") / observed_days).cast("bigint")
    )
    return get_listed_stations(inputs, "station_name", "capacity").join(
        estimates, STATION_KEYS, "left"
    )


def aggregate_demand_observations(inputs: Inputs) -> DataFrame:
    """Sum open hours, blocked hours and trips by station, side (rentals or returns), part of day and weather.

    An interval between polls is blocked if it starts with no bikes (rentals) or no free docks (returns).
    Intervals in which the station was out of service or rebalanced are not used to measure demand.
    """
    entries = get_bike_counts(
        inputs, "num_docks_available", "is_renting", "is_returning"
    )
    state_aggs = {
        "bikes": F.max("bikes"),
        "docks": F.max("num_docks_available"),
        "renting": F.coalesce(F.bool_and("is_renting"), F.lit(True)),
        "returning": F.coalesce(F.bool_and("is_returning"), F.lit(True)),
    }
    snapshots = entries.groupBy(*STATION_KEYS, "loaded_at").agg(
        *(value.alias(name) for name, value in state_aggs.items())
    )
    intervals = with_neighbours(
        snapshots, STATION_KEYS, "loaded_at", list(state_aggs), back=MAX_POLL_GAP
    )

    previous = F.col("previous")
    bike_delta = F.col("bikes") - previous["bikes"]
    interval_hours = (
        seconds_between(previous["loaded_at"], F.col("loaded_at"))
        / HOUR.total_seconds()
    )

    def aggregate_side(
        side: str, in_service: Column, available: Column, trips: Column
    ) -> Column:
        is_blocked = in_service & (available <= 0)
        is_usable = (
            in_service & (available > 0) & (F.abs(bike_delta) < MIN_REBALANCING_BIKES)
        )
        return F.struct(
            F.lit(side).alias("side"),
            total(F.when(is_usable, interval_hours)).alias("open_hours"),
            total(F.when(is_blocked, interval_hours)).alias("blocked_hours"),
            total(F.when(is_usable, F.greatest(trips, F.lit(0)))).alias("trips"),
        )

    side_aggs = F.array(
        aggregate_side("rentals", previous["renting"], previous["bikes"], -bike_delta),
        aggregate_side("returns", previous["returning"], previous["docks"], bike_delta),
    )
    intervals_by_hour = intervals.filter(previous.isNotNull()).groupBy(
        *STATION_KEYS, floor_time("previous.loaded_at", HOUR).alias("hour_start")
    )
    weather_by_hour = inputs.weather("observed_at", "weather_main").groupBy(
        "system_id", floor_time("observed_at", HOUR).alias("hour_start")
    )
    return (
        intervals_by_hour.agg(side_aggs.alias("sides"))
        .join(
            weather_by_hour.agg(F.bool_or(is_wet()).alias("wet")),
            SYSTEM_HOUR_KEY,
            "left",
        )
        .fillna({"wet": False})
        .select(
            "*",
            F.inline("sides"),
            F.floor(F.hour("hour_start") / HOURS_PER_BLOCK).alias("part_of_day"),
        )
        .groupBy(*STATION_KEYS, "side", "part_of_day", "wet")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("open_hours", "blocked_hours", "trips")
            )
        )
    )


def compute_system_trip_rates(observations: DataFrame) -> DataFrame:
    """Compute trips per open station-hour by system, side, part of day and weather.

    The weather factor compares observed trips with the average for the same parts of the day. This controls for
    time of day, so low overnight demand is not attributed to rain that happens to fall at night.
    """
    system_totals = observations.groupBy("system_id", "side", "part_of_day", "wet").agg(
        F.sum("open_hours").alias("hours"), F.sum("trips").alias("seen")
    )
    daypart_window = Window.partitionBy("system_id", "side", "part_of_day")
    weather_window = Window.partitionBy("system_id", "side", "wet")
    base_rate = F.coalesce(
        F.try_divide(
            F.sum("seen").over(daypart_window), F.sum("hours").over(daypart_window)
        ),
        F.lit(0.0),
    )
    weather_factor = _smoothed_ratio(
        F.sum("seen").over(weather_window),
        F.sum(F.col("hours") * F.col("usual")).over(weather_window),
    )
    return (
        system_totals.withColumn("usual", base_rate)
        .withColumn("rate", F.col("usual") * weather_factor)
        .drop("hours", "seen", "usual")
    )


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    return (observed + PRIOR_TRIPS) / (expected + PRIOR_TRIPS)
