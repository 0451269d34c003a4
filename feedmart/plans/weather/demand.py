"""Weather conditions and their relationship to bike demand."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.feeds import STATION_KEYS, STATUS, WEATHER
from feedmart.functions.numbers import share
from feedmart.functions.times import HOUR, to_date, floor_time
from feedmart.operators.asof import recent_asof_join
from feedmart.operators.ranking import greatest_per_key
from feedmart.plans.usage.readings import readings, get_bike_count_deltas
from feedmart.sources.documents import parse_documents, extract_typed_field
from feedmart.sources.inputs import Inputs
from feedmart.sources.warehouse import Warehouse, partition_by_system

SYSTEM_HOUR_KEY = ["system_id", "hour_start"]
WET_CONDITIONS = ["rain", "drizzle", "thunderstorm", "snow"]
MAX_WEATHER_AGE = timedelta(hours=2)
# Anything beyond this is a sensor fault or a value in kelvin.
MAX_PLAUSIBLE_TEMP_C = 60
MIN_FIT_HOURS = 6
RIDGE_PENALTY = 1.0


def is_wet() -> Column:
    return F.lower("weather_main").isin(WET_CONDITIONS)


def aggregate_hourly_departures(inputs: Inputs) -> DataFrame:
    """Count steps (pairs of consecutive readings) and sum departures per system and hour."""
    by_hour = get_bike_count_deltas(inputs).groupBy(
        "system_id", floor_time("loaded_at", HOUR).alias("hour_start")
    )
    return by_hour.agg(
        F.count("*").alias("step_count"), F.sum("departures").alias("departures")
    )


def weather_conditions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily observations reporting each condition, both overall and as the primary (first) condition."""
    time_field = WEATHER.field("observed_at")
    condition_field = WEATHER.field("weather_main")
    documents = parse_documents(
        Inputs(spark, data_dir).raw(WEATHER), WEATHER, [time_field, condition_field]
    )
    names = F.transform(
        "document.weather", lambda condition: F.lower(condition["main"])
    )
    weather = documents.select(
        "system_id",
        extract_typed_field("document", time_field),
        F.coalesce(names, F.array()).alias("names"),
    )

    # Give every observation exactly one null condition, so the null group's count is the daily total.
    day_keys = ["system_id", "weather_date"]
    condition_name = F.col("condition_name")
    exploded = weather.dropna(subset="observed_at").select(
        "system_id",
        to_date("observed_at").alias("weather_date"),
        F.explode(F.array_union("names", F.array(F.lit(None)))).alias("condition_name"),
        F.get("names", 0).alias("primary"),
    )
    counts = exploded.groupBy(*day_keys, condition_name).agg(
        F.count("*").alias("observations"),
        F.count_if(condition_name == F.col("primary")).alias("as_primary"),
    )
    daily_total = F.max("observations").over(Window.partitionBy(*day_keys))
    return counts.withColumn("share", F.col("observations") / daily_total).filter(
        condition_name.isNotNull()
    )


def status_with_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each station reading to its system's latest weather observation, if at most two hours old.

    All stations in a load share the same weather, so the as-of join runs only on each system's distinct
    load times. The result is then equi-joined to the readings.
    """
    inputs = Inputs(spark, data_dir)
    fields = ["temp_c", "wind_speed_ms", "weather_main"]
    weather = inputs.weather("observed_at", *fields).dropna(subset="observed_at")
    deduplicated = greatest_per_key(
        weather, ["system_id", "observed_at"], ["loaded_at", *fields], nulls_high=False
    )

    join_keys = ["system_id", "loaded_at"]
    loads = inputs.raw(STATUS).select(*join_keys).dropna().distinct()
    candidates = deduplicated.withColumn("loaded_at", F.col("observed_at"))
    weather_at_load = recent_asof_join(
        loads, candidates, ["system_id"], "loaded_at", MAX_WEATHER_AGE
    )
    return (
        readings(inputs)
        .join(weather_at_load, join_keys, "left")
        .select(*STATION_KEYS, "loaded_at", "bikes", "observed_at", *fields)
    )


def demand_by_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the departure rate under each weather condition with the system's overall rate.

    Each hour is assigned the latest condition observed during that hour.
    """
    inputs = Inputs(spark, data_dir)
    fields = ["observed_at", "weather_main"]
    weather = (
        inputs.weather(*fields)
        .dropna(subset=fields)
        .withColumns(
            {
                "hour_start": floor_time("observed_at", HOUR),
                "condition_name": F.lower("weather_main"),
            }
        )
    )
    hourly_conditions = greatest_per_key(
        weather, SYSTEM_HOUR_KEY, ["observed_at", "condition_name"]
    )
    demand = (
        aggregate_hourly_departures(inputs)
        .join(hourly_conditions, SYSTEM_HOUR_KEY, "left")
        .fillna({"condition_name": "unknown"})
        .groupBy("system_id", "condition_name")
        .agg(
            F.count("*").alias("hour_count"),
            F.sum("step_count").alias("step_count"),
            F.sum("departures").alias("departures"),
            (F.sum("departures") / F.sum("step_count")).alias("departures_per_step"),
        )
    )
    system_window = Window.partitionBy("system_id")
    overall_rate = F.sum("departures").over(system_window) / F.sum("step_count").over(
        system_window
    )
    return demand.withColumn(
        "relative_demand", F.try_divide("departures_per_step", overall_rate)
    )


def daily_weather_and_availability(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a table combining daily bike availability and weather metrics for each system."""
    inputs = Inputs(spark, data_dir)
    readings_by_day = readings(inputs).groupBy(
        "system_id", to_date("loaded_at").alias("report_date")
    )
    availability = readings_by_day.agg(
        F.count_distinct("station_id").alias("stations"),
        F.avg("bikes").alias("avg_bikes"),
        share(F.col("bikes") <= 0).alias("empty_share"),
    )
    observations = inputs.weather("observed_at", "temp_c", "weather_main").dropna(
        subset="observed_at"
    )
    weather = observations.groupBy(
        "system_id", to_date("observed_at").alias("report_date")
    ).agg(
        F.count("*").alias("weather_rows"),
        F.avg("temp_c").alias("avg_temp_c"),
        share(is_wet()).alias("wet_share"),
    )
    report = availability.join(weather, ["system_id", "report_date"], "full").fillna(
        0, ["stations", "weather_rows"]
    )
    layout = partition_by_system("report_date", "system_id")
    return Warehouse(spark, warehouse_dir).publish(
        "daily_weather_and_availability", report, layout
    )


def weather_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress hourly departures per step on temperature and wind speed for each system.

    Two-feature ridge regression has a closed-form solution in the centred sums of products, so all systems
    are fitted in one aggregation. The penalty keeps the solution defined when a feature has zero variance.
    """
    inputs = Inputs(spark, data_dir)
    fields = ["observed_at", "temp_c", "wind_speed_ms"]
    weather = (
        inputs.weather(*fields)
        .dropna(subset=fields)
        .filter(F.abs("temp_c") <= MAX_PLAUSIBLE_TEMP_C)
    )
    features = weather.groupBy(
        "system_id", floor_time("observed_at", HOUR).alias("hour_start")
    ).agg(F.avg("temp_c").alias("temp"), F.avg("wind_speed_ms").alias("wind"))
    demand = aggregate_hourly_departures(inputs).withColumn(
        "demand", F.col("departures") / F.col("step_count")
    )

    def sum_products(left: str, right: str) -> Column:
        return F.covar_pop(left, right) * F.count("*") + (
            RIDGE_PENALTY if left == right else 0.0
        )

    def fit_slope(feature: str, other_feature: str) -> Column:
        determinant = (
            sum_products("temp", "temp") * sum_products("wind", "wind")
            - sum_products("temp", "wind") ** 2
        )
        cross_term = sum_products("temp", "wind") * sum_products(
            other_feature, "demand"
        )
        return (
            sum_products(other_feature, other_feature) * sum_products(feature, "demand")
            - cross_term
        ) / determinant

    temp_slope = fit_slope("temp", "wind")
    wind_slope = fit_slope("wind", "temp")
    intercept = (
        F.avg("demand") - temp_slope * F.avg("temp") - wind_slope * F.avg("wind")
    )
    coefficients = {
        "intercept": intercept,
        "temp_slope": temp_slope,
        "wind_slope": wind_slope,
    }
    return (
        demand.join(features, SYSTEM_HOUR_KEY)
        .groupBy("system_id")
        .agg(
            F.count("*").alias("hour_count"),
            *(F.round(value, 9).alias(name) for name, value in coefficients.items()),
        )
        .filter(F.col("hour_count") >= MIN_FIT_HOURS)
    )
