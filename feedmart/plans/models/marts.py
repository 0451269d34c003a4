"""The two marts: daily weather, and the current availability of every listed station."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import STATION_KEYS
from feedmart.functions.numbers import percent, rounded_ratio
from feedmart.functions.times import to_date
from feedmart.operators.data_tests import DataTest, not_null, unique
from feedmart.operators.ranking import greatest_per_key
from feedmart.plans.models.staging import (
    STAGING_MODELS,
    STG_INFORMATION,
    STG_STATUS,
    STG_WEATHER,
    StagingModel,
)
from feedmart.sources.inputs import Inputs
from feedmart.sources.warehouse import AtomicTable, Warehouse

WEATHER_DAY_KEY = ["system_id", "weather_date"]
# Fields averaged per day, mapped to the number of decimal places to round to.
DAILY_MEAN_SCALES = {
    "temp_c": 1,
    "humidity_pct": 0,
    "wind_speed_ms": 1,
    "pressure_hpa": 0,
}
# Floats of this magnitude or greater could overflow a decimal sum, so they are summed separately as doubles.
LARGE_VALUE_THRESHOLD = 1e12
FLOAT_MEAN_FIELDS = ["temp_c", "wind_speed_ms"]
DAILY_WEATHER_FIELDS = ["observed_at", "temp_min_c", "temp_max_c", *DAILY_MEAN_SCALES]

COUNT_FIELDS = ["num_bikes_available", "num_ebikes_available", "num_docks_available"]
STATUS_FIELDS = [*COUNT_FIELDS, "is_renting", "is_returning", "last_reported_at"]
# Sort key for selecting a station's latest entry (descending, nulls first). The counts and flags are only
# tie-breakers that make the result independent of row order.
STATUS_ORDER_COLUMNS = [
    "loaded_at",
    "last_reported_at",
    *COUNT_FIELDS,
    "is_renting",
    "is_returning",
]
STATION_INFO_FIELDS = ["station_name", "latitude", "longitude", "capacity"]

MART_INPUT_FIELDS = {
    STG_WEATHER: DAILY_WEATHER_FIELDS,
    STG_STATUS: ["station_id", *STATUS_FIELDS],
    STG_INFORMATION: ["station_id", *STATION_INFO_FIELDS],
}


def stage_for_marts(
    model: StagingModel, raw: DataFrame, strict: bool = True
) -> DataFrame:
    """Stage only the fields that the marts use. Other fields are not parsed, so they cannot cause failures."""
    return model.read(raw, model.feed, MART_INPUT_FIELDS[model], strict)


def with_weather_date(weather: DataFrame) -> DataFrame:
    """Add weather_date, the UTC date of the observation, regardless of when it was loaded."""
    return weather.withColumn("weather_date", to_date("observed_at"))


def build_weather_aggregates() -> list[Column]:
    """Build mergeable partial aggregates. Decimal sums keep the means exact regardless of summation order."""

    def to_decimal(name: str) -> Column:
        value = (
            F.when(F.abs(name) >= LARGE_VALUE_THRESHOLD, 0).otherwise(F.col(name))
            if name in FLOAT_MEAN_FIELDS
            else F.col(name)
        )
        return value.cast("decimal(38,15)")

    return [
        F.count("*").alias("observation_count"),
        F.min("temp_min_c").alias("min_temp_c"),
        F.max("temp_max_c").alias("max_temp_c"),
        F.max("loaded_at").alias("last_loaded_at"),
        *(F.sum(to_decimal(name)).alias(f"{name}_sum") for name in DAILY_MEAN_SCALES),
        *(
            F.sum(F.when(F.abs(name) >= LARGE_VALUE_THRESHOLD, F.col(name))).alias(
                f"{name}_huge"
            )
            for name in FLOAT_MEAN_FIELDS
        ),
        *(F.count(name).alias(f"{name}_count") for name in DAILY_MEAN_SCALES),
    ]


def weather_partials(weather: DataFrame, *apart_by: Column) -> DataFrame:
    """Compute partial weather aggregates by system, day and any extra grouping expressions in `apart_by`."""
    return (
        with_weather_date(weather)
        .groupBy(*WEATHER_DAY_KEY, *apart_by)
        .agg(*build_weather_aggregates())
    )


def summarise_weather(partials: DataFrame, *extra: Column) -> DataFrame:
    """Merge partial aggregates into one summary row per system and day."""

    def build_mean(name: str) -> Column:
        decimal_sum = F.sum(f"{name}_sum")
        count = F.sum(f"{name}_count")
        scale = DAILY_MEAN_SCALES[name]
        exact_mean = rounded_ratio(decimal_sum, count, scale)
        if name not in FLOAT_MEAN_FIELDS:
            return exact_mean.cast("bigint").alias(f"avg_{name}")
        mean_with_large_values = F.round(
            F.try_divide(F.sum(f"{name}_huge") + decimal_sum, count), scale
        )
        return F.coalesce(mean_with_large_values, exact_mean.cast("double")).alias(
            f"avg_{name}"
        )

    return partials.groupBy(*WEATHER_DAY_KEY).agg(
        F.sum("observation_count").alias("observation_count"),
        build_mean("temp_c"),
        F.min("min_temp_c").alias("min_temp_c"),
        F.max("max_temp_c").alias("max_temp_c"),
        build_mean("humidity_pct"),
        build_mean("wind_speed_ms"),
        build_mean("pressure_hpa"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        *extra,
    )


def daily_weather(weather: DataFrame) -> DataFrame:
    """Aggregate weather by system and day. Duplicates are counted, and null dates form their own group."""
    return summarise_weather(weather_partials(weather))


def latest_status(status: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return each station's latest entry across all history, including stations no longer in the feed."""
    latest = greatest_per_key(
        status, STATION_KEYS, STATUS_ORDER_COLUMNS, count_as=count_as
    )
    return latest.select(
        *STATION_KEYS, "loaded_at", *STATUS_FIELDS, *filter(None, [count_as])
    )


def station_availability(information: DataFrame, status: DataFrame) -> DataFrame:
    """Left join listed stations to their latest status and add available bikes as a percentage of capacity."""
    return information.join(latest_status(status), STATION_KEYS, "left").select(
        *STATION_KEYS,
        *STATION_INFO_FIELDS,
        *COUNT_FIELDS,
        "is_renting",
        "last_reported_at",
        percent("num_bikes_available", "capacity").alias("pct_bikes_available"),
    )


@dataclass(frozen=True)
class Mart:
    """A model materialized as a table. `build` takes one DataFrame per staging model in `inputs`, in order."""

    name: str
    inputs: tuple[StagingModel, ...]
    build: Callable[..., DataFrame]
    schema: str
    tests: tuple[DataTest, ...]
    stored_order: tuple[str, ...] = ()

    def table(self, warehouse: Warehouse) -> AtomicTable:
        return warehouse.atomic_table(self.name, self.schema)

    def compute(self, inputs: Inputs, strict: bool = True) -> DataFrame:
        """Compute the mart from the full raw history."""
        return self.build(
            *(
                stage_for_marts(model, inputs.raw(model.feed), strict)
                for model in self.inputs
            )
        )

    def rebuild(
        self, inputs: Inputs, warehouse: Warehouse, strict: bool = True
    ) -> DataFrame:
        """Fully refresh the table from the raw history and return it."""
        return self.store(warehouse, self.compute(inputs, strict))

    def store(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return it."""
        return self.table(warehouse).replace(
            df.orderBy(*self.stored_order) if self.stored_order else df
        )


WEATHER_MART = Mart(
    "mart_weather_daily",
    inputs=(STG_WEATHER,),
    build=daily_weather,
    schema=(
        "system_id bigint, weather_date date, observation_count bigint, avg_temp_c double, "
        "min_temp_c double, max_temp_c double, avg_humidity_pct bigint, avg_wind_speed_ms double, "
        "avg_pressure_hpa bigint, last_loaded_at timestamp_ntz"
    ),
    tests=(not_null("weather_date"), unique("weather_date")),
    stored_order=("weather_date", "system_id"),
)

AVAILABILITY_MART = Mart(
    "mart_station_availability",
    inputs=(STG_INFORMATION, STG_STATUS),
    build=station_availability,
    schema=(
        "system_id bigint, station_id string, station_name string, latitude double, longitude double, "
        "capacity bigint, num_bikes_available bigint, num_ebikes_available bigint, "
        "num_docks_available bigint, is_renting boolean, last_reported_at timestamp_ntz, "
        "pct_bikes_available double"
    ),
    tests=(not_null("station_id"), unique("station_id")),
)

MARTS = (WEATHER_MART, AVAILABILITY_MART)


def register_models(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = True,
) -> None:
    """Register all five models as temp views. Marts are read from the warehouse if given, otherwise computed."""
    inputs = Inputs(spark, data_dir)
    for model in STAGING_MODELS:
        model.publish(inputs, strict)
    for mart in MARTS:
        df = (
            mart.table(Warehouse(spark, warehouse_dir)).read()
            if warehouse_dir
            else mart.compute(inputs, strict)
        )
        df.createOrReplaceTempView(mart.name)


def mart_weather_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Rebuild the table that summarises each system's weather per UTC day."""
    return WEATHER_MART.rebuild(
        Inputs(spark, data_dir), Warehouse(spark, warehouse_dir), strict
    )


def mart_station_availability(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Rebuild the table of listed stations with their latest bike and dock counts."""
    return AVAILABILITY_MART.rebuild(
        Inputs(spark, data_dir), Warehouse(spark, warehouse_dir), strict
    )


def latest_status_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status and entry count of every station that ever reported, listed or not."""
    status = Inputs(spark, data_dir).status("station_id", *STATUS_FIELDS)
    return latest_status(status, count_as="entry_count")
