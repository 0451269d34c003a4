"""Bike movements, inferred from how counts change between polls."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.feeds import STATION_KEYS
from feedmart.functions.times import to_date
from feedmart.operators.series import runs
from feedmart.plans.stations.listing import get_listed_stations
from feedmart.plans.usage.readings import get_bike_count_deltas
from feedmart.sources.inputs import Inputs

# Riders rarely move this many bikes between two polls, so a change this large suggests a rebalancing truck.
MIN_REBALANCING_BIKES = 8
TOP_STATIONS_PER_SYSTEM = 5


def station_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's departures and arrivals per day.

    These are lower bounds: a rental and a return between the same two polls cancel out.
    """
    by_station_day = get_bike_count_deltas(Inputs(spark, data_dir)).groupBy(
        *STATION_KEYS, to_date("loaded_at").alias("flow_date")
    )
    return by_station_day.agg(
        F.count("*").alias("step_count"),
        F.sum("departures").alias("departures"),
        (F.sum("departures") + F.sum("change")).alias("arrivals"),
        F.sum("change").alias("net_change"),
    )


def rebalancing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely truck visits as runs of consecutive large bike count changes in the same direction."""
    large_deltas = get_bike_count_deltas(Inputs(spark, data_dir)).filter(
        F.abs("change") >= MIN_REBALANCING_BIKES
    )
    intervals = large_deltas.select(
        *STATION_KEYS,
        F.col("previous.loaded_at").alias("started_at"),
        F.col("loaded_at").alias("ended_at"),
        F.when(F.col("change") > 0, "delivery").otherwise("removal").alias("direction"),
        F.col("previous.bikes").alias("bikes_before"),
        F.col("bikes").alias("bikes_after"),
        F.lit(1).alias("length"),
    )
    events = runs(
        intervals,
        STATION_KEYS,
        ["direction"],
        timedelta(0),
        first=["bikes_before"],
        last=["bikes_after"],
    )
    return events.select(*intervals.columns).withColumnRenamed("length", "jumps")


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five listed stations per system by turnover (arrivals plus departures)."""
    inputs = Inputs(spark, data_dir)
    turnover = (
        get_bike_count_deltas(inputs)
        .groupBy(*STATION_KEYS)
        .agg(F.sum(F.abs("change")).alias("turnover"))
    )
    # Spark applies the rank limit in each task before the shuffle, so no task receives all rows of a large system.
    station_rank = F.row_number().over(
        Window.partitionBy("system_id").orderBy(F.desc("turnover"), "station_id")
    )
    turnover_per_dock = F.try_divide("turnover", "capacity").alias("turnover_per_dock")
    return (
        turnover.join(
            get_listed_stations(inputs, "station_name", "capacity"), STATION_KEYS
        )
        .select(
            "system_id",
            station_rank.alias("station_rank"),
            "station_id",
            "station_name",
            "turnover",
            turnover_per_dock,
        )
        .filter(F.col("station_rank") <= TOP_STATIONS_PER_SYSTEM)
    )
