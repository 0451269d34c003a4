"""Current bike availability by location, and rebalancing plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.feeds import STATION_KEYS
from feedmart.functions.numbers import total
from feedmart.operators.proximity import join_nearest_candidates
from feedmart.operators.transport import plan_shipments
from feedmart.plans.network.places import LOCATION_KEY, get_stations_with_bike_counts
from feedmart.session import materialize
from feedmart.sources.inputs import Inputs

NUM_NEAREST_STATIONS = 3
SEARCH_RADIUS_M = 1000
TRUCK_RANGE_M = 2000
# In millionths of a degree.
CELL_SIZES = [1_000_000, 100_000, 10_000]


def nearest_stations_with_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest stations with an available bike within a kilometre of each empty station."""
    stations = materialize(get_stations_with_bike_counts(Inputs(spark, data_dir)))
    empty_stations = stations.filter(F.col("bikes") <= 0)

    def select_top_per_location(df: DataFrame, *order_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*LOCATION_KEY).orderBy(*order_cols)
        )
        return df.withColumn("choice", row_number).filter(
            F.col("choice") <= NUM_NEAREST_STATIONS
        )

    # Ties are broken by lowest id, so only the first three stations at a location can be selected.
    candidates = select_top_per_location(
        stations.filter(F.col("bikes") > 0), "station_id"
    ).drop("choice")
    nearby = (
        join_nearest_candidates(
            empty_stations.select(*LOCATION_KEY),
            candidates,
            NUM_NEAREST_STATIONS,
            SEARCH_RADIUS_M + 1,
        )
        .withColumn("distance_m", F.floor(F.col("distance_m") + 0.5))
        .filter(F.col("distance_m") <= SEARCH_RADIUS_M)
    )
    return empty_stations.join(
        select_top_per_location(nearby, "distance_m", "other_station_id"), LOCATION_KEY
    ).select(*STATION_KEYS, "choice", "other_station_id", "distance_m", "other_bikes")


def availability_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stations, capacity and bikes per grid cell at three zoom levels, across all systems."""

    def to_cell_index(coordinate: str) -> Column:
        microdegrees = F.col(f"place.{coordinate}").cast("decimal(9,6)") * 1_000_000
        return F.floor(microdegrees.cast("bigint") / F.col("cell_size")).cast("int")

    return (
        get_stations_with_bike_counts(Inputs(spark, data_dir), "capacity")
        .withColumn("cell_size", F.explode(F.lit(CELL_SIZES)))
        .groupBy(
            "cell_size",
            to_cell_index("latitude").alias("cell_y"),
            to_cell_index("longitude").alias("cell_x"),
        )
        .agg(
            F.count("*").alias("stations"),
            total("capacity").alias("capacity"),
            total("bikes").alias("bikes"),
            F.count_if(F.col("bikes") <= 0).alias("empty_stations"),
        )
    )


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan moves from stations more than half full to nearby ones less than half full.

    Each moved bike scores 2000 minus the distance in metres. The plan is verified to reach at least 85% of the
    optimal score. Returns one row per station with a surplus, even if no destination is within range.
    """
    stations = get_stations_with_bike_counts(
        Inputs(spark, data_dir), "capacity"
    ).filter(F.col("capacity") > 0)
    balance = F.col("bikes") - F.expr("capacity div 2")
    balances = materialize(
        stations.select(*STATION_KEYS, "place", balance.alias("balance"))
    )
    shipments = plan_shipments(
        balances.withColumnRenamed("station_id", "site_id"), TRUCK_RANGE_M
    )

    move = F.struct(
        F.col("to_id").alias("to_station_id"), F.col("units").alias("bikes")
    )
    moves = shipments.select(
        "system_id", F.col("from_id").alias("station_id"), move.alias("move")
    )
    surplus_moves = balances.filter(F.col("balance") > 0).join(
        moves, STATION_KEYS, "left"
    )
    by_station = surplus_moves.groupBy(*STATION_KEYS, F.col("balance").alias("surplus"))
    return by_station.agg(F.sort_array(F.collect_list("move")).alias("moves"))
