"""Connectivity and correlation between stations within walking distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import STATION_KEYS
from feedmart.functions.times import HOUR, time_bucket_index
from feedmart.operators.components import with_components
from feedmart.operators.hops import NODE_KEYS, compute_min_hops
from feedmart.operators.proximity import (
    join_within_radius,
    grid_cell_id,
    sum_within_radius,
)
from feedmart.plans.network.places import (
    LOCATION_KEY,
    get_geolocated_stations,
    get_stations_with_bike_counts,
)
from feedmart.plans.usage.readings import get_bike_counts
from feedmart.session import materialize
from feedmart.sources.inputs import Inputs

MAX_WALK_DISTANCE_M = 400
CORRELATION_RADIUS_M = 500
MIN_SHARED_HOURS = 6
MIN_STOCKED_BIKES = 10


def walkable_station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into connected components, linking those at most 400 metres apart.

    Stations in the same grid cell are always connected, so neighbours are counted per cell as they are found
    and the graph uses cells as nodes. Each node has only a few edges regardless of station density.
    """
    stations = materialize(get_geolocated_stations(Inputs(spark, data_dir)))
    locations = stations.groupBy(*LOCATION_KEY).agg(
        F.min("station_id").alias("least_id"), F.count("*").alias("stations")
    )
    locations = materialize(
        locations.withColumn("node", grid_cell_id(F.col("place"), MAX_WALK_DISTANCE_M))
    )
    nearby_cell_counts = sum_within_radius(
        locations, "stations", "node", MAX_WALK_DISTANCE_M
    )
    edges = materialize(nearby_cell_counts.withColumnRenamed("other_node", "other"))

    neighbour_counts = edges.groupBy(*locations.columns).agg(
        (F.sum("other_stations") - 1).alias("neighbours")
    )
    members = with_components(neighbour_counts, edges, ["system_id"])
    clusters = members.groupBy("system_id", "component").agg(
        F.min("least_id").alias("cluster_id"), F.sum("stations").alias("cluster_size")
    )
    clustered = members.join(clusters, ["system_id", "component"])
    return stations.join(clustered, LOCATION_KEY).select(
        *STATION_KEYS, "cluster_id", "cluster_size", "neighbours"
    )


def hops_to_stocked_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fewest hops of at most 400 metres from each station to one with at least ten bikes."""
    has_enough_bikes = F.coalesce(F.col("bikes") >= MIN_STOCKED_BIKES, F.lit(False))
    stations = materialize(
        get_stations_with_bike_counts(Inputs(spark, data_dir)).withColumn(
            "stocked", has_enough_bikes
        )
    )
    # Stocked and unstocked stations at a location form two separate nodes, since moving between them is also a hop.
    is_stocked = F.col("stocked")
    min_id = F.min("station_id")
    nodes = stations.groupBy(*LOCATION_KEY, is_stocked).agg(
        min_id.alias("node"), F.when(is_stocked, min_id).alias("source")
    )
    nodes = materialize(nodes)
    reachable = nodes.drop("source").join(
        compute_min_hops(nodes, MAX_WALK_DISTANCE_M), NODE_KEYS
    )
    return stations.join(reachable, [*LOCATION_KEY, "stocked"], "left").select(
        *STATION_KEYS,
        "hops",
        F.when(is_stocked, F.col("station_id"))
        .otherwise(F.col("source"))
        .alias("source_station_id"),
    )


def neighbour_station_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the hourly bike counts of stations at most 500 metres apart.

    Negatively correlated neighbours can substitute for each other; positively correlated ones cannot.
    """
    inputs = Inputs(spark, data_dir)
    by_station_hour = get_bike_counts(inputs).groupBy(
        *STATION_KEYS, time_bucket_index(F.col("loaded_at"), HOUR).alias("hour")
    )
    hourly = materialize(by_station_hour.agg(F.max("bikes").alias("bikes")), bulky=True)
    eligible_stations = (
        hourly.groupBy(*STATION_KEYS).count().filter(F.col("count") >= MIN_SHARED_HOURS)
    )
    stations = materialize(
        get_geolocated_stations(inputs).join(
            eligible_stations, STATION_KEYS, "left_semi"
        )
    )

    pair_keys = ["system_id", "station_a", "station_b"]
    nearby_pairs = (
        join_within_radius(stations, stations, CORRELATION_RADIUS_M)
        .select(*STATION_KEYS, "other_station_id")
        .toDF(*pair_keys)
    )

    def has_variance(col_name: str) -> Column:
        return F.min(col_name) < F.max(col_name)

    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        nearby_pairs.filter(F.col("station_a") < F.col("station_b"))
        .join(
            hourly.toDF("system_id", "station_a", "hour", "a"),
            ["system_id", "station_a"],
        )
        .join(
            hourly.toDF("system_id", "station_b", "hour", "b"),
            ["system_id", "station_b", "hour"],
        )
        .groupBy(*pair_keys)
        .agg(
            F.count("*").alias("shared_hours"),
            F.when(has_variance("a") & has_variance("b"), F.round(pearson, 6)).alias(
                "correlation"
            ),
        )
        .filter(F.col("shared_hours") >= MIN_SHARED_HOURS)
    )
