"""Cluster stations by their fill level over the local day."""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import STATION_KEYS
from feedmart.functions.times import DAY, HOUR, SECOND, time_bucket_index
from feedmart.operators.sizing import broadcast_if_small
from feedmart.plans.usage.readings import get_bike_counts
from feedmart.session import materialize
from feedmart.sources.inputs import Inputs
from feedmart.sources.warehouse import Warehouse

NUM_CLUSTERS = 4
MAX_RESTARTS = 20
MAX_ITERATIONS = 100
HOURS_PER_BLOCK = 4
FILL_FEATURE_COLUMNS = [f"fill_{hour:02d}" for hour in range(0, 24, HOURS_PER_BLOCK)]


def station_usage_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster the stations of all systems into four usage types, such as residential and workplace, with k-means.

    The model, including its cluster centres, is saved in the warehouse under models/station_types.
    """
    features = array_to_vector(F.array(*FILL_FEATURE_COLUMNS))
    profiles = materialize(
        fill_profiles(Inputs(spark, data_dir)).withColumn("features", features)
    )
    if profiles.isEmpty():
        return profiles.drop("features").withColumn("cluster_id", F.lit(0))
    model = fit_station_clusters(profiles)
    model.save(Warehouse(spark, warehouse_dir).new_model_path("station_types"))
    return model.transform(profiles).drop("features")


def fill_profiles(inputs: Inputs) -> DataFrame:
    """Return each station's mean bike count per four-hour block of local time, normalized by its peak count."""
    utc_offsets = (
        inputs.weather("utc_offset_s")
        .groupBy("system_id")
        .agg(F.max("utc_offset_s").alias("offset"))
    )
    local_second = F.pmod(
        time_bucket_index(F.col("loaded_at"), SECOND) + F.coalesce("offset", F.lit(0)),
        DAY // SECOND,
    )
    block = F.floor(local_second / (HOURS_PER_BLOCK * HOUR // SECOND))
    counts = get_bike_counts(inputs).join(
        broadcast_if_small(materialize(utc_offsets)), "system_id", "left"
    )

    bikes, peak = F.col("bikes"), F.col("peak")
    block_means = (
        F.coalesce(F.avg(F.when(F.col("block") == index, bikes)), F.avg(bikes)).alias(
            name
        )
        for index, name in enumerate(FILL_FEATURE_COLUMNS)
    )
    stations = (
        counts.withColumn("block", block)
        .groupBy(*STATION_KEYS)
        .agg(F.max(bikes).alias("peak"), *block_means)
    )
    return stations.filter(peak > 0).select(
        *STATION_KEYS,
        *((F.col(name) / peak).alias(name) for name in FILL_FEATURE_COLUMNS),
    )


def fit_station_clusters(profiles: DataFrame) -> KMeansModel:
    """Run k-means to convergence, restarting with a new seed in the rare case that a cluster is empty."""
    for attempt in range(MAX_RESTARTS):
        kmeans = KMeans(
            k=NUM_CLUSTERS,
            seed=attempt,
            initSteps=2 + attempt,
            maxIter=MAX_ITERATIONS,
            tol=1e-6,
        )
        model = kmeans.setPredictionCol("cluster_id").fit(profiles)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == NUM_CLUSTERS
            or num_nonempty
            == profiles.select("features").distinct().limit(NUM_CLUSTERS).count()
        ):
            break
    else:
        warnings.warn(
            f"After {MAX_RESTARTS} starts, k-means uses only {num_nonempty} of {NUM_CLUSTERS} station types."
        )
    if model.summary.numIter == MAX_ITERATIONS:
        warnings.warn(
            f"The station types had not settled after {MAX_ITERATIONS} iterations."
        )
    return model
