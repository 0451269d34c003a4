"""Data quality checks for station status reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import STATION_KEYS
from feedmart.functions.numbers import total
from feedmart.functions.times import (
    to_date,
    interval,
    seconds_between,
    time_bucket_index,
)
from feedmart.operators.asof import asof_join
from feedmart.operators.ranking import greatest_per_key
from feedmart.operators.series import BLOCK_DURATION
from feedmart.operators.totals import rollup_with_total
from feedmart.plans.models.marts import COUNT_FIELDS
from feedmart.session import materialize
from feedmart.sources.inputs import Inputs

STALE_AFTER = timedelta(minutes=60)
CLOCK_TOLERANCE = timedelta(minutes=5)
# Stations that have never reported send a timestamp near the Unix epoch.
MIN_VALID_YEAR = 2000
# 2^14 registers give a standard error of 0.8 percent.
HLL_PRECISION_BITS = 14
# A KLL sketch of this size has a normalised rank error below 1 / 2000.
QUANTILE_SKETCH_SIZE = 8192
# Number of intermediate groups used to merge each system's per-task sketches.
MERGE_GROUPS = 64
AGE_PERCENTILES = (50, 90, 99)


def stale_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stations that left the status feed, never reported, stopped reporting or have a clock running ahead."""
    entries = Inputs(spark, data_dir).status("station_id", "last_reported_at")
    valid_entries = entries.dropna(
        subset=["station_id", "loaded_at"]
    ).withColumnRenamed("loaded_at", "last_seen_at")
    stations = materialize(
        greatest_per_key(
            valid_entries,
            STATION_KEYS,
            ["last_seen_at", "last_reported_at"],
            nulls_high=False,
        )
    )
    system_times = stations.groupBy("system_id").agg(
        F.max("last_seen_at").alias("system_time")
    )

    seen_at = F.col("last_seen_at")
    reported_at = F.col("last_reported_at")
    problem = (
        F.when(seen_at < F.col("system_time") - interval(STALE_AFTER), "dropped")
        .when(
            reported_at.isNull() | (F.year(reported_at) < MIN_VALID_YEAR),
            "never_reported",
        )
        .when(reported_at < seen_at - interval(STALE_AFTER), "silent")
        .when(reported_at > seen_at + interval(CLOCK_TOLERANCE), "clock_ahead")
    )
    classified = stations.join(system_times, "system_id").select(
        *STATION_KEYS, problem.alias("problem"), seen_at, reported_at
    )
    return classified.dropna(subset="problem")


def capacity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per station that exceed the capacity as of their load time or have invalid counts.

    The effective capacity may be arbitrarily old, so the as-of join runs in two stages. Entries are first joined
    within their own time block and aggregated to a few rows per block. Unmatched rows then fall back to the
    latest capacity from an earlier block.
    """
    inputs = Inputs(spark, data_dir)
    block_keys = [*STATION_KEYS, "block"]
    block = time_bucket_index(F.col("loaded_at"), BLOCK_DURATION)
    listed_entries = inputs.information("station_id", "capacity").dropna(
        subset=["station_id", "loaded_at", "capacity"]
    )
    capacities = listed_entries.groupBy(*STATION_KEYS, "loaded_at").agg(
        F.max("capacity").alias("capacity")
    )
    earlier_capacities = capacities.groupBy(
        *STATION_KEYS, (block + 1).alias("block")
    ).agg(F.max_by("capacity", "loaded_at").alias("earlier_capacity"))

    bikes, ebikes, docks = map(F.col, COUNT_FIELDS)
    count_aggs = {
        "entries": F.count("*"),
        "negative_counts": F.count_if(F.least(bikes, ebikes, docks) < 0),
        "ebikes_over_bikes": F.count_if(ebikes > bikes),
    }
    entries = inputs.status("station_id", *COUNT_FIELDS).dropna(
        subset=["station_id", "loaded_at"]
    )
    load_counts = entries.groupBy(
        *STATION_KEYS, "loaded_at", (bikes + docks).alias("places")
    ).agg(*(agg.alias(name) for name, agg in count_aggs.items()))
    block_counts = (
        asof_join(
            load_counts.withColumn("block", block),
            capacities.withColumn("block", block),
            block_keys,
            "loaded_at",
        )
        .groupBy(*block_keys, "capacity", "places")
        .agg(*(F.sum(name).alias(name) for name in count_aggs))
    )
    capacity = F.coalesce("capacity", "earlier_capacity")
    return (
        asof_join(block_counts, earlier_capacities, STATION_KEYS, "block")
        .groupBy(*STATION_KEYS)
        .agg(
            F.sum("entries").alias("entries"),
            total(F.when(capacity.isNull(), F.col("entries"))).alias("no_capacity"),
            total(F.when(F.col("places") > capacity, F.col("entries"))).alias(
                "over_capacity"
            ),
            F.sum("negative_counts").alias("negative_counts"),
            F.sum("ebikes_over_bikes").alias("ebikes_over_bikes"),
        )
    )


def approx_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stations and reports loaded per day, per system and overall.

    Entries are aggregated once into daily HyperLogLog sketches; the totals are unions of those sketches.
    """
    fields = ["station_id", "last_reported_at"]
    entries = (
        Inputs(spark, data_dir).status(*fields).dropna(subset=["loaded_at", *fields])
    )
    keys_by_metric = {
        "stations": STATION_KEYS,
        "reports": [*STATION_KEYS, "last_reported_at"],
    }
    daily_sketches = entries.groupBy(
        "system_id", to_date("loaded_at").alias("load_date")
    ).agg(
        F.count("*").alias("entries"),
        *(
            F.hll_sketch_agg(F.xxhash64(*keys), HLL_PRECISION_BITS).alias(name)
            for name, keys in keys_by_metric.items()
        ),
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(f"approx_{name}")
        for name in keys_by_metric
    )
    totals = rollup_with_total(
        daily_sketches,
        ["system_id", "load_date"],
        total("entries").alias("entries"),
        *estimates,
    )
    return totals.drop("depth")


def approx_report_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of station report age at load time, per system and overall.

    Each entry is added to one KLL sketch. Sketches are merged by tree aggregation, so no single task
    has to read from every input task.
    """
    entries = (
        Inputs(spark, data_dir)
        .status("last_reported_at")
        .dropna(subset=["loaded_at", "last_reported_at"])
    )
    age = seconds_between(F.col("last_reported_at"), F.col("loaded_at"))
    merge_group = F.spark_partition_id() % MERGE_GROUPS
    grouped = entries.select(
        "system_id", merge_group.alias("group"), age.alias("age")
    ).groupBy("system_id", "group")
    partial_sketches = grouped.agg(
        F.count("*").alias("entries"),
        F.max("age").alias("max_age_s"),
        F.kll_sketch_agg_double("age", QUANTILE_SKETCH_SIZE).alias("ages"),
    )
    merge_aggs = (
        total("entries").alias("entries"),
        F.max("max_age_s").alias("max_age_s"),
        F.kll_merge_agg_double("ages", QUANTILE_SKETCH_SIZE).alias("ages"),
    )
    system_sketches = partial_sketches.groupBy("system_id").agg(*merge_aggs)
    percentiles = (
        F.when(
            F.col("entries") > 0,
            F.kll_sketch_get_quantile_double("ages", F.lit(p / 100)),
        ).alias(f"p{p}_age_s")
        for p in AGE_PERCENTILES
    )
    return rollup_with_total(system_sketches, ["system_id"], *merge_aggs).select(
        "system_id", "entries", "max_age_s", *percentiles
    )
