"""Availability timelines by load, status change, outage and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import STATION_KEYS
from feedmart.functions.times import MICROSECOND, to_date, interval, units_between
from feedmart.operators.ranking import greatest_per_key
from feedmart.operators.series import as_spans, block_number, runs, with_neighbours
from feedmart.operators.sizing import prepartition_by_keys
from feedmart.plans.models.marts import COUNT_FIELDS
from feedmart.plans.usage.readings import MAX_POLL_GAP, readings
from feedmart.sources.inputs import Inputs
from feedmart.sources.warehouse import Warehouse, partition_by_date

STATION_LOAD_KEY = [*STATION_KEYS, "loaded_at"]
# Ordered by precedence, to resolve conflicting entries for the same station and load.
SERVICE_STATES = ["closed", "empty", "full", "ok"]


def system_availability_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet totals per system and load, deduplicating stations within each load."""
    order_by = ["last_reported_at", *COUNT_FIELDS, "is_renting"]
    entries = (
        Inputs(spark, data_dir)
        .status("station_id", *order_by)
        .dropna(subset=STATION_LOAD_KEY)
    )
    bikes, ebikes, docks = map(F.col, COUNT_FIELDS)
    return (
        greatest_per_key(entries, STATION_LOAD_KEY, order_by)
        .groupBy("system_id", "loaded_at")
        .agg(
            F.count("*").alias("stations"),
            F.count_if("is_renting").alias("renting_stations"),
            F.count_if(bikes <= 0).alias("empty_stations"),
            F.count_if(docks <= 0).alias("full_stations"),
            F.sum(bikes).alias("bikes"),
            F.sum(ebikes).alias("ebikes"),
            F.sum(docks).alias("docks"),
            F.try_divide(F.sum(ebikes), F.sum(bikes)).alias("ebike_share"),
        )
    )


def status_change_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a change log containing only the loads at which a station's counts or flags changed."""
    state_columns = [*COUNT_FIELDS, "is_renting", "is_returning"]
    entries = (
        Inputs(spark, data_dir)
        .status("station_id", *state_columns)
        .dropna(subset=STATION_LOAD_KEY)
    )
    partitioned = prepartition_by_keys(
        entries, STATION_KEYS, {"block": block_number("loaded_at")}
    )
    load_keys = [*STATION_KEYS, "block", "loaded_at"]
    # Duplicates share a partition. Collapse them into one row with a count before sorting for the greatest state.
    state_counts = partitioned.groupBy(*load_keys, *state_columns).count()
    load_spans = as_spans(
        greatest_per_key(state_counts, load_keys, state_columns, carry=["count"]),
        "loaded_at",
    )
    changes = runs(load_spans, STATION_KEYS, state_columns, block="block").select(
        *STATION_KEYS,
        F.col("started_at").alias("loaded_at"),
        *state_columns,
        F.col("length").alias("loads_covered"),
    )
    layout = partition_by_date("load_date", "loaded_at")
    return Warehouse(spark, warehouse_dir).publish("status_change_log", changes, layout)


def station_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contiguous period in which a station was closed, empty or full.

    A polling gap longer than MAX_POLL_GAP ends the episode with a null ended_at.
    """
    fields = ["station_id", "num_bikes_available", "num_docks_available", "is_renting"]
    entries = Inputs(spark, data_dir).status(*fields).dropna(subset=STATION_LOAD_KEY)
    encode_state = SERVICE_STATES.index
    state = (
        F.when(~F.col("is_renting"), encode_state("closed"))
        .when(F.col("num_bikes_available") <= 0, encode_state("empty"))
        .when(F.col("num_docks_available") <= 0, encode_state("full"))
        .otherwise(encode_state("ok"))
    )
    load_spans = as_spans(
        entries.groupBy(*STATION_LOAD_KEY).agg(F.min(state).alias("state")), "loaded_at"
    )
    episodes = runs(load_spans, STATION_KEYS, ["state"], MAX_POLL_GAP).filter(
        F.col("state") != encode_state("ok")
    )
    has_known_end = F.col("next_at") <= F.col("ended_at") + interval(MAX_POLL_GAP)
    return episodes.select(
        *STATION_KEYS,
        "started_at",
        F.lit(SERVICE_STATES)[F.col("state")].alias("state"),
        F.col("ended_at").alias("last_seen_at"),
        F.when(has_known_end, F.col("next_at")).alias("ended_at"),
        F.col("length").alias("loads"),
    )


def station_daily_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each day that a station had a bike, time-weighted to account for irregular polling.

    Each reading is valid until the next one, for at most MAX_POLL_GAP.
    """
    with_next = with_neighbours(
        readings(Inputs(spark, data_dir)), STATION_KEYS, "loaded_at", ahead=MAX_POLL_GAP
    )
    start = F.col("loaded_at")
    load_date = to_date("loaded_at")
    periods = with_next.withColumn(
        "until", F.coalesce("next.loaded_at", start + interval(MAX_POLL_GAP))
    )
    end = F.col("until")
    midnight = (load_date + 1).cast("timestamp_ntz")
    daily_spans = (
        F.struct(
            day.alias("service_date"),
            units_between(span_start, span_end, MICROSECOND).alias("micros"),
        )
        for day, span_start, span_end in (
            (load_date, start, F.least(end, midnight)),
            (load_date + 1, midnight, end),
        )
    )
    micros, bikes = F.col("micros"), F.col("bikes")
    covered_micros = F.sum(micros)
    empty_micros = F.sum(F.when(bikes <= 0, micros).otherwise(0))
    return (
        periods.select(*STATION_KEYS, bikes, F.inline(F.array(*daily_spans)))
        .filter(micros > 0)
        .groupBy(*STATION_KEYS, "service_date")
        .agg(
            (covered_micros / 1e6).alias("covered_seconds"),
            (empty_micros / 1e6).alias("empty_seconds"),
            ((covered_micros - empty_micros) / covered_micros).alias("service_level"),
            (F.sum(bikes.cast("double") * micros) / covered_micros).alias("avg_bikes"),
        )
    )
