"""Alerts for stations that stay empty. Late readings must always be counted, so sessions are never finalized."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import STATION_KEYS
from feedmart.functions.times import (
    DAY,
    to_date,
    interval,
    seconds_between,
    time_bucket_index,
)
from feedmart.operators.incremental import DailySummary
from feedmart.operators.series import BLOCK_DURATION
from feedmart.plans.usage.readings import get_bike_counts
from feedmart.session import materialize
from feedmart.sources.inputs import Inputs
from feedmart.sources.warehouse import Table, Warehouse, partition_by_date
from feedmart.streaming.sinks import process_available_batches

SESSION_GAP = timedelta(minutes=20)
MIN_ALERT_DURATION = timedelta(minutes=60)


def stream_empty_station_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain a table of ongoing and ended alerts for renting stations with no bikes for an hour or more.

    Readings are sessionized within time buckets of a few hours, and these partial sessions are merged into
    sessions of any length. A late reading causes its day to be recomputed, and may extend an alert or merge two.
    Alerts are partitioned by last-seen date, so a batch touches only partitions with its stations' recent alerts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    bike_counts_df = get_bike_counts(
        Inputs(spark, data_dir, streaming=True), "is_renting"
    )
    no_bikes_df = bike_counts_df.filter(F.col("is_renting") & (F.col("bikes") <= 0))
    readings_df = no_bikes_df.select(
        *STATION_KEYS, F.col("loaded_at").alias("started_at")
    )

    layout = partition_by_date("start_date", "started_at")
    partial_sessions = DailySummary(
        warehouse,
        "empty_station_spells",
        layout,
        readings_df,
        lambda df: df,
        _sessionize_empty_readings,
    )
    alerts_table = warehouse.table(
        "empty_station_alerts",
        partial_sessions.table.schema,
        partition_by_date("last_date", "last_seen_at"),
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.distinct(), bulky=True)
        if affected_dates := partial_sessions.absorb(batch_df, batch_id):
            _recompute_alerts(
                alerts_table,
                partial_sessions.table,
                batch_df,
                date.fromisoformat(min(affected_dates)),
            )

    process_available_batches(
        readings_df, warehouse, "empty_station_alerts", update_alerts
    )
    return alerts_table.expose()


def _sessionize_empty_readings(sightings: DataFrame) -> DataFrame:
    intervals_df = sightings.distinct().withColumns(
        {"last_seen_at": F.col("started_at"), "sightings": F.lit(1)}
    )
    return _merge_intervals(
        intervals_df, time_bucket_index(F.col("started_at"), BLOCK_DURATION)
    )


def _merge_intervals(intervals_df: DataFrame, *extra_group_keys: Column) -> DataFrame:
    """Merge each station's intervals that overlap or are at most SESSION_GAP apart."""
    window_seconds = seconds_between(
        F.col("started_at"), F.col("last_seen_at") + interval(SESSION_GAP)
    )
    session_window = F.session_window(
        "started_at", F.make_interval(secs=window_seconds.cast("decimal(18,6)"))
    )
    merged_df = intervals_df.groupBy(
        *STATION_KEYS, *extra_group_keys, session_window
    ).agg(
        F.min("started_at").alias("started_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("sightings").alias("sightings"),
    )
    return merged_df.select(*intervals_df.columns)


def _recompute_alerts(
    alerts_table: Table,
    partial_sessions_table: Table,
    sightings: DataFrame,
    start_date: date,
) -> None:
    """Recompute the alerts that new readings may affect, and overwrite the partitions that changed.

    An affected alert ends no earlier than SESSION_GAP before its station's first new reading. Each starts with
    either a stored alert or a session that was shorter than MIN_ALERT_DURATION.
    """
    cutoffs_df = sightings.groupBy(*STATION_KEYS).agg(
        (F.min("started_at") - interval(SESSION_GAP)).alias("edge")
    )
    is_affected = F.col("last_seen_at") >= F.col("edge")
    stored_df = (
        _read_partitions_since(alerts_table, start_date - DAY)
        .join(cutoffs_df, STATION_KEYS)
        .filter(is_affected)
        .drop("edge")
    )
    start_times_df = cutoffs_df.withColumn(
        "started_at", F.col("edge") - interval(MIN_ALERT_DURATION)
    ).unionByName(stored_df, True)
    bounds_df = materialize(
        start_times_df.groupBy(*STATION_KEYS).agg(
            F.min("edge").alias("edge"), F.min("started_at").alias("since")
        )
    )

    recent_partials_df = _read_partitions_since(
        partial_sessions_table, bounds_df.agg(F.min(to_date("since"))).first()[0]
    )
    in_range_df = recent_partials_df.join(bounds_df, STATION_KEYS).filter(
        F.col("started_at") >= F.col("since")
    )
    sessions_df = _merge_intervals(in_range_df.select(*stored_df.columns))
    meets_min_duration = F.col("last_seen_at") >= F.col("started_at") + interval(
        MIN_ALERT_DURATION
    )
    current_df = (
        sessions_df.join(bounds_df, STATION_KEYS)
        .filter(is_affected & meets_min_duration)
        .select(*stored_df.columns)
    )

    combined_df = current_df.withColumn("is_current", F.lit(True)).union(
        stored_df.withColumn("is_current", F.lit(False))
    )
    comparison_df = combined_df.groupBy(*stored_df.columns).agg(
        F.count("*").alias("sides"), F.max("is_current").alias("is_current")
    )
    changes_df = materialize(comparison_df.filter(F.col("sides") == 1))
    if affected_partitions := alerts_table.partitions_of(changes_df):
        unchanged_df = alerts_table.read(affected_partitions).join(
            changes_df, stored_df.columns, "anti"
        )
        alerts_table.replace_partitions(
            unchanged_df.union(
                changes_df.filter("is_current").select(*stored_df.columns)
            ),
            affected_partitions,
        )


def _read_partitions_since(table: Table, start_date: date) -> DataFrame:
    return table.read(
        {partition for partition in table.partitions() if partition >= str(start_date)}
    )
