"""Incremental updates of the daily weather and latest status tables, without reprocessing history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import STATION_KEYS, STATUS, WEATHER
from feedmart.functions.times import to_date
from feedmart.operators.incremental import (
    DailySummary,
    ProcessedFileLog,
    upsert_if_newer,
)
from feedmart.operators.ranking import rank
from feedmart.plans.models import marts
from feedmart.sources.documents import read_documents, read_entries
from feedmart.sources.inputs import Inputs
from feedmart.sources.warehouse import (
    Table,
    Warehouse,
    partition_by_date,
    partition_by_system,
)


def weather_daily_incremental_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge new weather loads into the daily table, updating earlier days for late-arriving observations.

    Each load date is a separate increment and is reprocessed whenever a new file contains rows for it.
    merge_action marks the days inserted or updated by the latest load date; all other days are "kept".
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_date = F.col("load_date")

    def read_weather(load_date_filter: Column | None = None) -> DataFrame:
        return read_documents(
            inputs.raw(WEATHER, load_date_filter), WEATHER, marts.DAILY_WEATHER_FIELDS
        )

    summary = DailySummary(
        warehouse,
        "weather_daily_merged",
        partition_by_date("weather_date"),
        read_weather(),
        lambda df: marts.weather_partials(df, to_date("loaded_at").alias("load_date")),
        lambda partials: marts.summarise_weather(
            partials, F.count("*").alias("increments")
        ),
    )
    file_log = ProcessedFileLog(
        warehouse, "weather_daily", inputs.raw(WEATHER, extra=["file"])
    )
    pending_dates = [
        day
        for (day,) in inputs.raw(WEATHER, file_log.is_unmerged())
        .select(to_date("loaded_at"))
        .distinct()
        .collect()
    ]
    is_pending = load_date.isin(pending_dates) | (
        load_date.isNull() & (None in pending_dates)
    )
    max_load_date = _get_max_date_literal(
        inputs.raw(WEATHER, extra=["load_date"]), "load_date"
    )
    summary.absorb(
        read_weather(is_pending & ~load_date.eqNullSafe(max_load_date)), load_date
    )
    summary.absorb(
        read_weather(is_pending & load_date.eqNullSafe(max_load_date)), load_date
    )
    file_log.commit()

    in_latest_increment = to_date("last_loaded_at") == max_load_date
    merge_action = F.when(
        in_latest_increment & (F.col("increments") == 1), "inserted"
    ).when(in_latest_increment, "updated")
    return (
        summary.table.expose()
        .withColumn("merge_action", merge_action.otherwise("kept"))
        .drop("increments")
    )


def upsert_latest_status(table: Table, entries: DataFrame) -> None:
    """Upsert status entries into the latest status table. An older entry never replaces a newer one."""
    upsert_if_newer(
        table,
        marts.latest_status(entries),
        STATION_KEYS,
        rank(marts.STATUS_ORDER_COLUMNS),
    )


def latest_status_incremental_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert all unprocessed status loads, regardless of age, into the latest status table.

    If the table does not exist, it is bootstrapped from the polls scheduled before the latest logical date.
    The remaining polls, including those with a null logical_date, form the first incremental batch.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    file_log = ProcessedFileLog(
        warehouse, "latest_status", inputs.raw(STATUS, extra=["file"])
    )
    unmerged = inputs.raw(STATUS, file_log.is_unmerged())
    batch = read_entries(unmerged, STATUS, ["station_id", *marts.STATUS_FIELDS]).dropna(
        subset="station_id"
    )

    def build_snapshot(entries: DataFrame) -> DataFrame:
        return marts.latest_status(entries).withColumn("merge_action", F.lit("kept"))

    table = warehouse.table(
        "latest_status",
        build_snapshot(batch).schema,
        partition_by_system(*STATION_KEYS),
    )
    if not table.partitions():
        is_recent = F.col("logical_date").isNull() | (
            to_date("logical_date") == _get_max_date_literal(unmerged, "logical_date")
        )
        table.replace(build_snapshot(batch.filter(~is_recent)))
        batch = batch.filter(is_recent)
    upsert_latest_status(table, batch)
    file_log.commit()
    return table.expose()


def _get_max_date_literal(raw: DataFrame, time_column: str) -> Column:
    """Return the max date of a time column as a literal, so later scans can filter before parsing."""
    return F.lit(raw.agg(F.max(time_column).cast("date")).first()[0]).cast("date")
