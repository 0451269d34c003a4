"""Ingestion jobs that load historical data and fetched responses into the raw tables, one row per document."""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import FEEDS, INFORMATION, STATUS, WEATHER, Feed
from feedmart.functions.times import to_date
from feedmart.session import run_concurrently
from feedmart.sources.documents import entry_count, read_documents
from feedmart.sources.inputs import Inputs
from feedmart.sources.raw_tables import RawTable
from feedmart.sources.responses import select_accepted_responses, validate_responses
from feedmart.sources.warehouse import Warehouse

HISTORY_LOAD_ID = "history"


def create_raw_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the three raw tables if absent, backfill the existing history once, and return their row counts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def backfill_history(feed: Feed) -> DataFrame:
        table = RawTable(warehouse, feed)
        table.append(
            inputs.raw(feed).withColumn("response_id", F.lit(None).cast("bigint")),
            HISTORY_LOAD_ID,
        )
        return table.read().withColumn("feed", F.lit(feed.name))

    tables = run_concurrently(
        spark, *(partial(backfill_history, feed) for feed in FEEDS)
    )
    return (
        reduce(DataFrame.unionByName, tables)
        .groupBy("feed", "system_id", to_date("loaded_at").alias("load_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("raw_json").isNull()).alias("null_documents"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def load_weather_raw(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append valid weather responses to the raw table and summarize the loaded rows. Runs hourly."""
    loaded = load_responses(
        Inputs(spark, data_dir), Warehouse(spark, warehouse_dir), WEATHER, load_id
    )
    return read_documents(loaded, WEATHER, ["observed_at", "city_name", "temp_c"])


def load_station_status_raw(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append valid status responses to the raw table and summarize the loaded rows. Runs every 15 minutes."""
    loaded = load_responses(
        Inputs(spark, data_dir), Warehouse(spark, warehouse_dir), STATUS, load_id
    )
    return _summarize_station_documents(loaded, STATUS)


def load_station_information_raw(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append valid station information responses to the raw table and summarize the loaded rows. Runs daily."""
    loaded = load_responses(
        Inputs(spark, data_dir), Warehouse(spark, warehouse_dir), INFORMATION, load_id
    )
    return _summarize_station_documents(loaded, INFORMATION)


def load_responses(
    inputs: Inputs, warehouse: Warehouse, feed: Feed, load_id: str | None = None
) -> DataFrame:
    """Append a feed's valid responses to its raw table and return those rows as stored.

    A scheduler should pass its own run ID as `load_id` to make retries idempotent.
    """
    load_id = load_id or uuid.uuid4().hex
    table = RawTable(warehouse, feed)
    table.load(
        select_accepted_responses(
            validate_responses(inputs.responses().filter(F.col("feed") == feed.name))
        ),
        load_id,
    )
    has_document = F.col("raw_json").isNotNull().alias("has_document")
    loaded = table.read().filter(F.col("load_id") == load_id)
    return loaded.select(
        "response_id",
        "system_id",
        "logical_date",
        "loaded_at",
        has_document,
        "raw_json",
    )


def _summarize_station_documents(loaded: DataFrame, feed: Feed) -> DataFrame:
    summary = read_documents(
        loaded.withColumn("entries", entry_count()), feed, ["feed_last_updated_at"]
    )
    return summary.withColumn("entry_count", F.col("entries")).drop("entries")
