"""Keep the live station tables small by archiving documents no longer needed for current availability."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import INFORMATION, STATION_KEYS, STATUS, Feed
from feedmart.functions.numbers import total
from feedmart.functions.times import to_date
from feedmart.operators.sizing import broadcast_if_small
from feedmart.session import run_concurrently, materialize
from feedmart.sources.documents import as_text, read_entries
from feedmart.sources.inputs import RAW_COLUMNS, RAW_TEXT_SCHEMA, Inputs
from feedmart.sources.warehouse import Warehouse, partition_by_date


def archive_raw_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split both station feeds into live and archive tables, and return row counts per feed and system.

    Rows loaded before the latest load date are archived unless pinned. A row is pinned if it holds a station's
    latest status entry or a system's latest station list. The input tables are not modified. <warehouse>/live is
    itself a valid data directory: it produces the same availability mart and can be archived again.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    status, station_info = (as_text(inputs.raw(feed)) for feed in (STATUS, INFORMATION))
    [latest_load_date] = (
        status.union(station_info).agg(F.max(to_date("loaded_at"))).first()
    )
    is_old = F.coalesce(
        to_date("loaded_at") < F.lit(latest_load_date).cast("date"), F.lit(False)
    )
    tables = run_concurrently(
        spark,
        lambda: _write_archive_and_live_tables(
            warehouse,
            STATUS,
            status,
            is_old,
            _get_status_documents_to_retain(status, is_old),
        ),
        partial(
            _write_archive_and_live_tables,
            warehouse,
            INFORMATION,
            station_info,
            is_old,
            _get_last_load_of_inactive_keys(station_info, ["system_id"], is_old),
        ),
    )
    is_archived = F.col("archived")
    stored = reduce(DataFrame.union, tables)
    return stored.groupBy("feed", "system_id").agg(
        F.count_if(~is_archived & ~is_old).alias("recent_rows"),
        F.count_if(~is_archived & is_old).alias("pinned_rows"),
        F.count_if(is_archived).alias("archived_rows"),
        total(F.when(is_archived, F.octet_length("raw_json"))).alias("archived_bytes"),
    )


def _get_last_load_of_inactive_keys(
    df: DataFrame, keys: list[str], is_old: Column
) -> DataFrame:
    """Return the latest loaded_at for each key whose rows all satisfy `is_old`."""
    latest_loads = df.groupBy(*keys).agg(
        F.max("loaded_at").alias("loaded_at"), F.bool_and(is_old).alias("is_old")
    )
    return latest_loads.filter("is_old").drop("is_old")


def _get_status_documents_to_retain(status: DataFrame, is_old: Column) -> DataFrame:
    """Return the keys of old documents that hold a station's latest entry. Only candidate loads are reparsed."""
    entries = read_entries(status, STATUS, ["station_id"]).dropna(subset="station_id")
    inactive_stations = materialize(
        _get_last_load_of_inactive_keys(entries, STATION_KEYS, is_old)
    )
    load_keys = ["system_id", "loaded_at"]
    candidates = _with_text_hash(
        status.join(
            broadcast_if_small(inactive_stations.select(*load_keys)), load_keys, "semi"
        )
    )
    latest_entries = read_entries(candidates, STATUS, ["station_id"]).join(
        inactive_stations, inactive_stations.columns, "semi"
    )
    return latest_entries.select(*load_keys, "text_hash")


def _write_archive_and_live_tables(
    warehouse: Warehouse, feed: Feed, raw: DataFrame, is_old: Column, pins: DataFrame
) -> DataFrame:
    """Write the archive before the live table, so that every row is always in at least one of them."""
    layout = partition_by_date("load_date", "loaded_at", regroup=False)
    live = warehouse.table(f"live/{feed.raw_table}.parquet", RAW_TEXT_SCHEMA, layout)
    archive = warehouse.table(
        f"archive/{feed.raw_table}.parquet", RAW_TEXT_SCHEMA, layout
    )
    pinned_keys = broadcast_if_small(
        materialize(pins.distinct().withColumn("pinned", F.lit(True)))
    )
    flagged = _with_text_hash(raw).join(pinned_keys, pins.columns, "left")
    should_archive = is_old & F.col("pinned").isNull()

    archive.append_missing(flagged.filter(should_archive).select(*RAW_COLUMNS))
    live.replace(flagged.filter(~should_archive))
    combined = (
        live.read()
        .withColumn("archived", F.lit(False))
        .union(archive.read().withColumn("archived", F.lit(True)))
    )
    return combined.withColumn("feed", F.lit(feed.name))


def _with_text_hash(raw: DataFrame) -> DataFrame:
    return raw.withColumn("text_hash", F.xxhash64("raw_json"))
