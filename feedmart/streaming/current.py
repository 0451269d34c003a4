"""Streaming jobs that maintain one current row per station or system.

Their state is either the maximum value per key or the loads pending a transform. It grows with fleet size
rather than history, and is independent of arrival order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import FEEDS, INFORMATION, STATION_KEYS
from feedmart.operators.ranking import rank
from feedmart.plans.models import marts
from feedmart.plans.models.freshness import get_current_watermarks
from feedmart.plans.models.staging import DOCUMENT_ORDER_COLUMNS
from feedmart.plans.stations.listing import deduplicate_station_entries
from feedmart.session import run_concurrently, materialize
from feedmart.sources.documents import as_text, read_entries
from feedmart.sources.inputs import Inputs
from feedmart.sources.warehouse import Warehouse, partition_by_system, create_empty_df
from feedmart.streaming.sinks import UpsertSink, process_available_batches


def stream_latest_status(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest status for each station as status documents arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    latest_df = marts.latest_status(
        _read_status_entries(Inputs(spark, data_dir, streaming=True))
    )
    sink = UpsertSink(warehouse, "live_latest_status", latest_df.schema, STATION_KEYS)
    process_available_batches(
        latest_df, warehouse, "latest_status", sink.write, "update"
    )
    return sink.table.expose()


def stream_station_availability(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the availability table from the status and station list streams.

    Statuses are stored for both listed and unlisted stations, so the feeds can arrive in either order.
    After each batch the join is recomputed for the affected systems, applying inserts, updates and deletes.
    """
    inputs = Inputs(spark, data_dir, streaming=True)
    warehouse = Warehouse(spark, warehouse_dir)
    # Both feeds share one aggregation: a system's station list is keyed by a null station id.
    updates_df = (
        _read_status_entries(inputs)
        .select(*STATION_KEYS, rank(marts.STATUS_ORDER_COLUMNS).alias("status"))
        .unionByName(
            as_text(inputs.raw(INFORMATION)).select(
                "system_id", rank(DOCUMENT_ORDER_COLUMNS).alias("list")
            ),
            allowMissingColumns=True,
        )
        .groupBy(*STATION_KEYS)
        .agg(F.max("status").alias("status"), F.max("list").alias("list"))
    )

    def extract_statuses(df: DataFrame) -> DataFrame:
        return df.dropna(subset="status").select(
            *STATION_KEYS, *(f"status.{name}" for name in marts.STATUS_ORDER_COLUMNS)
        )

    def extract_station_lists(df: DataFrame) -> DataFrame:
        return df.dropna(subset="list").select("system_id", "list.raw_json")

    status_sink = UpsertSink(
        warehouse,
        "live_availability_statuses",
        extract_statuses(updates_df).schema,
        STATION_KEYS,
    )
    station_list_sink = UpsertSink(
        warehouse,
        "live_availability_lists",
        extract_station_lists(updates_df).schema,
        ["system_id"],
    )
    availability_table = warehouse.table(
        "live_availability",
        marts.AVAILABILITY_MART.schema,
        partition_by_system(*STATION_KEYS),
    )

    def refresh_availability(changes_df: DataFrame, batch_id: int) -> None:
        changes_df = materialize(changes_df)
        partitions_per_sink = run_concurrently(
            spark,
            partial(status_sink.write, extract_statuses(changes_df), batch_id),
            partial(
                station_list_sink.write, extract_station_lists(changes_df), batch_id
            ),
        )
        affected_partitions = set().union(*partitions_per_sink)
        entries_df = read_entries(
            station_list_sink.table.read(affected_partitions),
            INFORMATION,
            ["station_id", *marts.STATION_INFO_FIELDS],
        )
        stations_df = deduplicate_station_entries(entries_df, marts.STATION_INFO_FIELDS)
        availability_table.replace_partitions(
            marts.station_availability(
                stations_df, status_sink.table.read(affected_partitions)
            ),
            affected_partitions,
        )

    process_available_batches(
        updates_df, warehouse, "station_availability", refresh_availability, "update"
    )
    return availability_table.expose()


def stream_freshness_gate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Monitor all three feeds and report when each system became ready for a transform, or which feeds are missing.

    The state holds the load times after each system's watermark. Watermarks are reloaded for every batch and
    every run, so a successful transform resets readiness and clears the loads it processed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    pending_table = warehouse.atomic_table(
        "live_fresh_loads", "system_id bigint, feed string, loaded_at timestamp_ntz"
    )
    readiness_table = warehouse.atomic_table(
        "live_freshness", _compute_readiness(pending_table.read()).schema.toDDL()
    )
    is_processed = F.coalesce(F.col("loaded_at") <= F.col("mark"), F.lit(False))

    def join_watermarks(loads_df: DataFrame) -> DataFrame:
        return loads_df.join(
            get_current_watermarks(Inputs(spark, data_dir), warehouse_dir),
            "system_id",
            "left",
        )

    def update_readiness(loads_df: DataFrame) -> None:
        all_loads_df = join_watermarks(
            loads_df.select(*pending_table.schema.names).union(pending_table.read())
        )
        pending_df = materialize(
            all_loads_df.filter(~is_processed).distinct(), bulky=True
        )
        # Write readiness first: after a failure between writes, a retry still finds processed loads and repeats both.
        readiness_table.replace(_compute_readiness(pending_df))
        pending_table.replace(pending_df)

    loads_df = (
        Inputs(spark, data_dir, streaming=True)
        .finished_loads()
        .dropna(subset="loaded_at")
    )
    process_available_batches(
        loads_df,
        warehouse,
        "fresh_loads",
        lambda batch_df, _: update_readiness(batch_df),
    )
    if not join_watermarks(pending_table.read()).filter(is_processed).isEmpty():
        update_readiness(create_empty_df(spark, pending_table.schema))
    return readiness_table.expose()


def _compute_readiness(pending_df: DataFrame) -> DataFrame:
    feed_names = sorted(feed.name for feed in FEEDS)
    first_load_times = {
        feed: F.min(F.when(F.col("feed") == feed, F.col("loaded_at")))
        for feed in feed_names
    }
    missing_feeds = F.array_compact(
        F.array(
            *(F.when(time.isNull(), feed) for feed, time in first_load_times.items())
        )
    )
    return pending_df.groupBy("system_id").agg(
        (len(feed_names) - F.size(missing_feeds)).alias("fresh_feeds"),
        F.array_join(missing_feeds, ",").alias("waiting_for"),
        F.when(
            F.size(missing_feeds) == 0, F.greatest(*first_load_times.values())
        ).alias("ready_at"),
    )


def _read_status_entries(inputs: Inputs) -> DataFrame:
    return inputs.status("station_id", *marts.STATUS_FIELDS).dropna(subset="station_id")
