"""Station history derived from full snapshots.

A snapshot is a system's station list at one load time. It is valid until the system's next snapshot, even
if that one is empty.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import INFORMATION, STATION_KEYS
from feedmart.functions.geo import has_valid_coordinates
from feedmart.functions.numbers import percent
from feedmart.functions.times import to_date
from feedmart.operators.asof import asof_join
from feedmart.operators.components import with_components
from feedmart.operators.order_statistics import with_banded_ranks
from feedmart.operators.ranking import greatest_per_key, rank
from feedmart.operators.series import runs, with_next
from feedmart.plans.models.staging import DOCUMENT_ORDER_COLUMNS
from feedmart.plans.stations.listing import deduplicate_station_entries
from feedmart.session import materialize
from feedmart.sources.documents import as_text, read_entries
from feedmart.sources.inputs import Inputs
from feedmart.sources.warehouse import Warehouse, partition_by_date, partition_by_system

TRACKED_ATTRIBUTES = [
    "station_name",
    "short_name",
    "latitude",
    "longitude",
    "capacity",
    "region_id",
]


def get_station_snapshots(inputs: Inputs) -> DataFrame:
    """Return one row per station and snapshot, with loaded_at and the next snapshot's load time as replaced_at."""
    raw = as_text(inputs.raw(INFORMATION)).dropna(subset="loaded_at")
    snapshot_keys = ["system_id", "loaded_at"]
    periods = with_next(
        raw.select(*snapshot_keys).distinct(), ["system_id"], "loaded_at"
    ).select(*snapshot_keys, F.col("next.loaded_at").alias("replaced_at"))
    documents = greatest_per_key(raw, snapshot_keys, ["raw_json"]).join(
        periods, snapshot_keys, "left"
    )
    entries = read_entries(documents, INFORMATION, ["station_id", *TRACKED_ATTRIBUTES])
    return deduplicate_station_entries(
        entries, TRACKED_ATTRIBUTES, within=["loaded_at", "replaced_at"]
    )


def station_history_versions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 station history table, with a validity period for each version.

    A version ends when an attribute changes or the station is missing from a snapshot.
    """
    intervals = get_station_snapshots(Inputs(spark, data_dir)).withColumns(
        {
            "started_at": F.col("loaded_at"),
            "ended_at": F.coalesce("replaced_at", "loaded_at"),
            "length": F.lit(1),
        }
    )
    versions = materialize(
        runs(
            intervals,
            STATION_KEYS,
            TRACKED_ATTRIBUTES,
            max_gap=timedelta(0),
            last=["replaced_at"],
        )
    )
    ranked = with_banded_ranks(
        versions.withColumn("count", F.lit(1)),
        STATION_KEYS,
        "started_at",
        band=to_date("started_at"),
    )
    history = ranked.select(
        *STATION_KEYS,
        F.col("rank").alias("version_number"),
        F.col("started_at").alias("valid_from"),
        F.col("replaced_at").alias("valid_to"),
        *TRACKED_ATTRIBUTES,
    )
    layout = partition_by_system(*STATION_KEYS, "version_number")
    return Warehouse(spark, warehouse_dir).publish("station_history", history, layout)


def station_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of stations added, removed or changed between snapshots, with the changed fields.

    Each entry supplies the after image for its own snapshot and the before image for the next, so the diff
    needs only one aggregation.
    """
    state = F.struct(*TRACKED_ATTRIBUTES)
    null_state = F.lit(None)
    change_images = F.array(
        F.struct(
            F.col("loaded_at").alias("changed_at"),
            null_state.alias("before"),
            state.alias("after"),
        ),
        F.struct(
            F.col("replaced_at").alias("changed_at"),
            state.alias("before"),
            null_state.alias("after"),
        ),
    )
    transitions = (
        get_station_snapshots(Inputs(spark, data_dir))
        .select(*STATION_KEYS, F.inline(change_images))
        .dropna(subset="changed_at")
        .groupBy(*STATION_KEYS, "changed_at")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )
    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_fields = (
        F.when(~before[name].eqNullSafe(after[name]), name)
        for name in sorted(TRACKED_ATTRIBUTES)
    )
    return transitions.filter(~before.eqNullSafe(after)).select(
        *STATION_KEYS,
        "changed_at",
        change_type.alias("change_type"),
        F.when(change_type == "changed", F.concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
    )


def availability_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: Collection[date] = (),
) -> DataFrame:
    """Backfill end-of-day availability for each day that has a station list, partitioned by date.

    The availability mart is overwritten on every run and keeps no history. If dates are given, only those
    partitions are replaced.
    """
    inputs = Inputs(spark, data_dir)
    load_date = to_date("loaded_at")
    snapshots = as_text(inputs.raw(INFORMATION)).filter(
        load_date.isin(*dates) if dates else load_date.isNotNull()
    )
    daily_snapshots = greatest_per_key(
        snapshots.withColumn("as_of_date", load_date),
        ["system_id", "as_of_date"],
        DOCUMENT_ORDER_COLUMNS,
    )
    entries = read_entries(daily_snapshots, INFORMATION, ["station_id", "capacity"])
    listed_stations = deduplicate_station_entries(
        entries, ["capacity"], within=["as_of_date"]
    )

    order_cols = ["loaded_at", "last_reported_at", "num_bikes_available"]
    status = inputs.status("station_id", *order_cols[1:]).filter(
        load_date <= max(dates) if dates else load_date.isNotNull()
    )
    dated_status = status.dropna(subset="station_id").withColumn(
        "as_of_date", load_date
    )
    end_of_day_status = greatest_per_key(
        dated_status, [*STATION_KEYS, "as_of_date"], order_cols
    )

    availability = asof_join(
        listed_stations, end_of_day_status, STATION_KEYS, "as_of_date"
    ).select(
        "system_id",
        "as_of_date",
        "station_id",
        "capacity",
        F.col("loaded_at").alias("status_loaded_at"),
        "num_bikes_available",
        percent("num_bikes_available", "capacity").alias("pct_bikes_available"),
    )
    table = Warehouse(spark, warehouse_dir).table(
        "availability_daily", availability.schema, partition_by_date("as_of_date")
    )
    table.replace_partitions(
        availability, [str(day) for day in dates] or table.partitions()
    )
    return table.expose()


def station_identity_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all ids of a physical station to a canonical id, preserving its history across id changes.

    Ids are linked, directly or transitively, if they ever shared a short name or an exact position.
    The earliest seen id is canonical. (0, 0) is a placeholder and is not used for matching.
    """
    entries = Inputs(spark, data_dir).information(
        "station_id", "short_name", "latitude", "longitude"
    )
    has_position = has_valid_coordinates() & (
        (F.col("latitude") != 0) | (F.col("longitude") != 0)
    )
    # Adding 0.0 normalises -0.0 to 0.0, so equal positions produce the same match key.
    position_key = F.concat_ws(
        " ", F.lit("at"), F.col("latitude") + 0.0, F.col("longitude") + 0.0
    )
    name_key = F.concat(F.lit("named "), F.nullif("short_name", F.lit("")))
    match_keys = materialize(
        entries.dropna(subset="station_id")
        .groupBy(*STATION_KEYS, "short_name", "latitude", "longitude")
        .agg(F.min("loaded_at").alias("loaded_at"))
        .select(
            *STATION_KEYS,
            "loaded_at",
            F.explode(F.array(name_key, F.when(has_position, position_key))).alias(
                "trait"
            ),
        )
    )
    # Link each id only to the lowest id with the same match key to avoid generating all pairs.
    min_ids = match_keys.groupBy("system_id", "trait").agg(
        F.min("station_id").alias("other")
    )
    edges = match_keys.join(min_ids, ["system_id", "trait"]).withColumnRenamed(
        "station_id", "node"
    )

    stations = match_keys.groupBy(*STATION_KEYS).agg(
        F.min("loaded_at").alias("first_seen_at")
    )
    members = with_components(
        stations.withColumn("node", F.col("station_id")), edges, ["system_id"]
    )
    chains = members.groupBy("system_id", "component").agg(
        F.min(rank(["first_seen_at", "station_id"]))["station_id"].alias(
            "canonical_id"
        ),
        F.count("*").alias("chain_size"),
    )
    return members.join(chains, ["system_id", "component"]).select(
        *STATION_KEYS, "first_seen_at", "canonical_id", "chain_size"
    )
