"""The current station list and its reconciliation with the status feed."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import INFORMATION, STATION_KEYS
from feedmart.functions.numbers import percent, total
from feedmart.operators.ranking import greatest_per_key
from feedmart.operators.totals import rollup_with_total
from feedmart.plans.models.marts import COUNT_FIELDS
from feedmart.plans.models.staging import DOCUMENT_ORDER_COLUMNS, read_newest_entries
from feedmart.sources.documents import as_text, read_entries
from feedmart.sources.inputs import Inputs


def deduplicate_station_entries(
    entries: DataFrame, fields: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Drop entries with a null station_id and keep the last entry for each id in a list."""
    valid_entries = entries.dropna(subset="station_id")
    deduplicated = greatest_per_key(
        valid_entries,
        [*STATION_KEYS, *within],
        ["entry_position"],
        fields,
        nulls_high=False,
    )
    return deduplicated.drop("entry_position")


def get_listed_stations(inputs: Inputs, *fields: str) -> DataFrame:
    """Return one row per station in each system's latest list, with the requested fields."""
    entries = read_newest_entries(
        inputs.raw(INFORMATION), INFORMATION, ["station_id", *fields]
    )
    return deduplicate_station_entries(entries, fields)


def newest_snapshot_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the single latest station list in the raw table, across all systems."""
    raw = as_text(Inputs(spark, data_dir).raw(INFORMATION))
    latest_snapshot = raw.orderBy(
        *map(F.desc_nulls_first, [*DOCUMENT_ORDER_COLUMNS, "system_id"])
    ).limit(1)
    fields = ["station_id", "station_name", "capacity"]
    return read_entries(latest_snapshot, INFORMATION, fields).select(
        "entry_position", "system_id", "loaded_at", *fields
    )


def station_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which station ids are in the latest list, in the status feed, or in both.

    The availability mart drops status-only ids and leaves the status columns null for listed-only ids.
    likely_match is an unmatched id from the other source that differs only in case or leading and trailing spaces.
    """
    inputs = Inputs(spark, data_dir)
    listed_entries = read_newest_entries(
        inputs.raw(INFORMATION), INFORMATION, ["station_id"]
    )
    entries = listed_entries.select(*STATION_KEYS, F.lit(True).alias("listed")).union(
        inputs.status("station_id").select(*STATION_KEYS, F.lit(False))
    )
    listed_count = F.count_if("listed")
    status_count = F.count_if(~F.col("listed"))
    presence = (
        F.when(status_count == 0, "listed_only")
        .when(listed_count == 0, "status_only")
        .otherwise("both")
    )
    stations = (
        entries.dropna(subset="station_id")
        .groupBy(*STATION_KEYS)
        .agg(
            presence.alias("presence"),
            listed_count.alias("listed_entries"),
            status_count.alias("status_entries"),
        )
        .withColumn(
            "loose_id",
            F.translate(
                F.trim("station_id"), string.ascii_uppercase, string.ascii_lowercase
            ),
        )
    )
    opposite_presence = F.when(
        F.col("presence") == "listed_only", "status_only"
    ).otherwise("listed_only")
    matches = (
        stations.filter(F.col("presence") != "both")
        .groupBy("system_id", "loose_id", opposite_presence.alias("presence"))
        .agg(F.min("station_id").alias("likely_match"))
    )
    return stations.join(matches, ["system_id", "loose_id", "presence"], "left").select(
        *STATION_KEYS, "presence", "listed_entries", "status_entries", "likely_match"
    )


def region_availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current bikes, docks and percent availability of listed stations per region, per system and overall."""
    inputs = Inputs(spark, data_dir)
    status = inputs.status("station_id", "last_reported_at", *COUNT_FIELDS)
    latest_status = greatest_per_key(
        status, STATION_KEYS, ["loaded_at", "last_reported_at", *COUNT_FIELDS]
    )
    stations = get_listed_stations(inputs, "region_id", "capacity").join(
        latest_status, STATION_KEYS, "left"
    )
    totals = rollup_with_total(
        stations,
        ["system_id", "region_id"],
        F.count("station_id").alias("stations"),
        total("capacity").alias("capacity"),
        total("num_bikes_available").alias("bikes"),
        total("num_docks_available").alias("docks"),
    )
    level = F.lit(["all", "system", "region"])[F.col("depth")].alias("rollup_level")
    return totals.select(
        level, "*", percent("bikes", "capacity").alias("pct_bikes_available")
    ).drop("depth")
