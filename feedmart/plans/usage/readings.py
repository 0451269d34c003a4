"""Base time series for usage metrics: bike count readings and the deltas between them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.feeds import STATION_KEYS
from feedmart.operators.series import with_neighbours
from feedmart.operators.sizing import prepartition_by_keys
from feedmart.sources.inputs import Inputs

# Status is polled every 15 minutes, so this tolerates one missed poll. Longer gaps are treated as missing data.
MAX_POLL_GAP = timedelta(minutes=30)


def get_bike_counts(inputs: Inputs, *fields: str) -> DataFrame:
    """Return status entries with a non-null station ID, load time and bike count (aliased to `bikes`)."""
    entries = inputs.status("station_id", "num_bikes_available", *fields)
    counts = entries.select(
        *STATION_KEYS, "loaded_at", F.col("num_bikes_available").alias("bikes"), *fields
    )
    return counts.dropna(subset=["station_id", "loaded_at", "bikes"])


def readings(inputs: Inputs, **period_columns: Column) -> DataFrame:
    """Return one bike count per station and load time, taking the maximum across duplicates.

    `period_columns` adds columns that must be derived only from the load time. If given, the result is partitioned
    by station and period for downstream aggregations or joins on those keys.
    """
    counts = get_bike_counts(inputs)
    if period_columns:
        counts = prepartition_by_keys(counts, STATION_KEYS, period_columns)
    return counts.groupBy(*STATION_KEYS, *period_columns, "loaded_at").agg(
        F.max("bikes").alias("bikes")
    )


def get_bike_count_deltas(inputs: Inputs) -> DataFrame:
    """Return readings within MAX_POLL_GAP of their `previous` reading, adding `change` and `departures`."""
    with_previous = with_neighbours(
        readings(inputs), STATION_KEYS, "loaded_at", ["bikes"], back=MAX_POLL_GAP
    )
    change = F.col("bikes") - F.col("previous.bikes")
    delta_columns = {"change": change, "departures": F.greatest(-change, F.lit(0))}
    return (
        with_previous.drop("next")
        .filter(F.col("previous").isNotNull())
        .withColumns(delta_columns)
    )
