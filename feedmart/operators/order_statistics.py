"""Exact ranks, medians and percentiles from value counts.

Values are counted before sorting, so the work per group scales with its distinct values rather than its rows.
Ranked counts have `rank` (the cumulative count up to and including the value) and `total` (the group's row count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_ranks(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rank rows by value_col within each key, weighted by `count`. Intended for low-cardinality values."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    frame_start = Window.unboundedPreceding
    frame_end = Window.unboundedFollowing
    return counts.withColumns(
        {
            "rank": F.sum("count").over(window.rowsBetween(frame_start, 0)),
            "total": F.sum("count").over(window.rowsBetween(frame_start, frame_end)),
        }
    )


def with_banded_ranks(
    counts: DataFrame, keys: Sequence[str], value_col: str, band: Column
) -> DataFrame:
    """Rank rows like with_ranks, at any cardinality. `band` must be non-decreasing in the value.

    Each band is ranked independently, then offset by the number of rows in lower bands.
    """
    banded = counts.withColumn("_band", band)
    band_keys = [*keys, "_band"]
    band_sizes = banded.groupBy(*band_keys).agg(F.sum("count").alias("count"))
    offsets = with_ranks(band_sizes, keys, "_band").select(
        *band_keys, "total", (F.col("rank") - F.col("count")).alias("_below")
    )
    local_ranks = with_ranks(banded, band_keys, value_col).drop("total")
    global_ranks = local_ranks.join(offsets, band_keys).withColumn(
        "rank", F.col("rank") + F.col("_below")
    )
    return global_ranks.drop("_band", "_below")


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate ranked counts to the nearest-rank percentile: the value at rank ceil(total * percent / 100)."""
    return F.min(
        F.when(F.col("rank") * 100 >= F.col("total") * percent, F.col(value_col))
    )


def median(value_col: str, window: WindowSpec | None = None) -> Column:
    """Return the median of ranked counts as an aggregate or window expression.

    For an even total, this is the mean of the two middle values.
    """
    lower = percentile(value_col, 50)
    upper = F.min(F.when(F.col("rank") * 2 > F.col("total"), F.col(value_col)))
    if window is not None:
        lower = lower.over(window)
        upper = upper.over(window)
    return lower / 2 + upper / 2
