"""Top-row-per-key selection using aggregation.

Unlike a ranking window, an aggregation is partially computed map-side before the shuffle,
and it also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.sizing import broadcast_if_small
from feedmart.session import materialize


def rank(
    order: Sequence[str], carry: Sequence[str] = (), nulls_high: bool = True
) -> Column:
    """Build a struct that sorts by the `order` columns, with the `order` and `carry` columns as named fields."""
    sort_fields = [
        f"{name} IS NULL AS {name}_is_null, {name}" if nulls_high else name
        for name in order
    ]
    return F.expr(f"struct({', '.join([*sort_fields, *carry])})")


def greatest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    nulls_high: bool = True,
    count_as: str | None = None,
) -> DataFrame:
    """Return the `order` and `carry` columns of each key's greatest row, and optionally the key's row count."""
    aggregated = rows.groupBy(*keys).agg(
        F.max(rank(order, carry, nulls_high)).alias("best"), F.count("*").alias("n")
    )
    count_cols = [F.col("n").alias(count_as)] if count_as else []
    return aggregated.select(
        *keys, *(f"best.{name}" for name in [*order, *carry]), *count_cols
    )


def get_top_rows_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's greatest rows by `order`, including ties. Nulls rank highest.

    The maximum is computed from those columns alone. When there are few keys, full rows are not sorted or shuffled.
    """
    max_ranks = broadcast_if_small(
        rows.groupBy(*keys).agg(F.max(rank(order)).alias("_rank"))
    )
    return (
        rows.withColumn("_rank", rank(order))
        .join(max_ranks, [*keys, "_rank"], "semi")
        .select(*rows.columns)
    )


def resolve_duplicates(
    rows: DataFrame, keys: Sequence[str], resolver: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `resolver` to rows with duplicate keys. It must leave rows with a unique key unchanged.

    Duplicates are detected from a hash of the keys, so most wide rows are neither sorted nor grouped.
    """
    hashed = rows.withColumn("_key", F.xxhash64(*keys))
    duplicate_hashes = broadcast_if_small(
        materialize(
            hashed.groupBy("_key").count().filter(F.col("count") > 1).drop("count")
        )
    )
    unique_rows, duplicate_rows = (
        hashed.join(duplicate_hashes, "_key", how).drop("_key")
        for how in ("anti", "semi")
    )
    return unique_rows.unionByName(resolver(duplicate_rows))
