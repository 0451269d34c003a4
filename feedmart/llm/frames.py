"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.session import materialize

# Caps the broadcast hash table at about 20 MB for keys as wide as a SHA-256 digest.
MAX_FILTER_KEYS = 200_000


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage so it is computed once and survives executor loss."""
    return materialize(df, bulky=True)


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def join_lookup(df: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join a lookup table, matching `join_key` to its first column and adding its remaining columns.

    The join is null-safe. Lookup columns replace input columns of the same name, and no other names can collide.
    """
    value_cols = lookup_df.columns[1:]
    left = df.select(join_key.alias("key"), F.struct("*").alias("row"))
    right = lookup_df.select(
        F.col(lookup_df.columns[0]).alias("match"), F.struct(*value_cols).alias("found")
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in value_cols
    ]
    return left.join(right, F.col("key").eqNullSafe(F.col("match")), "left").select(
        *passthrough_cols, "found.*"
    )


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, max_keys: int = MAX_FILTER_KEYS
) -> DataFrame:
    """Broadcast semi-join on materialized `keys`, if at most max_keys, so a later join shuffles fewer rows."""
    return (
        df.join(F.broadcast(keys), keys.columns, "semi")
        if keys.count() <= max_keys
        else df
    )


def with_global_position(df: DataFrame, order: Column) -> DataFrame:
    """Add a zero-based `position` by `order`. Ranges are numbered in parallel; only their counts go to one task."""
    partitioned_df = stored(
        df.repartitionByRange(order).withColumn("range", F.spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy("range")
        .count()
        .select("range", offset.alias("position"))
    )
    local_idx = F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    return (
        partitioned_df.join(F.broadcast(offsets_df), "range")
        .withColumn("position", F.col("position") + local_idx)
        .drop("range")
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
