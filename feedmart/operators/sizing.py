"""Join and partitioning helpers. Broadcasts use row counts, as size estimates are unreliable for parsed JSON."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# About 64 MB as a hash table of narrow rows.
MAX_BROADCAST_ROWS = 2_000_000
# Operators that share a shuffle hold all their hash tables and sort buffers in one task, so use more, smaller tasks.
TASKS_PER_SHUFFLE_PARTITION = 4


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows; otherwise leave it to a shuffle join.

    Assumes a few fixed-width columns. Triggers a count, so `df` should be materialized.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def build_lookup_table(
    df: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate by `keys` for a subsequent join on those keys with potentially skewed data.

    Adaptive query execution (AQE) only optimizes a skewed join if both sides come directly from a shuffle.
    Grouping by an extra expression prevents the join from reusing the aggregate's partitioning.
    """
    return (
        df.groupBy(*keys, F.hash(*keys).alias("_apart")).agg(*measures).drop("_apart")
    )


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions, for work that is expensive relative to its input size.

    AQE coalesces by byte size and would leave only a few tasks, but it respects an explicit partition count.
    """
    return df.repartition(shuffle_tasks(df.sparkSession), *keys)


def prepartition_by_keys(
    df: DataFrame, keys: Sequence[str], derived_columns: Mapping[str, Column]
) -> DataFrame:
    """Repartition by `keys` and `derived_columns`, so later steps that group by all of them avoid a shuffle.

    The derived columns are added afterwards to keep them out of the shuffle data. There is no map-side
    aggregation, so they must split any skewed key into small groups.
    """
    num_partitions = TASKS_PER_SHUFFLE_PARTITION * shuffle_tasks(df.sparkSession)
    return df.repartition(num_partitions, *keys, *derived_columns.values()).withColumns(
        dict(derived_columns)
    )


def shuffle_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
