"""Compute subtotals and a grand total in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_with_total(
    df: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Roll up by `keys`, always including a grand total. `depth` is the number of grouping keys in each row.

    Spark's rollup returns no rows for empty input, so a placeholder row of nulls is added and kept only in
    the grand total. The measures must therefore ignore nulls.
    """
    placeholder = df.sparkSession.range(0, 1, 1, 1).select(F.lit(False).alias("_real"))
    padded = df.withColumn("_real", F.lit(True)).unionByName(
        placeholder, allowMissingColumns=True
    )
    depth = len(keys) - F.bit_count(F.grouping_id())
    totals = padded.rollup(*keys).agg(
        *measures, depth.alias("depth"), F.bool_or("_real").alias("_real")
    )
    return totals.filter(F.col("_real") | (F.col("depth") == 0)).drop("_real")
