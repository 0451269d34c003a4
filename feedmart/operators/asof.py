"""As-of joins: match each row to the latest row of another DataFrame at or before its timestamp.

Both sides are unioned, sorted and forward-filled, so each row is compared only with its neighbour and
duplicate timestamps never cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.times import interval, time_bucket_index
from feedmart.operators.series import BLOCK_DURATION


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], on: str
) -> DataFrame:
    """Add the value columns of the latest right row with matching keys and `on` at or before the left row's.

    `right` must be unique on keys and `on`. All rows of a key are processed in one task, so the keys must
    include a time block, or both sides must be reduced to a few rows per day.
    """
    value_cols = [name for name in right.columns if name not in (*keys, on)]
    packed_right = right.select(*keys, on, F.struct(*value_cols).alias("_offer"))
    is_left = F.col("_offer").isNull()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(on, is_left)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        left.unionByName(packed_right, allowMissingColumns=True)
        .withColumn("_latest", F.last("_offer", ignorenulls=True).over(running_window))
        .filter(is_left)
        .select(*left.columns, "_latest.*")
    )


def recent_asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], on: str, max_age: timedelta
) -> DataFrame:
    """Run an as-of join that ignores right rows older than max_age, partitioning by time block to handle skew."""
    time = F.col(on)
    expiry = F.col(on) + interval(max_age)
    value_cols = [name for name in right.columns if name not in (*keys, on)]
    covered_blocks = F.explode(
        F.sequence(
            time_bucket_index(time, BLOCK_DURATION),
            time_bucket_index(expiry, BLOCK_DURATION),
        )
    )
    joined = asof_join(
        left.withColumn("_block", time_bucket_index(time, BLOCK_DURATION)),
        right.select("*", expiry.alias("_expiry"), covered_blocks.alias("_block")),
        [*keys, "_block"],
        on,
    )
    is_fresh = time <= F.col("_expiry")
    return joined.select(
        *left.columns,
        *(F.when(is_fresh, F.col(name)).alias(name) for name in value_cols),
    )
