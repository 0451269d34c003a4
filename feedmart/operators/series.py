"""Skew-resistant window operations on time series.

A plain window processes all rows of a key in one task. These operators partition each key's history into
blocks of a few hours, process the blocks independently, and combine only the rows at block boundaries.

All operators expect at most one row per key and timestamp, and no null timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.times import MICROSECOND, interval, time_bucket_index

BLOCK_DURATION = timedelta(hours=6)
_ZERO_DURATION = timedelta(0)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str] = (),
    back: timedelta = _ZERO_DURATION,
    ahead: timedelta = _ZERO_DURATION,
) -> DataFrame:
    """Add `previous` and `next` structs with the timestamp and values of the key's adjacent rows.

    They are null if the adjacent row is further away than `back` or `ahead`, respectively. Rows within range of
    another block are replicated to it, so only one shuffle is needed.
    """
    time_us = F.col("_tick")
    back_us = back // MICROSECOND
    ahead_us = ahead // MICROSECOND

    def get_block_index(micros: Column) -> Column:
        return F.call_function("div", micros, F.lit(BLOCK_DURATION // MICROSECOND))

    replicated = df.withColumn(
        "_tick", time_bucket_index(F.col(time_col), MICROSECOND)
    ).withColumn(
        "_block",
        F.explode(
            F.sequence(
                get_block_index(time_us - ahead_us), get_block_index(time_us + back_us)
            )
        ),
    )
    window = Window.partitionBy(*keys, "_block").orderBy(time_us)

    def get_neighbour(offset: int, max_gap_us: int) -> Column:
        fields = (
            F.lead(name, offset).over(window).alias(name)
            for name in [time_col, *value_cols]
        )
        return F.when(
            F.abs(F.lead(time_us, offset).over(window) - time_us) <= max_gap_us,
            F.struct(*fields),
        )

    result = replicated.withColumns(
        {"previous": get_neighbour(-1, back_us), "next": get_neighbour(1, ahead_us)}
    )
    return result.filter(F.col("_block") == get_block_index(time_us)).drop(
        "_tick", "_block"
    )


def with_next(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a `next` struct with the timestamp and values of the key's next row, regardless of the time gap."""
    next_row = F.lead(F.struct(time_col, *value_cols))
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    per_block = df.withColumn(
        "_block", time_bucket_index(F.col(time_col), BLOCK_DURATION)
    ).withColumns(
        {
            "next": next_row.over(block_window),
            "_first": F.row_number().over(block_window) == 1,
        }
    )
    regrouped = per_block.withColumn(
        "_lane", _lane(F.col("_first") | F.col("next").isNull())
    )
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(time_col)
    result = regrouped.withColumn(
        "next", F.coalesce("next", next_row.over(boundary_window))
    )
    return result.drop("_block", "_first", "_lane")


def runs(
    spans: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str] = (),
    max_gap: timedelta | None = None,
    first: Sequence[str] = (),
    last: Sequence[str] = (),
    block: str | None = None,
) -> DataFrame:
    """Merge each key's consecutive spans into runs while they have equal state and are at most max_gap apart.

    Spans have started_at, ended_at and length, and must not overlap; as_spans builds them from timestamps.
    A run has the same columns with length summed, plus the `first` columns of its first span, the `last`
    columns of its last span, and next_at, the start of the next run. State comparison is null-safe.

    `block` may name a column that holds block_number("started_at"). If the spans are already partitioned by the
    keys and that column, merging within blocks needs no shuffle.
    """

    def merge_spans(
        df: DataFrame, partition_col: str, across_blocks_only: bool
    ) -> DataFrame:
        window = Window.partitionBy(*keys, partition_col).orderBy("started_at")
        previous_end = F.lag("ended_at").over(window)
        continues_run = previous_end.isNotNull()
        for name in state_cols:
            continues_run &= F.lag(name).over(window).eqNullSafe(F.col(name))
        if max_gap is not None:
            continues_run &= F.col("started_at") <= previous_end + interval(max_gap)
        if across_blocks_only:
            continues_run &= F.lag("_block").over(window) != F.col("_block")
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        flagged = df.withColumns(
            {
                "_opens": ~continues_run,
                "_leads": previous_end.isNull(),
                "_total": F.sum("length").over(running_window),
                "next_at": F.coalesce("next_at", F.lead("started_at").over(window)),
            }
        )
        # Represent each run by its last span. A groupBy would hold all of a task's runs in a hash table.
        run_start = F.struct(
            "started_at",
            "_leads",
            (F.col("_total") - F.col("length")).alias("_before"),
            *first,
        )
        run_ends = flagged.withColumns(
            {
                "_opening": F.last(
                    F.when(F.col("_opens"), run_start), ignorenulls=True
                ).over(running_window),
                "_closes": F.lead("_opens", default=True).over(window),
            }
        ).filter("_closes")
        return run_ends.select(
            *keys,
            partition_col,
            "_opening._leads",
            *state_cols,
            "_opening.started_at",
            "ended_at",
            (F.col("_total") - F.col("_opening._before")).alias("length"),
            *(f"_opening.{name}" for name in first),
            *last,
            "next_at",
        )

    null_timestamp = F.lit(None).cast("timestamp_ntz")
    block_spans = spans.withColumns(
        {
            "_block": F.col(block) if block else block_number("started_at"),
            "next_at": null_timestamp,
        }
    )
    block_runs = merge_spans(block_spans, "_block", across_blocks_only=False)
    regrouped = block_runs.withColumn(
        "_lane", _lane(F.col("_leads") | F.col("next_at").isNull())
    )
    return merge_spans(regrouped, "_lane", across_blocks_only=True).drop(
        "_lane", "_leads"
    )


def as_spans(df: DataFrame, time_col: str) -> DataFrame:
    """Convert each row to a span of length 1 that starts and ends at its timestamp."""
    return df.withColumns(
        {"started_at": F.col(time_col), "ended_at": F.col(time_col), "length": F.lit(1)}
    )


def block_number(time_col: str) -> Column:
    """Return the index of the block that contains the timestamp."""
    return time_bucket_index(F.col(time_col), BLOCK_DURATION)


def _lane(is_boundary: Column) -> Column:
    """Return a partition key that groups all blocks' first and last rows, and keeps other rows in their own block."""
    return F.when(~is_boundary, F.col("_block"))
