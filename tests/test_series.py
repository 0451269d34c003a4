"""Check operators that split each key's history into blocks against plain Python reference implementations."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from feedmart.operators.asof import asof_join, recent_asof_join
from feedmart.operators.order_statistics import median, percentile, with_banded_ranks
from feedmart.operators.ranking import greatest_per_key
from feedmart.operators.series import as_spans, runs, with_neighbours, with_next
from tests.tables import at, create_df, sort_rows, rows

SERIES_SCHEMA = "key int, time timestamp_ntz, value int"


def generate_random_series(seed: int) -> dict[int, list[tuple]]:
    """Generate time-ordered rows per key, with runs of equal values and many timestamps on block boundaries."""
    rng, series = random.Random(seed), {}
    for key, (length, change_probability) in enumerate(
        [(1, 0), (150, 0), (300, 0.05), (300, 0.6)]
    ):
        value, series[key] = None, []
        for minutes in accumulate(
            rng.choices([15, 30, 45, 360, 3000], [20, 20, 2, 1, 1], k=length)
        ):
            value = (
                rng.choice([None, 1, 2]) if rng.random() < change_probability else value
            )
            series[key].append((key, at(minutes=minutes), value))
    return series


SERIES = generate_random_series(0)


def series_to_df(spark, series):
    return create_df(
        spark, [row for history in series.values() for row in history], SERIES_SCHEMA
    )


@pytest.mark.parametrize("back, ahead", [(30, 0), (0, 30), (360, 3000)])
def test_with_neighbours_respects_lookback_and_lookahead(spark, back, ahead):
    back = timedelta(minutes=back)
    ahead = timedelta(minutes=ahead)
    expected = []
    for history in SERIES.values():
        for prev_row, row, next_row in zip(
            [None, *history], history, [*history[1:], None]
        ):
            previous = (
                prev_row[1:] if prev_row and row[1] - prev_row[1] <= back else None
            )
            following = (
                next_row[1:] if next_row and next_row[1] - row[1] <= ahead else None
            )
            expected.append((*row, previous, following))
    assert (
        rows(
            with_neighbours(
                series_to_df(spark, SERIES), ["key"], "time", ["value"], back, ahead
            )
        )
        == expected
    )


def test_with_next_has_unbounded_lookahead(spark):
    expected = [
        (*row, lead and lead[1:])
        for history in SERIES.values()
        for row, lead in zip(history, [*history[1:], None])
    ]
    assert (
        rows(with_next(series_to_df(spark, SERIES), ["key"], "time", ["value"]))
        == expected
    )


@pytest.mark.parametrize("max_gap", [None, timedelta(minutes=30), timedelta(hours=6)])
def test_runs_continue_across_blocks(spark, max_gap):
    expected = []
    for history in SERIES.values():
        start = 0
        for index, ((key, time, value), next_row) in enumerate(
            zip(history, [*history[1:], None]), 1
        ):
            if (
                not next_row
                or next_row[2] != value
                or (max_gap and next_row[1] - time > max_gap)
            ):
                expected.append(
                    (
                        key,
                        history[start][1],
                        time,
                        value,
                        index - start,
                        next_row and next_row[1],
                    )
                )
                start = index
    result = runs(
        as_spans(series_to_df(spark, SERIES), "time"), ["key"], ["value"], max_gap
    )
    assert (
        rows(result, "key", "started_at", "ended_at", "value", "length", "next_at")
        == expected
    )


@pytest.mark.parametrize("max_age", [None, timedelta(minutes=15), timedelta(hours=13)])
def test_asof_join_matches_latest_row_even_if_value_is_null(spark, max_age):
    right_series = generate_random_series(1)
    expected = []
    for key, history in SERIES.items():
        for _, time, _ in history:
            matches = [
                row
                for row in right_series[key]
                if row[1] <= time and not (max_age and time - row[1] > max_age)
            ]
            expected += [(key, time, matches[-1][2] if matches else None)] * 2
    left_df = series_to_df(spark, SERIES).drop("value")
    right_df = series_to_df(spark, right_series)
    args = left_df.union(left_df), right_df, ["key"], "time"
    assert (
        rows(recent_asof_join(*args, max_age) if max_age else asof_join(*args))
        == expected
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_neighbours(df, ["key"], "time", back=timedelta(minutes=30)),
        lambda df: with_next(df, ["key"], "time"),
        lambda df: runs(as_spans(df, "time"), ["key"], ["value"]),
        lambda df: recent_asof_join(
            df.drop("value"), df, ["key"], "time", timedelta(hours=2)
        ),
    ],
    ids=["with_neighbours", "with_next", "runs", "recent_asof_join"],
)
def test_skewed_key_is_distributed_across_partitions(spark, operator):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = operator(
        create_df(
            session, [(1, at(minutes=5 * i), i % 2) for i in range(8000)], SERIES_SCHEMA
        )
    )
    rows_per_task = Counter(
        row.task for row in result.withColumn("task", F.spark_partition_id()).collect()
    )
    assert rows_per_task.total() == 8000 and max(rows_per_task.values()) < 2000


def test_runs_compute_first_and_last_values_without_hash_aggregation(spark, capsys):
    values = [(1, at(hours=hour), hour // 8, hour or None, hour) for hour in range(10)]
    spans_df = as_spans(
        create_df(spark, values, f"{SERIES_SCHEMA}, opening int, closing int"), "time"
    )
    result = runs(spans_df, ["key"], ["value"], first=["opening"], last=["closing"])
    assert rows(result, "value", "length", "opening", "closing") == [
        (0, 8, None, 7),
        (1, 2, 8, 9),
    ]
    result.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_medians_and_percentiles_from_counts(spark):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.randint(-40, 40) for _ in range(size))
        for size in (1, 2, 3, 20, 21, 400)
    }
    df = create_df(
        spark,
        [(size, value) for size, group in groups.items() for value in group],
        "size int, value int",
    )
    ranked_df = with_banded_ranks(
        df.groupBy("size", "value").count(),
        ["size"],
        "value",
        F.floor(F.col("value") / 7),
    )
    expected = [
        (n, statistics.median(group), group[math.ceil(95 * n / 100) - 1])
        for n, group in groups.items()
    ]
    assert (
        rows(ranked_df.groupBy("size").agg(median("value"), percentile("value", 95)))
        == expected
    )


@pytest.mark.parametrize(
    "nulls_high, winner", [(True, (1, at(2), None)), (False, (1, at(2), 3))]
)
def test_greatest_per_key_returns_full_row_and_groups_null_keys(
    spark, nulls_high, winner
):
    values = [
        (1, at(1), 9),
        (1, at(2), 3),
        (1, at(2), None),
        (None, at(1), 1),
        (None, at(2), 0),
    ]
    result = greatest_per_key(
        create_df(spark, values, SERIES_SCHEMA),
        ["key"],
        ["time", "value"],
        nulls_high=nulls_high,
    )
    assert rows(result) == sort_rows([winner, (None, at(2), 0)])
