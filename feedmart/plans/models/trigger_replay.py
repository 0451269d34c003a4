"""Replay the freshness rule over the full load history."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.times import time_bucket_index
from feedmart.operators.series import BLOCK_DURATION
from feedmart.plans.models.freshness import FEED_LABELS
from feedmart.session import materialize
from feedmart.sources.inputs import Inputs

_LOAD_COUNT_COLUMNS = [f"{label}_loads" for label in FEED_LABELS.values()]
_LOAD_COUNTS_TYPE = (
    f"struct<{', '.join(f'{name}: bigint' for name in _LOAD_COUNT_COLUMNS)}>"
)
_SYSTEM_BLOCK_KEY = ["system_id", "block"]
# Three levels with a fan-in of 256 cover every block up to the year 9999.
_BLOCKS_PER_SPAN, _LEVELS = 256, 3


def transform_trigger_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every timestamp in the load history at which the freshness rule would have triggered a transform.

    Each trigger depends on the previous one, so a parallel prefix scan is used to avoid replaying a high-volume
    system in a single task. A block of a few hours depends on earlier loads only through its start state: which
    feeds are already fresh. Each block is first evaluated from all seven possible start states. These compact
    transitions are composed hierarchically to find the actual start states, then the blocks are replayed in parallel.
    """
    candidates = _get_candidate_trigger_times(
        Inputs(spark, data_dir).loads().dropna(subset="loaded_at")
    )
    sorted_candidates = F.sort_array(F.collect_list(F.struct("loaded_at", "loads")))
    blocks = materialize(
        candidates.groupBy(*_SYSTEM_BLOCK_KEY).agg(sorted_candidates.alias("moments"))
    )
    transitions = _build_state_transitions(
        partial(_replay_triggers, F.col("moments")),
        lambda end_state: F.size(end_state.firings),
    )
    block_transitions = blocks.select(*_SYSTEM_BLOCK_KEY, transitions)
    triggers = _replay_triggers(F.col("moments"), F.col("waiting"))["firings"]
    return (
        blocks.join(
            _compute_block_start_states(block_transitions, _LEVELS), _SYSTEM_BLOCK_KEY
        )
        .select(
            "system_id", "fired", F.posexplode(triggers).alias("position", "firing")
        )
        .select(
            "system_id",
            (F.col("fired") + F.col("position") + 1).alias("firing_number"),
            "firing.fired_at",
            "firing.loads.*",
        )
    )


def _get_candidate_trigger_times(loads: DataFrame) -> DataFrame:
    """Return each block's candidate trigger times and last load time, with `loads` counted since the previous one.

    Only a feed's first load in the block, or a load of the least recently loaded feed, can trigger a run. This
    bounds a block at four timestamps plus three per load of its least frequent feed, regardless of the others.
    """
    counts = (
        F.count_if(F.col("feed") == feed).alias(name)
        for feed, name in zip(FEED_LABELS, _LOAD_COUNT_COLUMNS)
    )
    load_events = loads.groupBy("system_id", "loaded_at").agg(*counts)
    preceding_window = (
        Window.partitionBy(*_SYSTEM_BLOCK_KEY)
        .orderBy("loaded_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_load_times = F.array(
        *(
            F.max(F.when(F.col(name) > 0, F.col("loaded_at"))).over(preceding_window)
            for name in _LOAD_COUNT_COLUMNS
        )
    )
    return (
        load_events.withColumn(
            "block", time_bucket_index(F.col("loaded_at"), BLOCK_DURATION)
        )
        .withColumn("last_loads", F.sort_array(last_load_times))
        .withColumns(
            {
                "feeds_seen": F.size(F.array_compact("last_loads")),
                "quiet_since": F.col("last_loads")[0],
            }
        )
        .groupBy(*_SYSTEM_BLOCK_KEY, "feeds_seen", "quiet_since")
        .agg(
            F.max("loaded_at").alias("loaded_at"),
            _build_load_counts(*map(F.sum, _LOAD_COUNT_COLUMNS)).alias("loads"),
        )
    )


def _replay_triggers(moments: Column, waiting: Column) -> Column:
    """Replay the time-ordered load events in `moments`, returning the triggers and the loads still pending."""

    def apply_event(state: Column, event: Column) -> Column:
        counts = [
            state["waiting"][name] + event["loads"][name]
            for name in _LOAD_COUNT_COLUMNS
        ]
        trigger = F.struct(
            event["loaded_at"].alias("fired_at"),
            _build_load_counts(*counts).alias("loads"),
        )
        triggered_state = build_replay_state(
            _build_load_counts(0, 0, 0), F.concat(state["firings"], F.array(trigger))
        )
        return F.when(F.least(*counts) > 0, triggered_state).otherwise(
            build_replay_state(_build_load_counts(*counts), state["firings"])
        )

    def build_replay_state(pending_counts: Column, triggers: Column) -> Column:
        return F.struct(pending_counts.alias("waiting"), triggers.alias("firings"))

    empty_triggers = F.array().cast(
        f"array<struct<fired_at: timestamp_ntz, loads: {_LOAD_COUNTS_TYPE}>>"
    )
    return F.aggregate(
        moments, build_replay_state(waiting, empty_triggers), apply_event
    )


def _build_state_transitions(
    replay: Callable[[Column], Column], count_triggers: Callable[[Column], Column]
) -> Column:
    """Build a time range's transition table: per start state, the trigger count and its own loads left pending."""

    def build_transition(fresh_flags: Column) -> Column:
        def summarise_end_state(end_state: Column) -> Column:
            trigger_count = count_triggers(end_state).cast("bigint")
            pending_counts = (
                end_state["waiting"][name]
                - F.when(trigger_count == 0, fresh_flags[name]).otherwise(0)
                for name in _LOAD_COUNT_COLUMNS
            )
            return F.struct(
                trigger_count.alias("fired"),
                _build_load_counts(*pending_counts).alias("left"),
            )

        return F.transform(F.array(replay(fresh_flags)), summarise_end_state)[0]

    start_states = F.array(
        *(
            _build_load_counts(*fresh_flags)
            for fresh_flags in product((0, 1), repeat=3)
            if not all(fresh_flags)
        )
    )
    return F.transform(start_states, build_transition).alias("outcomes")


def _compute_block_start_states(blocks: DataFrame, levels: int) -> DataFrame:
    """Compute each block's start state from `outcomes`: pending loads (`waiting`) and prior trigger count (`fired`).

    Consecutive blocks are grouped into spans, which become the next level's blocks. No row holds more than one span.
    """
    span_index = F.floor(F.col("block") / _BLOCKS_PER_SPAN).alias("block")
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block", "outcomes")))
    spans = blocks.groupBy("system_id", span_index).agg(sorted_blocks.alias("parts"))
    if levels == 1:
        spans_with_state = spans.select(
            "*", _build_state(_build_load_counts(0, 0, 0)).alias("start")
        ).select("system_id", "parts", "start.*")
    else:
        span_transitions = _build_state_transitions(
            lambda fresh_flags: F.aggregate(
                "parts", _build_state(fresh_flags), _apply_block_transition
            ),
            lambda end_state: end_state.fired,
        )
        spans_with_state = spans.join(
            _compute_block_start_states(
                spans.select(*_SYSTEM_BLOCK_KEY, span_transitions), levels - 1
            ),
            _SYSTEM_BLOCK_KEY,
        )

    def append_next_state(states: Column, block: Column) -> Column:
        return F.array_append(
            states, _apply_block_transition(F.element_at(states, -1), block)
        )

    states = F.aggregate(
        "parts", F.array(F.struct("waiting", "fired")), append_next_state
    )
    block_states = F.arrays_zip(
        F.col("parts.block").alias("block"),
        F.slice(states, 1, F.size("parts")).alias("state"),
    )
    return spans_with_state.select("system_id", F.inline(block_states)).select(
        *_SYSTEM_BLOCK_KEY, "state.*"
    )


def _apply_block_transition(state: Column, block: Column) -> Column:
    """Return a block's end state given its start state."""
    pending_counts = state["waiting"]
    weather_bit, status_bit, information_bit = (
        (pending_counts[name] > 0).cast("int") for name in _LOAD_COUNT_COLUMNS
    )
    transition = block["outcomes"][4 * weather_bit + 2 * status_bit + information_bit]
    remaining_counts = (
        F.when(transition["fired"] == 0, pending_counts[name]).otherwise(0)
        + transition["left"][name]
        for name in _LOAD_COUNT_COLUMNS
    )
    return _build_state(
        _build_load_counts(*remaining_counts), state["fired"] + transition["fired"]
    )


def _build_state(waiting: Column, trigger_count: Column | int = 0) -> Column:
    return F.struct(
        waiting.alias("waiting"), F.lit(trigger_count).cast("bigint").alias("fired")
    )


def _build_load_counts(*counts: Column | int) -> Column:
    """Build a struct with one load count per feed."""
    return F.struct(
        *(
            F.lit(count).cast("bigint").alias(name)
            for count, name in zip(counts, _LOAD_COUNT_COLUMNS)
        )
    )
