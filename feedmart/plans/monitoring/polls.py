"""Monitor feed polling: freshness, missed polls, load latency, retries and frozen feeds."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.feeds import FEEDS, STATUS
from feedmart.functions.times import (
    MINUTE,
    SECOND,
    to_date,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
    units_between,
)
from feedmart.operators.order_statistics import percentile, with_banded_ranks
from feedmart.sources.documents import read_documents
from feedmart.sources.inputs import Inputs
from feedmart.sources.responses import validate_responses

# A failed poll is retried after this delay, so a load that takes longer counts as late.
POLL_RETRY_DELAY = timedelta(minutes=5)
MIN_FROZEN_DURATION = timedelta(minutes=30)
MIN_FROZEN_LOADS = 3
# Thresholds in full poll intervals without a load. One is tolerated because the next load may be in progress.
LATE_POLLS, STOPPED_POLLS = 2, 6


def poll_interval_minutes() -> Column:
    """Return the poll interval in minutes for the row's `feed`."""
    pairs = ((feed.name, feed.poll_interval // MINUTE) for feed in FEEDS)
    return F.create_map(*(F.lit(item) for pair in pairs for item in pair))[
        F.col("feed")
    ]


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Report how many polls each feed of each system is behind, and whether it is fresh, late or stopped.

    A single stopped feed silently blocks its system's freshness gate, leaving the marts stale.
    Freshness is evaluated at as_of (UTC), and later loads are ignored. Pass the current time to detect an outage
    of all systems. Defaults to the latest load time across systems, which suits a copy of the tables.
    """
    loads = Inputs(spark, data_dir).loads()
    reference_time = as_of or loads.agg(F.max("loaded_at")).first()[0]
    cutoff = F.lit(reference_time and reference_time.isoformat()).cast("timestamp_ntz")
    eligible_loaded_at = F.when(F.col("loaded_at") <= cutoff, F.col("loaded_at"))
    last_load_aggs = (
        F.max(F.when(F.col("feed") == feed.name, eligible_loaded_at)).alias(feed.name)
        for feed in FEEDS
    )
    last_loads = (
        loads.groupBy("system_id")
        .agg(*last_load_aggs)
        .unpivot("system_id", None, "feed", "last_loaded_at")
    )

    polls_behind = F.floor(
        units_between(F.col("last_loaded_at"), cutoff, MINUTE) / poll_interval_minutes()
    )
    freshness = (
        F.when(polls_behind.isNull(), "never_loaded")
        .when(polls_behind >= STOPPED_POLLS, "stopped")
        .when(polls_behind >= LATE_POLLS, "late")
        .otherwise("fresh")
    )
    return last_loads.withColumns(
        {"polls_behind": polls_behind, "freshness": freshness}
    )


def missed_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each feed's poll schedule where nothing was loaded. Missed polls are never backfilled."""
    slot_minutes = poll_interval_minutes()
    scheduled_minute = time_bucket_index(F.col("logical_date"), MINUTE)
    loads = Inputs(spark, data_dir).loads().dropna(subset="logical_date")
    covered_slots = loads.select(
        "feed", "system_id", F.floor(scheduled_minute / slot_minutes).alias("slot")
    ).distinct()

    # Deduplication leaves at most 96 slots per day in each window partition, however often the feed was polled.
    next_covered = F.lead("slot").over(
        Window.partitionBy("feed", "system_id").orderBy("slot")
    )
    start = F.col("slot") + 1
    end = F.col("next_covered")
    gaps = covered_slots.withColumn("next_covered", next_covered).filter(start < end)
    return gaps.select(
        "feed",
        "system_id",
        time_bucket_start(start * slot_minutes, MINUTE).alias("gap_start"),
        time_bucket_start(end * slot_minutes, MINUTE).alias("gap_end"),
        (end - start).alias("missed_polls"),
    )


def feed_load_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the delay in seconds from scheduled time to load time per feed, system and day."""
    group_keys = ["feed", "system_id", "due_date"]
    delay = F.col("delay")
    loads = Inputs(spark, data_dir).loads().dropna(subset=["logical_date", "loaded_at"])
    delays = loads.withColumns(
        {
            "due_date": to_date("logical_date"),
            "delay": seconds_between(F.col("logical_date"), F.col("loaded_at")),
        }
    )
    ranked = with_banded_ranks(
        delays.groupBy(*group_keys, "delay").count(),
        group_keys,
        "delay",
        band=F.floor(delay),
    )
    return ranked.groupBy(*group_keys).agg(
        F.sum("count").alias("loads"),
        F.sum(
            F.when(delay > POLL_RETRY_DELAY.total_seconds(), F.col("count")).otherwise(
                0
            )
        ).alias("late_loads"),
        percentile("delay", 50).alias("median_delay_s"),
        percentile("delay", 95).alias("p95_delay_s"),
        F.max(delay).alias("max_delay_s"),
    )


def poll_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls per system and feed that succeeded first time, succeeded on retry, failed or were duplicated."""
    is_loadable = F.col("reason").isNull()
    attempt_order = F.struct("fetched_at", "response_id")
    polls = (
        validate_responses(Inputs(spark, data_dir).responses())
        .groupBy("system_id", "feed", "logical_date")
        .agg(
            F.count("*").alias("tries"),
            F.count_if(is_loadable).alias("successes"),
            F.min_by(is_loadable, attempt_order).alias("first_succeeded"),
        )
    )
    successes = F.col("successes")
    first_succeeded = F.col("first_succeeded")
    return polls.groupBy("system_id", "feed").agg(
        F.count("*").alias("polls"),
        F.sum("tries").alias("tries"),
        F.count_if(first_succeeded).alias("ok_at_once"),
        F.count_if(~first_succeeded & (successes > 0)).alias("recovered"),
        F.count_if(successes == 0).alias("lost"),
        F.count_if(successes > 1).alias("duplicated"),
    )


def frozen_feed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when the status feed kept loading but its update timestamp did not change."""
    version_keys = ["system_id", "feed_last_updated_at"]
    documents = read_documents(
        Inputs(spark, data_dir).raw(STATUS), STATUS, ["feed_last_updated_at"]
    )
    first_loaded_at = F.min("loaded_at")
    last_loaded_at = F.max("loaded_at")
    periods = (
        documents.dropna(subset=["loaded_at", "feed_last_updated_at"])
        .groupBy(*version_keys)
        .agg(
            first_loaded_at.alias("first_loaded_at"),
            last_loaded_at.alias("last_loaded_at"),
            F.count_distinct("loaded_at").alias("loads"),
            units_between(first_loaded_at, last_loaded_at, SECOND).alias(
                "frozen_seconds"
            ),
        )
    )
    return periods.filter(
        (F.col("loads") >= MIN_FROZEN_LOADS)
        & (F.col("frozen_seconds") >= MIN_FROZEN_DURATION // SECOND)
    )
