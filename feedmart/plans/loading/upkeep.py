"""Deduplicate polls that retries and reruns have loaded into the raw history more than once."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import FEEDS, STATUS
from feedmart.functions.numbers import total
from feedmart.functions.times import to_date
from feedmart.operators.incremental import upsert_if_newer
from feedmart.operators.ranking import greatest_per_key, rank, resolve_duplicates
from feedmart.sources.documents import as_text
from feedmart.sources.inputs import RAW_TEXT_SCHEMA, Inputs
from feedmart.sources.responses import responses_to_raw_rows
from feedmart.sources.warehouse import Table, Warehouse, partition_by_date

SCHEDULE_KEY = ["system_id", "logical_date"]
POLL_KEY = ["feed", *SCHEDULE_KEY]
POLLS_SCHEMA = (
    f"feed string, {RAW_TEXT_SCHEMA}, response_id bigint, merge_action string"
)


def upsert_polls(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert pending responses into a table that holds only the latest document for each poll.

    If the table does not exist yet, it is first backfilled from the raw history.
    """
    inputs = Inputs(spark, data_dir)
    polls = Warehouse(spark, warehouse_dir).table(
        "polls", POLLS_SCHEMA, partition_by_date("due_date", "logical_date")
    )
    if not polls.partitions():
        feed_dfs = (
            as_text(inputs.raw(feed)).withColumn("feed", F.lit(feed.name))
            for feed in FEEDS
        )
        history = reduce(DataFrame.unionByName, feed_dfs).dropna(subset="logical_date")
        keep_latest = partial(
            greatest_per_key,
            keys=POLL_KEY,
            order=["loaded_at", "raw_json"],
            nulls_high=False,
        )
        backfill_defaults = {
            "response_id": F.lit(None).cast("bigint"),
            "merge_action": F.lit("kept"),
        }
        polls.replace_grouped(
            resolve_duplicates(history, POLL_KEY, keep_latest).withColumns(
                backfill_defaults
            )
        )
    merge_responses(polls, inputs.responses())
    return polls.expose().drop("raw_json")


def merge_responses(polls: Table, responses: DataFrame) -> None:
    """Upsert each poll's latest valid response, unless the stored document is at least as recent."""
    order_cols = ["loaded_at", "response_id"]
    latest = greatest_per_key(
        responses_to_raw_rows(responses),
        POLL_KEY,
        order_cols,
        carry=["raw_json"],
        nulls_high=False,
    )
    upsert_if_newer(polls, latest, POLL_KEY, rank(["loaded_at"], nulls_high=False))


def compact_raw_status(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: Collection[date] = (),
) -> DataFrame:
    """Deduplicate the status history into a table partitioned by load date, keeping the earliest of each duplicate.

    Duplicates share system_id, logical_date and raw_json. If `dates` is given, only those partitions are overwritten,
    using the load dates that share a poll with them. Returns before and after row counts per system and rewritten date.
    """
    inputs = Inputs(spark, data_dir)
    layout = partition_by_date("load_date", "loaded_at")
    table = Warehouse(spark, warehouse_dir).table(
        "station_status_compacted", RAW_TEXT_SCHEMA, layout
    )
    if dates:
        date_filter = F.col("load_date").isin(*dates)
        raw = inputs.raw(STATUS, date_filter)
        candidates = inputs.raw(
            STATUS, _build_duplicate_date_filter(inputs, date_filter)
        )
        table.replace_partitions(
            first_copies(candidates).filter(to_date("loaded_at").isin(*dates)),
            list(map(str, dates)),
        )
    else:
        raw = inputs.raw(STATUS)
        table.replace(first_copies(raw))
    table.expose()

    before = raw.select(
        "system_id", "loaded_at", F.lit(False).alias("kept"), F.lit(None).alias("bytes")
    )
    compacted = table.read(list(map(str, dates)) or None)
    after = compacted.select(
        "system_id", "loaded_at", F.lit(True), F.octet_length("raw_json")
    )
    return (
        before.union(after)
        .groupBy("system_id", to_date("loaded_at").alias("load_date"))
        .agg(
            F.count_if(~F.col("kept")).alias("rows_before"),
            F.count_if("kept").alias("rows_kept"),
            total("bytes").alias("bytes_kept"),
        )
    )


def first_copies(raw: DataFrame) -> DataFrame:
    """Deduplicate on system_id, logical_date and raw_json, keeping the earliest loaded row."""

    def keep_earliest(df: DataFrame) -> DataFrame:
        return df.groupBy(*SCHEDULE_KEY, "raw_json").agg(
            F.min("loaded_at").alias("loaded_at")
        )

    return resolve_duplicates(as_text(raw), SCHEDULE_KEY, keep_earliest)


def _build_duplicate_date_filter(inputs: Inputs, date_filter: Column) -> Column:
    """Build a filter for the load dates that may hold duplicates of the selected rows, without reading raw_json."""
    all_polls, selected_polls = (
        inputs.raw(STATUS, predicate).withColumn("poll", F.xxhash64(*SCHEDULE_KEY))
        for predicate in (None, date_filter)
    )
    [dates] = (
        all_polls.join(selected_polls, "poll", "semi")
        .agg(F.collect_set(to_date("loaded_at")))
        .first()
    )
    return F.col("load_date").isin(dates)
