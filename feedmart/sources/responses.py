"""Validate fetched responses and split them into accepted and rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.json_values import is_blank, is_single_json_value
from feedmart.functions.times import parse_time_with_offset
from feedmart.sources.inputs import RAW_COLUMNS, RESPONSES_SCHEMA
from feedmart.sources.warehouse import Table, Warehouse, partition_by_date


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Add due_at (logical_date in UTC) and a rejection reason, which is null for valid responses.

    A response is valid if the fetch succeeded, its logical_date parses as a timestamp and its body is a
    single JSON value. A null or blank body is also valid and is loaded as a null document.
    """
    body = F.col("body")
    due_at = parse_time_with_offset(F.col("logical_date"))
    fetch_succeeded = F.coalesce(F.col("http_status").between(200, 399), F.lit(False))
    reason = (
        F.when(~fetch_succeeded, "fetch_failed")
        .when(due_at.isNull(), "bad_logical_date")
        .when(~is_single_json_value(body) & ~is_blank(body), "malformed_json")
    )
    # explode blocks predicate pushdown, so the body is validated once however many filters use the result.
    return responses_df.select(
        "*", due_at.alias("due_at"), F.explode(F.array(reason)).alias("reason")
    )


def select_accepted_responses(validated_df: DataFrame) -> DataFrame:
    """Return valid responses, with logical_date as a UTC timestamp and the body as raw_json (null if blank)."""
    raw_json = F.when(~is_blank(F.col("body")), F.col("body"))
    accepted_df = validated_df.filter(F.col("reason").isNull()).drop("reason")
    return accepted_df.withColumns(
        {"logical_date": F.col("due_at"), "raw_json": raw_json}
    ).drop("due_at", "body")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return invalid responses with their original columns and the rejection reason."""
    return validated_df.filter(F.col("reason").isNotNull()).drop("due_at")


def responses_to_raw_rows(responses_df: DataFrame) -> DataFrame:
    """Convert valid responses to raw table rows, using fetched_at as loaded_at."""
    accepted_df = select_accepted_responses(
        validate_responses(responses_df)
    ).withColumnRenamed("fetched_at", "loaded_at")
    return accepted_df.select("feed", *RAW_COLUMNS, "response_id")


def get_quarantine_table(warehouse: Warehouse, name: str) -> Table:
    """Return a quarantine table for rejected responses, partitioned by fetch date."""
    return warehouse.table(
        name,
        f"{RESPONSES_SCHEMA}, reason string",
        partition_by_date("fetch_date", "fetched_at"),
    )
