"""Quarantine invalid input, so that it is retained for inspection without being loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import STATUS
from feedmart.functions.json_values import parse_document
from feedmart.session import run_concurrently
from feedmart.sources.documents import ENTRIES_PATH, read_entries
from feedmart.sources.inputs import Inputs
from feedmart.sources.responses import (
    select_accepted_responses,
    get_quarantine_table,
    rejected,
    validate_responses,
)
from feedmart.sources.warehouse import PartitionLayout, Warehouse, partition_by_system


def quarantine_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split pending responses into accepted and quarantine tables, and return the quarantined responses."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    quarantine = get_quarantine_table(warehouse, "quarantined_responses")
    # Each write rescans the compressed files, since caching would hold every response body uncompressed.
    validated = validate_responses(inputs.responses())
    run_concurrently(
        spark,
        lambda: quarantine.replace(rejected(validated)),
        lambda: warehouse.publish(
            "accepted_responses",
            select_accepted_responses(validated),
            PartitionLayout("feed", regroup=False),
        ),
    )
    body_bytes = F.octet_length("body").cast("bigint").alias("body_bytes")
    return quarantine.expose().select(
        "response_id",
        "system_id",
        "feed",
        "try_number",
        "fetched_at",
        "reason",
        body_bytes,
    )


def lenient_status_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage pending status responses, recording fields that cannot be cast in bad_fields instead of failing.

    Those fields become null and the rest of the entry remains usable. The entry's original JSON is written to
    the quarantined_status_entries table.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    field_names = [field.name for field in STATUS.entry_fields]
    accepted = select_accepted_responses(
        validate_responses(inputs.responses().filter(F.col("feed") == STATUS.name))
    )
    documents = accepted.withColumn("sent", F.expr(parse_document("raw_json")))

    def get_raw_value(path_in_entry: str, sql_type: str) -> Column:
        path = F.concat(
            F.lit(f"$.{ENTRIES_PATH}["), "entry_position", F.lit(f"]{path_in_entry}")
        )
        return F.try_variant_get("sent", path, sql_type)

    cast_failures = (
        F.when(
            F.col(name).isNull()
            & get_raw_value(f".{STATUS.field(name).path}", "string").isNotNull(),
            name,
        )
        for name in sorted(field_names)
    )
    entries = read_entries(documents, STATUS, field_names).withColumn(
        "bad_fields", F.concat_ws(",", *cast_failures)
    )
    entry_json = F.when(
        F.col("bad_fields") != "", F.to_json(get_raw_value("", "variant"))
    ).alias("entry_json")
    staged = entries.select(
        "response_id",
        "entry_position",
        "system_id",
        *field_names,
        "bad_fields",
        entry_json,
    )

    layout = PartitionLayout(
        "quality", "if(bad_fields = '', 'good', 'bad')", regroup=False
    )
    table = warehouse.table("lenient_status_entries", staged.schema, layout)
    table.replace(staged)
    warehouse.publish(
        "quarantined_status_entries", table.read(["bad"]), partition_by_system()
    )
    return table.expose().drop("entry_json")
