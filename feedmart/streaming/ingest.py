"""Streaming ingestion jobs that append to tables with exactly-once semantics across restarts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import FEEDS, INFORMATION, STATION_KEYS, STATUS
from feedmart.functions.json_values import is_blank, is_single_json_value
from feedmart.functions.numbers import total
from feedmart.functions.times import to_date
from feedmart.plans.models.staging import STG_STATUS
from feedmart.session import cached, run_concurrently
from feedmart.sources.documents import ENTRIES_PATH, entry_count
from feedmart.sources.inputs import Inputs
from feedmart.sources.landing import write_landing_files, landed_files
from feedmart.sources.raw_tables import RawTable
from feedmart.sources.responses import (
    select_accepted_responses,
    get_quarantine_table,
    rejected,
    validate_responses,
)
from feedmart.sources.warehouse import PartitionLayout, Warehouse
from feedmart.streaming.sinks import append_available_batches, process_available_batches

HISTORY = "status_history"
REJECTED_ENTRIES = "rejected_status_entries"
FILE_LOG_SCHEMA = "response_id bigint, system_id bigint, file_bytes bigint, loaded boolean, file_path string"


def stream_load_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load incoming responses into each feed's raw table, and return loaded and rejected counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw_tables = [RawTable(warehouse, feed) for feed in FEEDS]
    quarantine_table = get_quarantine_table(warehouse, "rejected_responses")

    def load_batch(responses_df: DataFrame, batch_id: int) -> None:
        # Each write rescans the compressed files. Caching would hold every body in the batch uncompressed.
        validated_df = validate_responses(responses_df)
        load_tasks = [
            partial(
                table.load,
                select_accepted_responses(validated_df).filter(
                    F.col("feed") == table.feed.name
                ),
                f"stream-{batch_id}",
            )
            for table in raw_tables
        ]
        run_concurrently(
            spark,
            *load_tasks,
            partial(quarantine_table.append, rejected(validated_df), batch_id),
        )

    process_available_batches(
        Inputs(spark, data_dir, streaming=True).responses(),
        warehouse,
        "load_responses",
        load_batch,
    )

    stored_df = reduce(
        DataFrame.union,
        (
            table.read().withColumn("feed", F.lit(table.feed.name))
            for table in raw_tables
        ),
    )
    rejected_df = quarantine_table.expose().select("feed", "system_id", "reason")
    is_loaded = F.col("reason").isNull()
    return (
        stored_df.filter(F.col("load_id").startswith("stream-"))
        .select(
            "feed",
            "system_id",
            "logical_date",
            F.col("raw_json").isNull().alias("no_document"),
        )
        .unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("feed", "system_id")
        .agg(
            F.count_if(is_loaded).alias("loaded"),
            F.count_if(~is_loaded).alias("rejected"),
            F.count_if("no_document").alias("null_documents"),
            F.max("logical_date").alias("last_logical_date"),
        )
    )


def load_landed_json_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write fetched station lists to the landing directory as JSON files, then load the unprocessed files."""
    warehouse = Warehouse(spark, warehouse_dir)
    has_station_list = (
        (F.col("feed") == INFORMATION.name)
        & (F.col("http_status") == 200)
        & ~is_blank(F.col("body"))
    )
    landing_dir = warehouse.path(f"landing/{INFORMATION.name}")
    write_landing_files(
        Inputs(spark, data_dir).responses().filter(has_station_list), landing_dir
    )
    return load_landing_folder(warehouse, landing_dir)


def load_landing_folder(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Append each new station-list file that is valid JSON to the raw table, and log every file.

    Returns the file log, with the entry count and first station name of each stored document.
    """
    raw_table = RawTable(warehouse, INFORMATION)
    log_table = warehouse.table(
        "landed_files", FILE_LOG_SCHEMA, PartitionLayout("loaded")
    )

    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "loaded": is_single_json_value(F.col("body")),
            "file_bytes": F.octet_length("body").cast("bigint"),
            "logical_date": F.lit(None).cast("timestamp_ntz"),
        }
        with cached(
            files_df.withColumns(metadata_columns).withColumnRenamed("body", "raw_json")
        ) as validated_df:
            raw_table.load(validated_df.filter("loaded"), f"files-{batch_id}")
            log_table.append(validated_df, batch_id)

    process_available_batches(
        landed_files(warehouse.spark, landing_dir),
        warehouse,
        "landed_files",
        load_batch,
    )

    stored_df = raw_table.read().filter(F.col("load_id").startswith("files-"))
    first_station_name = F.try_variant_get(
        "raw_json", f"$.{ENTRIES_PATH}[0].name", "string"
    )
    documents_df = stored_df.select(
        "response_id",
        entry_count().alias("entry_count"),
        first_station_name.alias("first_station_name"),
    )
    return (
        log_table.expose().drop("file_path").join(documents_df, "response_id", "left")
    )


def stream_status_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten incoming status documents into a typed history table, quarantining entries without a station id.

    status_history and rejected_status_entries are two partitions of one sink, so each batch is parsed
    once and committed to both atomically. Returns summary counts per system and load date.
    """
    entries_df = STG_STATUS.stage(
        Inputs(spark, data_dir, streaming=True).raw(STATUS), strict=False
    )
    has_station_id = F.col("station_id").isNotNull()
    partition_columns = {
        "target": F.when(has_station_id, HISTORY).otherwise(REJECTED_ENTRIES),
        "load_date": to_date("loaded_at"),
    }
    stored_df = append_available_batches(
        entries_df.withColumns(partition_columns),
        Warehouse(spark, warehouse_dir),
        "staged_status",
        partition_columns,
    )
    for view_name in (HISTORY, REJECTED_ENTRIES):
        stored_df.filter(F.col("target") == view_name).drop(
            "target"
        ).createOrReplaceTempView(view_name)
    return stored_df.groupBy("system_id", "load_date").agg(
        F.count_if(has_station_id).alias("staged"),
        F.count_if(~has_station_id).alias("rejected"),
        F.count_distinct("station_id").alias("stations"),
        F.count_if(has_station_id & F.col("is_renting")).alias("renting_entries"),
        total(F.when(has_station_id, F.col("num_bikes_available"))).alias(
            "bikes_total"
        ),
    )


def stream_distinct_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate station reports and append each once, regardless of how often or how late duplicates arrive.

    A watermark would let an old report be emitted again, so all seen reports stay in the state store.
    Each batch costs one lookup per report, regardless of history size.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    fields = [
        "station_id",
        "last_reported_at",
        "num_bikes_available",
        "num_docks_available",
    ]
    entries_df = (
        Inputs(spark, data_dir, streaming=True)
        .status(*fields)
        .dropna(subset=[*STATION_KEYS, "last_reported_at"])
    )
    # dropDuplicates would send every copy of a report to one task; an aggregate merges them before the shuffle.
    # current_timestamp is fixed per batch, even on replay, so a report is new if its min and max batch_time match.
    grouped_reports = entries_df.withColumn(
        "batch_time", F.current_timestamp()
    ).groupBy("system_id", *fields)
    new_reports_df = (
        grouped_reports.agg((F.min("batch_time") == F.max("batch_time")).alias("new"))
        .filter("new")
        .drop("new")
    )
    layout = PartitionLayout("report_year", "year(last_reported_at)", regroup=False)
    table = warehouse.table("distinct_reports", new_reports_df.schema, layout)
    process_available_batches(
        new_reports_df, warehouse, "distinct_reports", table.append, "update"
    )
    return table.expose()
