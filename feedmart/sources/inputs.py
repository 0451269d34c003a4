"""Batch and streaming readers for the input tables in a data directory, using explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmart.feeds import FEEDS, INFORMATION, STATUS, WEATHER, Feed
from feedmart.session import configure
from feedmart.sources import folders
from feedmart.sources.documents import read_documents, read_entries
from feedmart.sources.warehouse import create_empty_df

RAW_COLUMNS = ["system_id", "logical_date", "loaded_at", "raw_json"]
RAW_TEXT_SCHEMA = "system_id bigint, logical_date timestamp_ntz, loaded_at timestamp_ntz, raw_json string"
RAW_TABLE_SCHEMA = (
    "system_id bigint, logical_date timestamp_ntz, loaded_at timestamp_ntz, raw_json variant, "
    "response_id bigint, load_id string, load_date date"
)
SIGNALS_TABLE = "fresh_data_signals"
SIGNALS_SCHEMA = (
    "system_id bigint, documents bigint, loaded_at timestamp_ntz, load_id string"
)
RESPONSES_SCHEMA = (
    "response_id bigint, system_id bigint, feed string, logical_date string, try_number int, "
    "fetched_at timestamp_ntz, http_status int, body string"
)
RUNS_SCHEMA = (
    "run_id bigint, system_id bigint, started_at timestamp_ntz, run_state string"
)

FILE_STREAM_OPTIONS = {
    # Process a backlog in bounded micro-batches, each committed separately.
    "maxBytesPerTrigger": str(32 * 1024**3),
    # By default Spark skips files modified more than a week before the newest file.
    "maxFileAge": "36500d",
}


class Inputs:
    """Reader for a directory of <table>.parquet files or directories, or a warehouse populated by the load jobs."""

    def __init__(self, spark: SparkSession, data_dir: str, streaming: bool = False):
        self.spark = configure(spark)
        self.data_dir = str(data_dir).rstrip("/")
        self.streaming = streaming

    def raw(
        self, feed: Feed, where: Column | None = None, extra: Sequence[str] = ()
    ) -> DataFrame:
        """Read a feed's raw history, with one row per loaded document.

        `where` and `extra` may also reference response_id, load_date and `file` (Spark's file metadata column).
        Filters skip non-matching files and, in a warehouse, prune load_date partitions.
        """
        if self._holds(feed.raw_table):
            df = self._read(feed.raw_table, RAW_TABLE_SCHEMA).selectExpr(
                "*", "_metadata AS file"
            )
        else:
            derived_columns = (
                "CAST(NULL AS BIGINT) AS response_id",
                "CAST(loaded_at AS DATE) AS load_date",
            )
            source = self._read(f"{feed.raw_table}.parquet", RAW_TEXT_SCHEMA)
            df = source.selectExpr("*", "_metadata AS file", *derived_columns)
        return (df if where is None else df.filter(where)).selectExpr(
            *RAW_COLUMNS, *extra
        )

    def signals(self) -> DataFrame:
        """Read a warehouse's load completion signals: document counts per feed, load, system and load time."""
        signals_per_feed = (
            self._read(
                f"{SIGNALS_TABLE}/feed={feed.name}",
                SIGNALS_SCHEMA,
                optional=not self.streaming,
            ).selectExpr("*", f"'{feed.name}' AS feed")
            for feed in FEEDS
        )
        return reduce(DataFrame.union, signals_per_feed)

    def finished_loads(self) -> DataFrame:
        """Return `documents` counts by feed, system and loaded_at. In a warehouse, only signalled loads count."""
        if any(self._holds(feed.raw_table) for feed in FEEDS):
            return self.signals().drop("load_id")
        return self.loads().selectExpr(
            "system_id", "1L AS documents", "loaded_at", "feed"
        )

    def loads(self) -> DataFrame:
        """Return the feed, system and timestamps of every raw row without reading the JSON payloads."""
        loads_per_feed = (
            self.raw(feed).selectExpr(
                "system_id", "logical_date", "loaded_at", f"'{feed.name}' AS feed"
            )
            for feed in FEEDS
        )
        return reduce(DataFrame.union, loads_per_feed)

    def weather(self, *fields: str) -> DataFrame:
        """Read all weather rows with the requested fields."""
        return read_documents(self.raw(WEATHER), WEATHER, fields)

    def status(self, *fields: str) -> DataFrame:
        """Read all station status entries with the requested fields."""
        return read_entries(self.raw(STATUS), STATUS, fields)

    def information(self, *fields: str) -> DataFrame:
        """Read all station information entries with the requested fields."""
        return read_entries(self.raw(INFORMATION), INFORMATION, fields)

    def responses(self, optional: bool = False) -> DataFrame:
        """Read fetched responses awaiting ingestion, with one row per poll attempt."""
        return self._read("feed_responses.parquet", RESPONSES_SCHEMA, optional)

    def transform_runs(self) -> DataFrame:
        """Read the scheduler's log of previous mart rebuilds. A missing log is treated as empty."""
        return self._read("transform_runs.parquet", RUNS_SCHEMA, optional=True)

    def _holds(self, name: str) -> bool:
        return folders.exists(self.spark, f"{self.data_dir}/{name}")

    def _read(self, name: str, schema: str, optional: bool = False) -> DataFrame:
        if optional and not self._holds(name):
            return create_empty_df(self.spark, StructType.fromDDL(schema))
        if not self.streaming:
            # Only warehouse tables need partition discovery. Other inputs may be arbitrarily nested.
            reader = self.spark.read.schema(schema)
            return reader.parquet(
                f"{self.data_dir}/{name}", recursiveFileLookup=name.endswith(".parquet")
            )
        # A file stream requires a literal path to be a directory, but a glob can also match a single file.
        reader = self.spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS)
        return reader.parquet(f"{self.data_dir}/{{{name}}}", recursiveFileLookup=True)
