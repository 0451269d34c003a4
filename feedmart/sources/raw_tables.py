"""Append-only raw tables that store each full document in a variant column."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmart.feeds import WEATHER, Feed
from feedmart.functions.times import UTC_NOW_SQL, to_date, utc_now
from feedmart.sources import folders
from feedmart.sources.documents import as_text, as_variant
from feedmart.sources.inputs import RAW_COLUMNS, SIGNALS_TABLE, SIGNALS_SCHEMA
from feedmart.sources.warehouse import COMPRESSION, Warehouse, create_empty_df


class RawTable:
    """The raw catalog table for one feed in a warehouse, created if it does not exist.

    The table is partitioned by load id, so retrying a load is idempotent.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self.spark = warehouse.spark
        self.feed = feed
        self.path = warehouse.path(feed.raw_table)
        self.signals_path = warehouse.path(f"{SIGNALS_TABLE}/feed={feed.name}")
        database = (
            f"feedmart_{hashlib.sha256(warehouse.root.encode()).hexdigest()[:12]}"
        )
        self.name = f"{database}.{feed.raw_table}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{root}}",
            root=warehouse.root,
        )
        if not self.spark.catalog.tableExists(self.name):
            self._create()

    def _create(self) -> None:
        has_files = folders.exists(self.spark, self.path)
        default_clause = f"DEFAULT {UTC_NOW_SQL}" if self.feed is WEATHER else ""
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self.name} (
                system_id BIGINT, logical_date TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ {default_clause},
                raw_json VARIANT, response_id BIGINT, load_id STRING, load_date DATE
            ) USING parquet OPTIONS (compression '{COMPRESSION}')
            PARTITIONED BY (load_id, load_date) LOCATION {{location}}
            """,
            location=self.path,
        )
        if has_files:
            self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def signals(self) -> DataFrame:
        """Return the document count for each completed load, system and loaded_at."""
        if not folders.exists(self.spark, self.signals_path):
            return create_empty_df(self.spark, StructType.fromDDL(SIGNALS_SCHEMA))
        return self.spark.read.schema(SIGNALS_SCHEMA).parquet(self.signals_path)

    def load(self, documents_df: DataFrame, load_id: str) -> None:
        """Append documents with loaded_at set to the current UTC time."""
        self.append(documents_df.withColumn("loaded_at", utc_now()), load_id)

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append rows under load_id, then write a freshness signal for each system in the load.

        The signal is written last and serves as the commit marker. Completed loads are skipped.
        """
        signal_path = f"{self.signals_path}/load_id={load_id}"
        if not folders.exists(self.spark, f"{signal_path}/_SUCCESS"):
            signals_df = (
                self.store(df, load_id)
                .groupBy("system_id", "loaded_at")
                .agg(F.count("*").alias("documents"))
            )
            signals_df.write.parquet(signal_path, mode="overwrite")

    def store(self, df: DataFrame, load_id: str) -> DataFrame:
        """Append rows under load_id without writing a signal, and return all rows stored for that load.

        Retrying a partial load appends only the missing rows. Existing files are never rewritten, because a
        stream reading the table would process them as new input.
        """
        if not re.fullmatch(r"[\w-]+", load_id):
            raise ValueError(
                f"A load id may hold only letters, digits, _ and -, not {load_id!r}."
            )
        df = as_variant(df).select(*RAW_COLUMNS, "response_id")
        load_filter = F.col("load_id") == load_id
        if folders.exists(self.spark, f"{self.path}/load_id={load_id}"):
            self.spark.catalog.recoverPartitions(self.name)
            df = _exclude_stored_rows(
                df, self.read().filter(load_filter).select(*df.columns)
            )
        df.sparkSession.sql(
            f"INSERT INTO {self.name} PARTITION (load_id = '{load_id}', load_date) TABLE {{rows}}",
            rows=df.withColumn("load_date", to_date("loaded_at")),
        )
        return self.read().filter(load_filter)


def _exclude_stored_rows(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Drop rows that are already stored.

    Responses are matched on response_id, since loaded_at changes on each retry. Rows without an id are
    matched on their content.
    """
    has_null_id = F.col("response_id").isNull()
    null_id_df = as_variant(
        as_text(df.filter(has_null_id)).exceptAll(
            as_text(stored_df.filter(has_null_id))
        )
    )
    return null_id_df.unionByName(
        df.filter(~has_null_id).join(stored_df, "response_id", "anti")
    )
