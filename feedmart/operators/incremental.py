"""Idempotent incremental updates to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.sizing import broadcast_if_small
from feedmart.session import materialize
from feedmart.sources.warehouse import PartitionLayout, Table, Warehouse

_FILES_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp"


def upsert_if_newer(
    table: Table, changes: DataFrame, keys: Sequence[str], version: Column
) -> None:
    """Insert changes with a new key, and replace stored rows whose version is strictly lower.

    Both sides must have unique, non-null keys. The table's merge_action column records the last action applied
    to each row. Upserts are determined from keys and versions alone, and only their partitions are rewritten.
    When few changes match a stored key, unchanged rows are not shuffled and upserted rows are shuffled only once.
    """
    keys = list(keys)
    changes = materialize(changes.dropna(subset=keys), bulky=True)
    stored = table.read(table.partitions_of(changes)).select(
        *keys, version.alias("stored_version")
    )
    versions = changes.select(*keys, version.alias("version")).join(stored, keys)
    matched = materialize(
        versions.select(
            *keys, (F.col("version") > F.col("stored_version")).alias("newer")
        )
    )
    action = F.when(F.col("newer").isNull(), "inserted").when(F.col("newer"), "updated")
    classified = changes.join(broadcast_if_small(matched), keys, "left").withColumn(
        "merge_action", action
    )
    upserts = classified.dropna(subset="merge_action")
    updated_keys = broadcast_if_small(matched.filter("newer").select(*keys))
    table.replace_grouped(
        table.read(table.partitions_of(upserts)).join(updated_keys, keys, "anti"),
        upserts,
    )


class ProcessedFileLog:
    """Tracks the input files a job has merged, so later runs read only unmerged files, regardless of content."""

    def __init__(self, warehouse: Warehouse, name: str, files: DataFrame):
        """`files` must have Spark's file metadata in the `file` column. A rewritten file counts as new."""
        self._merged = warehouse.atomic_table(f"{name}_merged_files", _FILES_SCHEMA)
        self._present = materialize(
            files.select("file.*").select(*self._merged.schema.names).distinct()
        )

    def is_unmerged(self) -> Column:
        """Return a predicate on `file` that selects unmerged files.

        The collected path list is no larger than the file listing Spark already holds to plan a scan.
        """
        if not self._merged.version():
            return F.lit(True)
        [paths] = (
            self._present.subtract(self._merged.read())
            .agg(F.collect_list("file_path"))
            .first()
        )
        return F.col("file.file_path").isin(paths)

    def commit(self) -> None:
        """Mark the files present at the start as merged. If a run stops before this, its files are reprocessed."""
        self._merged.replace(self._present)


class DailySummary:
    """A date-partitioned summary updated from increments with the schema of `rows`, however late they arrive.

    `reduce` turns an increment into partial aggregates (sums, counts, min/max), which are stored under the
    increment's id. `summarise` then recomputes each affected date from all of its partial aggregates. Dates are
    never finalized and totals are never incremented in place, so an increment can be replayed at any time.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        layout: PartitionLayout,
        rows: DataFrame,
        reduce: Callable[[DataFrame], DataFrame],
        summarise: Callable[[DataFrame], DataFrame],
    ):
        self.reduce, self.summarise = reduce, summarise
        self.partials = warehouse.table(f"{name}_partials", reduce(rows).schema, layout)
        self.table = warehouse.table(
            name, summarise(self.partials.read([])).schema, layout
        )

    def absorb(self, increment: DataFrame, increment_id: int | Column) -> set[str]:
        """Apply an increment and return the dates whose partitions were rewritten."""
        dates = self.partials.append(self.reduce(increment), increment_id)
        if dates:
            self.table.replace_partitions(self.summarise(self.partials.read(dates)))
        return dates
