"""The warehouse directory and the Parquet tables that jobs write to."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmart.session import default_setting, create_scratch_path
from feedmart.sources import folders

COMPRESSION = "zstd"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Maximum open files per task for unsorted writes. If a task has more partitions, Spark sorts the remaining rows.
MAX_OPEN_FILES = 64


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning and the sort order within its files.

    `column` is the partition column. It is either a table column or derived from `expression`, and must
    have low cardinality, such as a date. `regroup` rebalances rows so that each partition gets a few evenly
    sized files; disable it for large inputs that are already clustered by partition.
    """

    column: str
    expression: str | None = None
    sort_by: Sequence[str] = ()
    regroup: bool = True

    def value(self) -> Column:
        return F.expr(self.expression or self.column)

    def partition(self) -> Column:
        """Return the partition value as it appears in the directory name."""
        return F.coalesce(self.value().cast("string"), F.lit(NULL_PARTITION))


def partition_by_system(*sort_by: str) -> PartitionLayout:
    """Group systems into up to 256 partitions. Adjacent ids share a partition, so a small fleet has few files."""
    return PartitionLayout(
        "system_group", "pmod(system_id div 64, 256)", sort_by or ("system_id",)
    )


def partition_by_date(
    column: str, timestamp_column: str | None = None, regroup: bool = True
) -> PartitionLayout:
    """Partition by a date column, optionally derived from a timestamp column."""
    return PartitionLayout(
        column,
        timestamp_column and f"CAST({timestamp_column} AS DATE)",
        regroup=regroup,
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


@dataclass(frozen=True)
class Table:
    """A Parquet table updated at the partition level. Reads return no rows until the first write.

    Every write is a dynamic partition overwrite. Spark stages the new files and commits them once the
    whole job succeeds, so a failed write leaves the table unchanged, writes are idempotent, and
    unaffected partitions are not rewritten.
    """

    spark: SparkSession
    name: str
    path: str
    schema: StructType
    layout: PartitionLayout

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        existing = self.partitions()
        selected = existing if partitions is None else existing & set(partitions)
        if not selected:
            return create_empty_df(self.spark, self.schema)
        paths = (
            [self.path]
            if selected == existing
            else [self._folder(name) for name in sorted(selected)]
        )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def expose(self) -> DataFrame:
        """Read the table and register it as a temp view under its name."""
        df = self.read()
        df.createOrReplaceTempView(self.name)
        return df

    def partitions(self) -> set[str]:
        prefix = f"{self.layout.column}="
        names = folders.list_directory(self.spark, self.path)
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        return set(df.agg(F.collect_set(self.layout.partition())).first()[0])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self.replace_partitions(df, self.partitions())

    def replace_partitions(
        self, df: DataFrame, stale_partitions: Collection[str] = ()
    ) -> set[str]:
        """Overwrite the partitions present in `df` and return them. Truncate any `stale_partitions` not in `df`."""
        written_partitions = self._write(self._filed(df))
        for partition in (
            set(stale_partitions) & self.partitions()
        ) - written_partitions:
            self.read([]).drop(self.layout.column).write.mode("overwrite").parquet(
                self._folder(partition)
            )
        return written_partitions

    def replace_grouped(
        self, df: DataFrame, unclustered_df: DataFrame | None = None
    ) -> set[str]:
        """Overwrite partitions from a large input already clustered by partition, such as the table's own rows.

        `df` is not shuffled, and is sorted only if the layout has a sort order. Additional rows in
        `unclustered_df` are rebalanced according to the layout.
        """
        output_df = self._filed(df, grouped=True)
        if unclustered_df is not None:
            output_df = output_df.union(self._filed(unclustered_df))
        if self.layout.sort_by:
            return self._write(output_df)
        with default_setting(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
        ):
            return self._write(output_df, sort=False)

    def append(self, df: DataFrame, batch_id: int | Column) -> set[str]:
        """Append a batch idempotently and return the partitions written.

        Pass a column expression as `batch_id` to append several batches at once.
        """
        return self._write(self._filed(df, batch_id=F.lit(batch_id)), "batch_id")

    def append_missing(self, df: DataFrame) -> None:
        """Append rows missing from the table (EXCEPT ALL semantics), comparing only the partitions in `df`."""
        if self.partitions():
            df = df.select(*self.schema.names).exceptAll(
                self.read(self.partitions_of(df))
            )
        self.append(df, F.lit(uuid.uuid4().hex))

    def _filed(
        self, df: DataFrame, grouped: bool = False, **subpartitions: Column
    ) -> DataFrame:
        partition_column = self.layout.column
        df = df.select(*self.schema.names).withColumns(
            {partition_column: self.layout.value(), **subpartitions}
        )
        return (
            df.hint("rebalance", partition_column)
            if self.layout.regroup and not grouped
            else df
        )

    def _write(self, df: DataFrame, *subpartitions: str, sort: bool = True) -> set[str]:
        partition_column = self.layout.column
        observation = Observation()
        df = df.observe(
            observation, F.collect_set(self.layout.partition()).alias("partitions")
        )
        if sort:
            df = df.sortWithinPartitions(
                partition_column, *subpartitions, *self.layout.sort_by
            )
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path,
            mode="overwrite",
            partitionBy=[partition_column, *subpartitions],
            compression=COMPRESSION,
        )
        return set(observation.get["partitions"])

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.layout.column}={partition}"


@dataclass(frozen=True)
class AtomicTable:
    """A table that is overwritten atomically: readers see the old or the new version, even if a writer fails.

    Writes alternate between two directories. The next version is written to the inactive one and committed
    with a single marker file, _published/<version>.
    """

    spark: SparkSession
    name: str
    path: str
    schema: StructType

    def version(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        return folders.get_max_numeric_name(self.spark, f"{self.path}/_published")

    def read(self) -> DataFrame:
        if version := self.version():
            return self.spark.read.schema(self.schema).parquet(self._folder(version))
        return create_empty_df(self.spark, self.schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Publish `df` as the next version, register it as a temp view, and return it."""
        version = self.version() + 1
        df.select(*self.schema.names).write.parquet(
            self._folder(version), mode="overwrite", compression=COMPRESSION
        )
        folders.touch(self.spark, f"{self.path}/_published/{version}")
        return self.expose()

    def expose(self) -> DataFrame:
        """Read the table and register it as a temp view under its name."""
        published_df = self.read()
        published_df.createOrReplaceTempView(self.name)
        return published_df

    def _folder(self, version: int) -> str:
        return f"{self.path}/{'odd' if version % 2 else 'even'}_version"


class Warehouse:
    """Tables, models and streaming checkpoints stored under one root directory.

    If no root is given, a new directory in the shared scratch space is used, so the job starts with no state.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = folders.qualify_path(
            spark, str(root or create_scratch_path(spark, "warehouse"))
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_model_path(self, name: str) -> str:
        """Return the path for a model's next version, models/<name>/<number>. Earlier versions stay usable."""
        model_dir = self.path(f"models/{name}")
        return f"{model_dir}/{folders.get_max_numeric_name(self.spark, model_dir) + 1}"

    def table(
        self, name: str, schema: StructType | str, layout: PartitionLayout
    ) -> Table:
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return Table(self.spark, name, self.path(name), parsed_schema, layout)

    def atomic_table(self, name: str, schema: str) -> AtomicTable:
        return AtomicTable(
            self.spark, name, self.path(name), StructType.fromDDL(schema)
        )

    def publish(self, name: str, df: DataFrame, layout: PartitionLayout) -> DataFrame:
        """Overwrite a table with `df`, register it as a temp view, and return its contents."""
        table = self.table(name, df.schema, layout)
        table.replace(df)
        return table.expose()
