"""Landing zone that stores each fetched document as a separate JSON file."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.sources import folders
from feedmart.sources.inputs import FILE_STREAM_OPTIONS

_FILE_PATH_PATTERN = r"/system-(-?\d+)/response-(-?\d+)\.json$"


def write_landing_files(responses: DataFrame, landing_dir: str) -> None:
    """Write each response body, byte for byte, to system-<id>/response-<id>.json, skipping existing files.

    Spark's text writer would append a newline, so tasks write the files directly with `pyarrow.fs`. It supports
    shared mounts, HDFS, S3 and GCS, using credentials from the executor environment rather than the Hadoop
    configuration. Each file is written to a temporary path and renamed when complete, so task retries are idempotent.
    """
    uri = folders.to_arrow_uri(responses.sparkSession, landing_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, root), created_dirs = fs.FileSystem.from_uri(uri), set()
        for batch in batches:
            system_dirs = [
                f"{root}/system-{system_id}"
                for system_id in batch["system_id"].to_pylist()
            ]
            for system_dir in set(system_dirs) - created_dirs:
                file_system.create_dir(system_dir)
                created_dirs.add(system_dir)
            paths = [
                f"{system_dir}/response-{response_id}.json"
                for system_dir, response_id in zip(system_dirs, batch["response_id"])
            ]
            for system_dir, target_info, body in zip(
                system_dirs, file_system.get_file_info(paths), batch["body"]
            ):
                if not target_info.is_file:
                    with file_system.open_output_stream(
                        temp_path := f"{system_dir}/.{uuid.uuid4().hex}"
                    ) as file:
                        file.write(body.as_buffer())
                    file_system.move(temp_path, target_info.path)
            yield batch.select(["response_id"])

    landed_ids = responses.select("system_id", "response_id", "body").mapInArrow(
        write_files, "response_id bigint"
    )
    landed_ids.write.format("noop").mode("append").save()


def landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the landing directory as a stream with one row per file, including multiline files."""
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS)
    files = reader.text(
        f"{landing_dir}/system-*", wholetext=True, pathGlobFilter="response-*.json"
    )
    path = F.col("_metadata.file_path")
    return files.select(
        F.regexp_extract(path, _FILE_PATH_PATTERN, 2)
        .try_cast("bigint")
        .alias("response_id"),
        F.regexp_extract(path, _FILE_PATH_PATTERN, 1)
        .try_cast("bigint")
        .alias("system_id"),
        path.alias("file_path"),
        F.col("value").alias("body"),
    )
