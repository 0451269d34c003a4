"""Store token ids as length-delimited binary records, with a separate offset index for shuffled reads.

A folder contains `shard-<n>.records` files and the Parquet table `index`. Documents are stored in ascending
doc_id order across the numbered shards. Each document is one record in TFRecord framing, all little-endian:

    uint64 length | uint32 masked CRC-32C of the length | payload | uint32 masked CRC-32C of the payload

The payload holds the token ids as uint16, or uint32 if the vocabulary exceeds 65,536 ids. Spark has no writer
for raw bytes, so tasks access the shards through `pyarrow.fs` (a shared mount, HDFS, S3 or GCS) using the
credentials in the executor's environment.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.checksums import masked_crc32c
from feedmart.llm.frames import text_or_empty
from feedmart.llm.texts import runs
from feedmart.llm.tokens import ID_TYPE, Encoder
from feedmart.operators.sizing import shuffle_tasks
from feedmart.sources import folders

INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, shard int, offset bigint, size bigint"
RECORD_SCHEMA = "doc_id bigint, start bigint, ids binary"

_PAYLOAD_SLICE = slice(8 + 4, -4)
_BYTES_PER_READ = 4 << 20


def write_records(docs: DataFrame, folder: str, encoder: Encoder) -> None:
    """Tokenize (doc_id, text) rows and write one shard per doc_id range. The folder must be new.

    Each text produces one record regardless of length; for null or empty text it holds only the end token id.
    Null doc_ids sort first, and duplicate doc_ids are ordered by text hash. Other columns are ignored.

    A shard is renamed to its final path only once complete, and task retries write identical bytes. The index is
    committed last, so a folder without one is incomplete. Empty input produces an empty index and no shards.
    """
    sort_keys = "doc_id", F.xxhash64("text")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    write_partition = partial(
        _write_shard, folders.to_arrow_uri(docs.sparkSession, folder), encoder
    )
    index = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's byte range and its global token offset `start` (the token count of all preceding records)."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    # Only one row per writer task, so the unpartitioned window and the broadcast stay small.
    shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    shard_offsets = shard_totals.select(
        "shard",
        (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("earlier"),
    )
    global_index = index.join(F.broadcast(shard_offsets), "shard").withColumn(
        "start", F.col("earlier") + F.col("start")
    )
    return global_index.select(*index.columns)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records as doc_id, start and `ids` (little-endian uint32). A corrupt record fails the job."""
    offset_bucket = F.floor(F.col("offset") / _BYTES_PER_READ)
    entries = read_index(spark, folder).repartition(
        shuffle_tasks(spark), "shard", offset_bucket
    )
    return fetch_records(entries.sortWithinPartitions("shard", "offset"), folder)


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read all records in a seeded random order. Only the index is shuffled; token ids are fetched by offset."""
    sort_keys = F.xxhash64(F.lit(seed), "start"), "start"
    entries = read_index(spark, folder).repartitionByRange(
        shuffle_tasks(spark), *sort_keys
    )
    return fetch_records(entries.sortWithinPartitions(*sort_keys), folder)


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the records referenced by the given `read_index` rows, preserving row order."""
    return entries.mapInArrow(
        partial(_fetch_batches, folders.to_arrow_uri(entries.sparkSession, folder)),
        RECORD_SCHEMA,
    )


def frame_records(payloads: list[bytes]) -> list[bytes]:
    """Wrap each payload in TFRecord framing: a length prefix and two checksums."""
    lengths = [len(payload).to_bytes(8, "little") for payload in payloads]
    return [
        b"".join(parts)
        for parts in zip(
            lengths, _compute_checksums(lengths), payloads, _compute_checksums(payloads)
        )
    ]


def _compute_checksums(messages: list[bytes]) -> list[bytes]:
    return [
        checksum.to_bytes(4, "little") for checksum in masked_crc32c(messages).tolist()
    ]


def _write_shard(
    uri: str, encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    file_system, root = fs.FileSystem.from_uri(uri)
    file_system.create_dir(root)
    shard = TaskContext.get().partitionId()
    temp_path = f"{root}/.{uuid.uuid4().hex}"
    storage_dtype = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
    tokens_written = 0
    with file_system.open_output_stream(temp_path) as file:
        for batch in chain([first_batch], batches):
            sequences = [
                np.frombuffer(ids, ID_TYPE) for ids in encoder.encode(batch["text"])
            ]
            records = frame_records(
                [ids.astype(storage_dtype).tobytes() for ids in sequences]
            )
            n_tokens, sizes = (
                np.array([len(item) for item in items], np.int64)
                for items in (sequences, records)
            )
            entries = {
                "doc_id": batch["doc_id"],
                "start": tokens_written + np.cumsum(n_tokens) - n_tokens,
                "n_tokens": n_tokens,
                "shard": np.full(len(records), shard, np.int32),
                "offset": file.tell() + np.cumsum(sizes) - sizes,
                "size": sizes,
            }
            file.write(b"".join(records))
            tokens_written += n_tokens.sum()
            yield pa.record_batch(entries)
    file_system.move(temp_path, _shard_path(root, shard))


def _fetch_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(uri)
    for entries in (
        batch[chunk]
        for batch in batches
        for chunk in runs(batch["size"].to_numpy(), _BYTES_PER_READ)
    ):
        n_tokens, shards, offsets, sizes = (
            entries[key].to_numpy() for key in ("n_tokens", "shard", "offset", "size")
        )
        ids = [b""] * len(entries)
        for shard, group in groupby(np.lexsort((offsets, shards)), shards.__getitem__):
            rows, path = list(group), _shard_path(root, shard)
            with file_system.open_input_file(path) as file:
                records = list(_read_ranges(file, offsets[rows], sizes[rows]))
            payloads = [record[_PAYLOAD_SLICE] for record in records]
            for row, record, payload, expected in zip(
                rows, records, payloads, frame_records(payloads)
            ):
                if record != expected:
                    raise ValueError(
                        f"The record at byte {offsets[row]} of {path} is damaged."
                    )
                ids[row] = (
                    np.frombuffer(payload, f"<u{len(payload) // n_tokens[row]}")
                    .astype(ID_TYPE)
                    .tobytes()
                )
        yield entries.select(["doc_id", "start"]).append_column(
            "ids", pa.array(ids, pa.binary())
        )


def _read_ranges(
    file: pa.NativeFile, offsets: np.ndarray, sizes: np.ndarray
) -> Iterator[bytes]:
    """Yield the bytes of each range, coalescing contiguous ranges into a single read."""
    ends = offsets + sizes
    for start, stop in pairwise(
        [0, *(np.flatnonzero(offsets[1:] != ends[:-1]) + 1), len(offsets)]
    ):
        base_offset = offsets[start]
        data = file.read_at(ends[stop - 1] - base_offset, base_offset)
        yield from (
            data[offsets[row] - base_offset : ends[row] - base_offset]
            for row in range(start, stop)
        )


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:06d}.records"
