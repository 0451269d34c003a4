"""Packing of documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Only the histogram of piece lengths is collected to the driver. The resulting packing plan has a numbered slot
for every piece, and tasks assign pieces to slots by ranking them within each length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.configurations import Configuration, plan_configurations
from feedmart.llm.frames import stored, uniform, text_or_empty
from feedmart.llm.tokens import ID_TYPE, Encoder
from feedmart.operators.sizing import shuffle_tasks

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PIECE_ARROW_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def split_into_pieces(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize each (doc_id, text) row and split it into pieces of `capacity` tokens. The last may be shorter.

    `start` is the piece's token offset in the document, and `ids` holds little-endian uint32 token ids. Null or
    empty text yields one piece containing only the end token. Rows with a null or duplicate doc_id are processed
    normally. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(partial(_encode_and_split, encoder, capacity), PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to (doc_id, piece, length, ...) rows, aiming to minimize the sequence count.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are assigned to slots in hash
    order, so the result does not depend on partitioning. Raises ValueError if a length is outside [1, capacity].
    """
    pieces = pieces.drop("sequence_id", "offset")
    keyed_pieces = pieces.select(
        "length", uniform("doc_id", "piece").alias("draw"), F.struct("*").alias("piece")
    )
    # Duplicate ids get the same sort key. Materialize a tiebreaker so task retries cannot swap their slots.
    keyed_pieces = stored(
        keyed_pieces.withColumn("serial", F.monotonically_increasing_id())
    )
    slot_runs = _build_slot_runs(
        plan_configurations(_compute_length_histogram(keyed_pieces, capacity))
    )
    slot_udf = F.arrow_udf(
        lambda lengths, ranks: _assign_slots(slot_runs, lengths, ranks),
        "sequence_id bigint, offset bigint",
    )
    return (
        _with_rank_per_length(keyed_pieces)
        .select("piece", slot_udf("length", "rank").alias("place"))
        .select("piece.*", "place.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and the ordered `doc_ids` and `offsets` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _encode_and_split(
    encoder: Encoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces = []
        for doc_id, encoded in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            for piece_idx, start in enumerate(
                range(0, len(encoded) // ID_TYPE.itemsize, capacity)
            ):
                ids = encoded[
                    start * ID_TYPE.itemsize : (start + capacity) * ID_TYPE.itemsize
                ]
                pieces.append(
                    (doc_id, piece_idx, start, len(ids) // ID_TYPE.itemsize, ids)
                )
        yield pa.RecordBatch.from_struct_array(pa.array(pieces, _PIECE_ARROW_TYPE))


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    length_col = F.col("length")
    for length, count in (
        pieces.groupBy(F.when(length_col.between(1, capacity), length_col).otherwise(0))
        .count()
        .collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}.")
    return histogram


def _with_rank_per_length(pieces: DataFrame) -> DataFrame:
    """Add a 0-based `rank` by `draw` within each length, using range buckets to avoid skew on common lengths."""
    bucketed = pieces.withColumn(
        "range", F.floor(F.col("draw") * shuffle_tasks(pieces.sparkSession))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("range")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "range")
        .count()
        .select("length", "range", preceding_count.alias("earlier"))
    )
    bucket_window = Window.partitionBy("length", "range").orderBy("draw", "serial")
    rank = F.col("earlier") + F.row_number().over(bucket_window) - 1
    return bucketed.join(bucket_offsets, ["length", "range"]).withColumn("rank", rank)


def _build_slot_runs(plan: Counter[Configuration]) -> np.ndarray:
    """Return (length, slot count, first sequence id, slots per sequence, offset) per configuration and length."""
    slot_runs, sequence_id = [], 0
    for configuration, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, slots_per_sequence in Counter(configuration).items():
            slot_runs.append(
                (
                    length,
                    num_sequences * slots_per_sequence,
                    sequence_id,
                    slots_per_sequence,
                    offset,
                )
            )
            offset += length * slots_per_sequence
        sequence_id += num_sequences
    return np.array(sorted(slot_runs), np.int64).reshape(-1, 5)


def _assign_slots(
    slot_runs: np.ndarray, piece_lengths: pa.Array, ranks: pa.Array
) -> pa.Array:
    lengths, slot_counts, first_sequence_ids, slots_per_sequence, offsets = (
        np.ascontiguousarray(slot_runs.T)
    )
    run_starts = np.cumsum(slot_counts) - slot_counts
    slots = (
        run_starts[np.searchsorted(lengths, piece_lengths.to_numpy())]
        + ranks.to_numpy()
    )
    run_idx = np.searchsorted(run_starts, slots, "right") - 1
    sequence_idx, slot_idx = np.divmod(
        slots - run_starts[run_idx], slots_per_sequence[run_idx]
    )
    assignments = [
        first_sequence_ids[run_idx] + sequence_idx,
        offsets[run_idx] + slot_idx * lengths[run_idx],
    ]
    return pa.StructArray.from_arrays(assignments, ["sequence_id", "offset"])
