"""Test that packing assigns each piece exactly once, leaves no gaps and uses a near-minimal number of sequences."""

import bisect
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedmart.llm.configurations import solve_fractional_packing, plan_configurations
from feedmart.llm.jobs import packed_pieces
from feedmart.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from feedmart.llm.tokens import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, get_tokenizer_path
from tests.llm.test_records import encode_reference_token_ids
from tests.tables import create_df, rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def count_packed_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = Counter()
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("pieces", [0, 1, 40, 5_000, 10**12])
def test_plan_matches_demand_with_near_minimal_sequence_count(pieces):
    lengths = np.arange(257)
    weights = np.exp(-lengths / 70) * (lengths > 0)
    demand = np.random.default_rng(1).multinomial(pieces, weights / weights.sum())
    plan = plan_configurations(demand)
    allocated = np.zeros_like(demand)
    for configuration, copies in plan.items():
        assert sum(configuration) <= 256 and copies > 0
        np.add.at(allocated, list(configuration), copies)
    assert (allocated == demand).all() and plan.total() <= math.ceil(
        1.002 * (demand @ lengths) / 256
    )


def test_linear_program_outperforms_best_fit_decreasing():
    # Best-fit decreasing needs 1100 sequences for this input.
    demand = np.bincount([51, 27, 26, 23, 23], minlength=101) * 600
    assert sum(
        solve_fractional_packing(demand, step=0.1, decay=0.1).values()
    ) == pytest.approx(900)
    assert plan_configurations(demand) == {(51, 26, 23): 600, (27, 27, 23, 23): 300}


def count_best_fit_decreasing_bins(demand: np.ndarray) -> int:
    """Return the number of sequences used by best-fit decreasing bin packing."""
    capacity, free_space = len(demand) - 1, []
    for length in np.repeat(np.arange(len(demand)), demand)[::-1].tolist():
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.mark.parametrize("seed", range(12))
def test_plan_without_short_pieces_is_no_worse_than_best_fit_decreasing(seed):
    rng = np.random.default_rng(seed)
    demand = np.zeros(257, np.int64)
    demand[rng.integers(30, 175, 8)] = rng.integers(100, 5_000, 8)
    plan = plan_configurations(demand)
    allocated = np.bincount(
        [length for configuration in plan.elements() for length in configuration],
        minlength=257,
    )
    assert (
        (allocated == demand).all()
        and max(map(sum, plan)) <= 256
        and plan.total() <= count_best_fit_decreasing_bins(demand)
    )


def test_handles_skewed_lengths_and_conflicting_column_names(spark):
    lengths = [3] * 3000 + [7] * 500 + [10] * 40 + [1] * 900
    input_df = create_df(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECES_SCHEMA,
    )
    pieces_df = input_df.selectExpr(
        "*", "'mine' AS draw", "'mine' AS rank", "'mine' AS place"
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert count_packed_sequences(packed_df, 10) == sum(lengths) / 10
    assert rows(packed_df) == rows(
        pack_pieces(pieces_df.repartition(5).selectExpr("*", "'mine' AS offset"), 10)
    )
    assert rows(packed_df, *pieces_df.columns) == rows(pieces_df)


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_df(spark, [(1, 0, length)], PIECES_SCHEMA), 10)


def test_preserves_token_ids_of_edge_case_rows_and_handles_empty_input(
    spark, odd_docs, no_docs
):
    encoder = Encoder(spark, get_tokenizer_path(), end_id=0)
    actual = Counter()
    for _, ids, doc_ids, offsets in rows(
        assemble_sequences(pack_pieces(split_into_pieces(odd_docs, encoder, 100), 100))
    ):
        ends = [*offsets[1:], 100]
        actual.update(
            (doc_id, ids[4 * start : 4 * end])
            for doc_id, start, end in zip(doc_ids, offsets, ends)
        )
    encoded_docs = zip(
        (doc_id for doc_id, _ in EDGE_CASE_TEXTS),
        encode_reference_token_ids([text for _, text in EDGE_CASE_TEXTS], end_id=0),
    )
    assert actual == Counter(
        (doc_id, ids[i : i + 400])
        for doc_id, ids in encoded_docs
        for i in range(0, len(ids), 400)
    )
    assert rows(pack_pieces(split_into_pieces(no_docs, encoder, 100), 100)) == []


def test_job_splits_only_long_documents_and_wastes_less_than_two_sequences(
    spark, sample
):
    table, expected = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id"), []
    for doc_id, ids in zip(
        table["doc_id"].to_pylist(),
        encode_reference_token_ids(table["text"].to_pylist(), end_id=0),
    ):
        chunks = [ids[i : i + 4 * 2048] for i in range(0, len(ids), 4 * 2048)]
        expected += [
            (doc_id, i, 2048 * i, len(chunk) // 4, zlib.crc32(chunk))
            for i, chunk in enumerate(chunks)
        ]
    packed_df = packed_pieces(spark, sample)
    assert (
        rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    assert (
        count_packed_sequences(packed_df, 2048)
        < sum(row[3] for row in expected) / 2048 + 2
    )
