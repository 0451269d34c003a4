"""Tests that each pipeline stage handles the rows it targets and leaves the others unchanged."""

import zlib
from collections import Counter

import pytest

from corpus_pipeline import STAGES, pack_sequences, run_pipeline
from feedmart.llm.frames import stored
from feedmart.llm.packing import assemble_sequences
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.llm.test_classifiers import insulting
from tests.llm.test_packing import count_packed_sequences
from tests.llm.test_records import encode_reference_token_ids
from tests.tables import create_df, rows


def write_corpus_dir(spark, data_dir: str, texts: list[str], toxic: int) -> str:
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, 1, int(doc_id < toxic)) for doc_id in range(len(texts))]
    create_df(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir


def test_each_stage_applies_expected_changes(spark, data):
    write_corpus_dir(
        spark,
        data,
        [*map(insulting, range(40)), *map(prose, range(100, 300))],
        toxic=40,
    )
    clean_rows = [
        (doc_id, prose(doc_id), f"source {doc_id % 3}") for doc_id in range(1000, 1090)
    ]
    # The password is made up for this test.
    dirty_rows = [
        (20, insulting(700)),
        (2000, f"{prose(1000)} More."),
        (22, "Use password=made-up here."),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *clean_rows, *dirty_rows])
    )
    stage_dfs = [docs_df]
    for _, stage in STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], data)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    original, non_toxic, deduplicated, redacted, mixed = (
        Counter(rows(df)) for df in stage_dfs[:-1]
    )

    assert not non_toxic - original and [row[0] for row in original - non_toxic] == [20]
    assert not deduplicated - non_toxic and [
        row[0] for row in non_toxic - deduplicated
    ] == [-8, 7, 2000]
    assert [row[:5] for row in redacted - deduplicated] == [
        (22, "Use password=<secret> here.", None, None, 27)
    ]
    assert (
        redacted.total() == deduplicated.total()
        and mixed.keys() <= redacted.keys()
        and max(mixed.values()) == 2
    )
    first_piece_counts = Counter(
        doc_id for (doc_id,) in rows(stage_dfs[-1].filter("piece = 0"), "doc_id")
    )
    assert first_piece_counts == Counter(row[0] for row in mixed.elements())
    token_count = sum(length for (length,) in rows(stage_dfs[-1], "length"))
    assert count_packed_sequences(stage_dfs[-1], 2048) == pytest.approx(
        token_count / 2048 + 1, abs=1
    )


def test_pack_sequences_returns_token_ids_for_every_row(spark):
    input_rows = [*EDGE_CASE_TEXTS, (6, prose(60)), (None, prose(61))]
    packed_df = stored(pack_sequences(spark, documents(spark, input_rows), ""))
    expected = Counter()
    for doc_id, text in input_rows:
        (ids,) = encode_reference_token_ids([text], end_id=0)
        expected.update(
            (doc_id, pos // 4, ids[pos : pos + 4 * 2048])
            for pos in range(0, len(ids), 4 * 2048)
        )
    assert Counter(rows(packed_df, "doc_id", "start", "ids")) == expected
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    for sequence_id, offset, ids, checksum in rows(
        packed_df, "sequence_id", "offset", "ids", "ids_crc32"
    ):
        assert (
            sequences[sequence_id].startswith(ids, 4 * offset)
            and zlib.crc32(ids) == checksum
        )


def test_empty_corpus_produces_empty_output(spark, data):
    packed_df = run_pipeline(spark, write_corpus_dir(spark, data, [], toxic=0))
    assert "sequence_id" in packed_df.columns and packed_df.isEmpty()
