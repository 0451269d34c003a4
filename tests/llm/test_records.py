"""Tests that token IDs match the reference tokenizer and round-trip through binary records."""

import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from feedmart.llm.checksums import crc32c
from feedmart.llm.jobs import token_records
from feedmart.llm.records import (
    fetch_records,
    read_index,
    read_records,
    read_shuffled,
    write_records,
)
from feedmart.llm.tokens import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, get_tokenizer_path
from tests.tables import sort_rows, rows


def encode_reference_token_ids(
    texts: list, end_id: int = 1, name: str = "word_bpe_49k.json"
) -> list[bytes]:
    encodings = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


def bitwise_crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, get_tokenizer_path(), end_id=1)


@pytest.fixture(scope="module")
def written(spark, encoder, tmp_path_factory):
    """Write records across several shards and return the output directory and source texts."""
    session = spark.newSession()
    records_dir = str(tmp_path_factory.mktemp("records") / "with space")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [prose(seed, seed) for seed in range(60)]
    write_records(documents(session, list(enumerate(texts))), records_dir, encoder)
    return records_dir, texts


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(spark, name):
    rng = random.Random(1)
    parts = [
        *"aZ9 .,!?'\t\n\x0b\x1c\x85  ́ßİΣéÀǅ漢\U0001f6b2",
        "'s",
        "'LL",
        "The",
        "<|endoftext|>",
    ]
    texts = [text or "" for _, text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(parts, k=12)) for _ in range(3000)
    ]
    assert Encoder(spark, get_tokenizer_path(name), 1).encode(
        pa.array(texts)
    ) == encode_reference_token_ids(texts, name=name)


def test_crc32c_matches_bitwise_reference():
    messages = [
        b"123456789",
        *(
            random.Random(size).randbytes(size)
            for size in (0, 1, 3, 63, 64, 65, 128, 5000)
        ),
    ]
    assert crc32c(messages).tolist() == [0xE3069283, *map(bitwise_crc32c, messages[1:])]


def test_shards_contain_framed_records_in_doc_id_order(written):
    def pack_masked_crc(message: bytes) -> bytes:
        crc = bitwise_crc32c(message)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    def frame_record(ids: bytes) -> bytes:
        payload = np.frombuffer(ids, "<u4").astype("<u2").tobytes()
        length = struct.pack("<Q", len(payload))
        return length + pack_masked_crc(length) + payload + pack_masked_crc(payload)

    records_dir, texts = written
    shards = sorted(Path(records_dir).glob("*.records"))
    assert len(shards) > 1 and b"".join(map(Path.read_bytes, shards)) == b"".join(
        map(frame_record, encode_reference_token_ids(texts))
    )


def test_index_supports_shuffled_reads_and_point_lookups(spark, written):
    records_dir, texts = written
    reads = (read_shuffled(spark, records_dir, seed).collect() for seed in (1, 1, 2))
    first, same_seed, other_seed = (
        [(row.doc_id, row.ids) for row in records] for records in reads
    )
    assert (
        first == same_seed != other_seed
        and sorted(first) == list(enumerate(encode_reference_token_ids(texts))) != first
    )
    assert rows(
        fetch_records(
            read_index(spark, records_dir).filter("doc_id = 41"), records_dir
        ),
        "ids",
    ) == [(dict(first)[41],)]


def test_edge_case_rows_and_32_bit_token_ids_round_trip(spark, odd_docs, tmp_path):
    write_records(
        odd_docs, str(tmp_path), Encoder(spark, get_tokenizer_path(), end_id=70_000)
    )
    records = rows(read_records(spark, str(tmp_path)), "start", "doc_id", "ids")
    doc_ids, texts = zip(*EDGE_CASE_TEXTS)
    assert sort_rows(row[1:] for row in records) == sort_rows(
        zip(doc_ids, encode_reference_token_ids(texts, 70_000))
    )
    assert [doc_id for _, doc_id, _ in records] == [None, -8, -8, 1, 2, 3, 4, 5, 6, 7]


def test_empty_table_produces_no_records(spark, no_docs, encoder, tmp_path):
    write_records(no_docs, str(tmp_path), encoder)
    assert rows(read_records(spark, str(tmp_path))) == []


@pytest.mark.parametrize("place", [0, 13, -1])
def test_read_raises_on_corrupt_record(spark, encoder, tmp_path, place):
    write_records(documents(spark, [(1, "some words")]), str(tmp_path), encoder)
    [shard] = tmp_path.glob("*.records")
    # Flip one bit to deliberately corrupt the record.
    content = bytearray(shard.read_bytes())
    content[place] ^= 1
    shard.write_bytes(content)
    with pytest.raises(Exception, match="is damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_token_records_reports_offset_and_checksum_per_document(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id")
    encoded_docs = encode_reference_token_ids(table["text"].to_pylist())
    counts = [len(ids) // 4 for ids in encoded_docs]
    expected = zip(
        table["doc_id"].to_pylist(),
        np.cumsum([0, *counts]).tolist(),
        counts,
        map(zlib.crc32, encoded_docs),
    )
    assert rows(token_records(spark, sample)) == list(expected)
