"""Test that MinHash near-duplicate clusters match a brute-force comparison."""

import random

import duckdb
import numpy as np
import pytest

from feedmart.llm.jobs import near_duplicate_classes
from feedmart.llm.linking import MAX_BLOCK_MEMBERS, deduplicate_by_cluster
from feedmart.llm.minhash import MinHash, near_duplicates
from feedmart.llm.statements import NEAR_DUPLICATE_CLASSES
from tests.llm.corpus import brute_force_connected_components, documents, prose
from tests.tables import rows


def make_number_text(start: int, stop: int) -> str:
    return " ".join(map(str, range(start, stop)))


def perturb_words(text: str, num_changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(5)}"
    return " ".join(words)


def shingle_set(text: str) -> set[tuple]:
    words = text.encode().lower().split()
    return (
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))}
        if words
        else set()
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shift, similarity", [(0, 1), (50, 0.8), (150, 0.5), (450, 0)])
def test_jaccard_estimate_corrects_for_hash_collisions(bits, shift, similarity):
    minhash = MinHash(shingle_words=1, bits=bits)
    estimates = []
    for start in range(0, 40_000, 1000):
        signatures = [
            minhash.sketch(make_number_text(i, i + 450).encode())[2]
            for i in (start, start + shift)
        ]
        assert len(signatures[0]) == 32 * bits
        estimates += minhash.estimator(signatures)(0, np.array([1])).tolist()
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.03)


@pytest.mark.parametrize("size", [20, 200])
def test_pairs_at_threshold_pass_lsh_banding_and_prefilter(size):
    minhash = MinHash(shingle_words=1, percent=85)
    for start in range(0, 1000 * size, size):
        left, right = (
            minhash.sketch(make_number_text(start, start + count).encode())
            for count in (size, size * 85 // 100)
        )
        assert (left[3] == right[3]).any() and minhash.screen([left[2], right[2]])(
            0, np.array([1])
        )


@pytest.mark.parametrize("block_members", [MAX_BLOCK_MEMBERS, 12])
def test_clusters_match_brute_force(spark, block_members):
    texts = [perturb_words(prose(1), seed % 7, seed) for seed in range(150)]
    texts += [prose(2)] * 100 + [
        f"{prose(3, 90)} {prose(seed, 12)}" for seed in range(10, 60)
    ]
    texts += [make_number_text(start, start + 100) for start in range(0, 150, 6)]
    texts += [make_number_text(1000, 1000 + words) for words in (102, 87)] + [
        make_number_text(2000, 2000 + words) for words in (102, 86)
    ]
    texts += ["One", "oNE\n", "one two", "ONE\ttwo", "É", "é", "a b", "a b", "", ""]
    texts_by_id = dict(zip(random.Random(1).sample(range(10_000), len(texts)), texts))
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts_by_id.items()}
    components = brute_force_connected_components(
        shingles, lambda a, b: bool(a) and 100 * len(a & b) >= 85 * len(a | b)
    )
    clusters_df = near_duplicates(
        documents(spark, list(texts_by_id.items())), MinHash(3, 85), block_members
    )
    assert rows(clusters_df) == sorted(
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in components.items()
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    clusters_df = near_duplicates(odd_docs, MinHash())
    representatives = [(doc_id, doc_id, True) for doc_id in (-8, -8, 1, 2, 3, 4, 5, 6)]
    assert rows(clusters_df, "doc_id", "component_id", "kept") == [
        *representatives,
        (7, 6, False),
        (None, None, True),
    ]
    assert rows(deduplicate_by_cluster(odd_docs, clusters_df)) == rows(
        odd_docs.filter("doc_id IS DISTINCT FROM 7").distinct()
    )
    assert rows(near_duplicates(no_docs, MinHash())) == []


def test_job_matches_reference_query(spark, sample):
    expected = duckdb.read_parquet(f"{sample}/documents.parquet").query(
        "documents", NEAR_DUPLICATE_CLASSES
    )
    assert rows(near_duplicate_classes(spark, sample)) == sorted(expected.fetchall())
