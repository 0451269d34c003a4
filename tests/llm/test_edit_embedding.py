"""Test that fingerprint similarity tracks edit distance and that clusters match a brute-force comparison."""

import random
import time
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from feedmart.llm.edit_candidates import EditCandidates
from feedmart.llm.edit_distance import EditDistances
from feedmart.llm.edit_embedding import (
    EditEmbedding,
    _verify,
    cluster_by_edit_distance,
    is_within_edit_distance,
)
from feedmart.llm.jobs import edit_copy_classes, read_table
from tests.llm.corpus import brute_force_connected_components, documents, prose
from tests.tables import create_df, rows

EMBEDDING = EditEmbedding()


def add_typos(text: str, edits: int, seed: int) -> str:
    """Apply random single-character insertions, substitutions and deletions to the text."""
    rng = random.Random(seed)
    for _ in range(edits):
        pos, (inserted, num_deleted) = rng.randrange(len(text)), rng.choice(
            [("#", 0), ("#", 1), ("", 1)]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def close(left: str, right: str) -> bool:
    return is_within_edit_distance(
        left, right, max(8, len(left) // 20, len(right) // 20)
    )


def test_bounded_check_matches_full_edit_distance():
    rng = random.Random(1)
    texts = [
        "",
        *("".join(rng.choices("ab\U0001f6b2", k=rng.randrange(9))) for _ in range(50)),
    ]
    for left, right in product(texts, repeat=2):
        distance = edit_distance(left, right)
        assert [is_within_edit_distance(left, right, bound) for bound in range(7)] == [
            distance <= bound for bound in range(7)
        ]


def test_batched_check_applies_per_pair_bounds():
    large_alphabet = "".join(map(chr, range(0x4E00, 0x4E00 + 300)))
    for base_text in ("ab" * 30, prose(1, 100)[:300], large_alphabet):
        texts = [
            "",
            *(add_typos(base_text, edits, edits) for edits in (0, 1, 2, 9, 20, 35)),
        ]
        distances = EditDistances(texts)
        all_indices = np.arange(len(texts))
        for i, text in enumerate(texts):
            exact = np.array([edit_distance(text, other) for other in texts])
            for bounds in (exact, np.maximum(exact - 1, 0), exact[::-1]):
                assert (
                    distances.within(i, all_indices, bounds).tolist()
                    == (exact <= bounds).tolist()
                )


def test_rejects_candidates_just_beyond_bound_in_under_a_millisecond_per_pair():
    base_text = prose(1, 1000)[:2400]
    verify_pairs = _verify(
        EditCandidates(8, 5),
        [add_typos(base_text, 85, seed).encode() for seed in range(220)],
    )
    start_time = time.thread_time()
    assert not any(verify_pairs(i, np.arange(20, 220)).any() for i in range(20))
    assert (time.thread_time() - start_time) / (20 * 200) < 0.0007


def test_fingerprints_are_independent_of_batching():
    texts = ["", "a", "\U0001f6b2", *(prose(seed, 3 * seed) for seed in range(40))]
    assert (
        EMBEDDING.embed(texts)
        == np.concatenate([EMBEDDING.embed([text]) for text in texts])
    ).all()


def test_similarity_decreases_with_edit_count():
    texts = [prose(seed, 400) for seed in range(60)]
    variants = [
        [add_typos(text, edits, seed) for seed, text in enumerate(texts)]
        for edits in (0, 1, 8, 200)
    ]
    baseline = EMBEDDING.embed(texts)
    identical, one_edit, few_edits, many_edits, unrelated = (
        (baseline == EMBEDDING.embed(batch)).mean()
        for batch in [*variants, texts[::-1]]
    )
    assert (
        identical == 1 > one_edit > 0.93 > few_edits > 0.6 > many_edits > unrelated
        and unrelated < 0.12
    )


def test_fingerprint_covers_end_of_text_at_any_length(spark):
    pairs = [
        tuple(prose(1, 2 * words) + prose(seed, words) for seed in (2, 3))
        for words in (30, 900, 9000)
    ]
    left, right = (EMBEDDING.fingerprint(F.col(name)) for name in ("one", "other"))
    similarities = rows(
        create_df(spark, pairs, "one string, other string").select(
            EMBEDDING.likeness(left, right)
        )
    )
    assert all(0.55 < similarity < 0.82 for (similarity,) in similarities)


def test_clusters_match_brute_force(spark):
    texts = [
        add_typos(prose(seed, 300), edits, seed + edits)
        for seed in range(12)
        for edits in (0, 0, 1, 2, 4, 9, 30)
    ]
    texts_by_id = dict(enumerate(texts))
    expected = brute_force_connected_components(
        texts_by_id, lambda left, right: is_within_edit_distance(left, right, 4)
    )
    clusters_df = cluster_by_edit_distance(
        documents(spark, list(texts_by_id.items())), EMBEDDING, max_edits=4
    )
    assert (
        dict(rows(clusters_df, "doc_id", "component_id")) == expected
        and len(set(expected.values())) == 36
    )


def test_finds_short_near_duplicates_at_max_edit_distance(spark):
    texts = ["", "ab" * 90, "ab" * 86 + "12345678"]
    for length in (
        9,
        12,
        20,
        26,
        27,
        35,
        60,
        110,
        151,
        152,
        159,
        160,
        168,
        205,
        300,
        500,
    ):
        text = prose(length, 200)[:length]
        texts += [
            text,
            add_typos(text, 8, length),
            f"Update: {text}",
            text[8:],
            f"{text} (updated)",
        ]
    texts_by_id = dict(enumerate(texts))
    expected = brute_force_connected_components(
        texts_by_id, lambda left, right: is_within_edit_distance(left, right, 8)
    )
    clusters_df = cluster_by_edit_distance(
        documents(spark, list(texts_by_id.items())), EMBEDDING, max_edits=8
    )
    assert dict(rows(clusters_df, "doc_id", "component_id")) == expected


def test_job_limits_edit_distance_to_five_percent_of_longer_text(spark, data):
    texts, expected = [], []
    for seed, (length, extra_edits, replacement) in enumerate(
        product((100, 180, 557, 1350, 20_000), (0, 1), ("#", ""))
    ):
        text, edits = prose(seed, length)[:length], max(8, length // 20) + extra_edits
        # Space the synthetic edits evenly to change as many n-grams as possible.
        edit_positions = {
            length * (2 * edit + 1) // (2 * edits) for edit in range(edits)
        }
        expected += [len(texts), len(texts) + extra_edits]
        texts += [
            text,
            "".join(
                replacement if pos in edit_positions else char
                for pos, char in enumerate(text)
            ),
        ]
    documents(spark, list(enumerate(texts))).write.parquet(f"{data}/documents.parquet")
    assert dict(rows(edit_copy_classes(spark, data), "doc_id", "component_id")) == dict(
        enumerate(expected)
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    clusters = rows(
        cluster_by_edit_distance(odd_docs, EMBEDDING, max_edits=2),
        "doc_id",
        "component_id",
        "fingerprint",
    )
    assert [component_id for _, component_id, _ in clusters] == [
        -8,
        -8,
        1,
        1,
        3,
        4,
        5,
        6,
        6,
        None,
    ]
    assert (
        clusters[2][2] == bytes(128)
        and len({fingerprint for _, _, fingerprint in clusters}) == 7
    )
    assert rows(cluster_by_edit_distance(no_docs, EMBEDDING)) == []


def test_job_clusters_all_exact_duplicates_without_false_positives(spark, sample):
    texts = dict(rows(read_table(spark, sample, "documents"), "doc_id", "text"))
    clusters = dict(rows(edit_copy_classes(spark, sample), "doc_id", "component_id"))
    assert clusters.keys() == texts.keys()
    assert (
        len({(text, clusters[doc_id]) for doc_id, text in texts.items()})
        == len(set(texts.values()))
        < len(texts)
    )
    for doc_id, component_id in clusters.items():
        members = (
            texts[other_id]
            for other_id in clusters
            if other_id != doc_id and clusters[other_id] == component_id
        )
        assert doc_id == component_id or any(
            close(texts[doc_id], member) for member in members
        )
