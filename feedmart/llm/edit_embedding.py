"""Fingerprints from a randomised embedding of edit distance (Chakraborty, Goldenberg and Koucký, 2016).

A random walk scans the text. At each step it emits the current character, and a random bit that depends only on
the step and that character decides whether it advances. All texts share these bits, so after an edit two walks
diverge until they resynchronize. A small edit distance therefore maps to a small Hamming distance.

The fingerprint samples the output of a few walks. Each sample is a reservoir of size one, with a replacement
schedule that all texts also share. Sampling is thus uniform over a walk of any length and consistent across walks
of similar length. Each sample hashes the current and next characters to reduce collisions between unrelated texts.

A walk needs about k² steps to resynchronize after k edits. Its LSH bands therefore find only near-duplicates with
few edits relative to their length, so clustering also uses the blocking keys from `edit_candidates`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.edit_candidates import (
    EditCandidates,
    to_code_points,
    edit_distance_lower_bound,
    tallies,
)
from feedmart.llm.edit_distance import EditDistances
from feedmart.llm.frames import stored, text_or_empty
from feedmart.llm.linking import cluster_near_duplicates
from feedmart.llm.randomness import deterministic_random_ints
from feedmart.llm.texts import iter_chunks

_PERIOD = 1 << 16
_REPLACEMENTS_PER_SAMPLE = 64
# With fewer active walks than this, a Python loop is faster than vectorized NumPy calls.
_WALK_COUNT_THRESHOLD = 48
# Verification time is quadratic in a block's size in bytes, so blocks are capped at about 1 MB.
_BYTES_PER_MEMBER = 2_048


class EditEmbedding:
    """Embeds text as up to 8 walks of `samples` bytes each. Fingerprints are comparable only with identical settings."""

    def __init__(
        self, walks: int = 4, samples: int = 32, band_width: int = 8, seed: int = 0
    ):
        if not 1 <= walks <= 8 or samples % band_width:
            raise ValueError("Take 1 to 8 walks, and samples that fill whole bands.")
        self.walks = walks
        self.samples = samples
        self.band_width = band_width
        # Bit w of entry (step % _PERIOD + symbol) decides whether walk w advances.
        self._coins = np.tile(
            deterministic_random_ints(f"coins {seed}", _PERIOD, "u1"), 2
        )
        self._refills = _build_reservoir_schedule(walks * samples, seed)

    def fingerprint(self, text: Column) -> Column:
        """Return a deterministic binary fingerprint of the full text. Null and empty texts produce all zeros."""

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            rows = (
                row
                for chunk in iter_chunks(texts, 16 << 20)
                for row in self.embed(chunk.to_pylist())
            )
            return pa.array([row.tobytes() for row in rows], pa.binary())

        return F.arrow_udf(compute_fingerprints, "binary")(F.coalesce(text, F.lit("")))

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching fingerprint samples: 1 for identical texts, near 0 for unrelated ones."""
        positions = F.sequence(F.lit(1), F.lit(self.walks * self.samples))

        def count_matches(pair: Column) -> Column:
            return F.size(
                F.filter(
                    positions,
                    lambda pos: F.substring(pair[0], pos, 1)
                    == F.substring(pair[1], pos, 1),
                )
            )

        # Bind the pair as a lambda argument so each fingerprint is evaluated once rather than once per sample.
        return F.transform(F.array(F.array(left, right)), count_matches)[0] / (
            self.walks * self.samples
        )

    def bands(self, fingerprint: Column) -> Column:
        """Return an LSH key for each band of band_width consecutive samples within a walk."""
        starts = range(1, self.walks * self.samples + 1, self.band_width)
        return F.array(
            *(
                F.xxhash64(F.lit(pos), F.substring(fingerprint, pos, self.band_width))
                for pos in starts
            )
        )

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Run all walks in lockstep and return an array of shape (texts, walks, samples)."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        symbols = (code_points * np.uint32(0x9E3779B1) >> 16).astype(np.uint16)
        lengths = np.array([len(text) for text in texts], np.int64)
        rows = np.arange(len(texts) * self.walks)
        ends = np.repeat(np.cumsum(lengths), self.walks)
        positions = ends - np.repeat(lengths, self.walks)
        samples = np.zeros((len(rows), self.samples), np.uint8)
        step = 0
        for replacement_step, reservoir, salt in self._refills:
            self._advance(
                symbols,
                positions,
                (rows % self.walks).astype(np.uint8),
                range(step, replacement_step),
            )
            step = replacement_step
            is_active = positions < ends
            rows = rows[is_active]
            positions = positions[is_active]
            ends = ends[is_active]
            if not len(rows):
                break
            walk, sample = divmod(reservoir, self.samples)
            mask = rows % self.walks == walk
            chars = code_points[positions[mask]]
            next_chars = code_points[np.minimum(positions[mask] + 1, ends[mask] - 1)]
            samples[rows[mask], sample] = (
                chars * np.uint32(0x110001) + next_chars + 1
            ) * np.uint32(salt) >> 24
        return samples.reshape(len(texts), self.walks, self.samples)

    def _advance(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        walks: np.ndarray,
        steps: range,
    ) -> None:
        """Advance `positions` in place. A walk may overrun the end of its text, but is never sampled after that."""
        if len(positions) >= _WALK_COUNT_THRESHOLD:
            bit_masks = np.uint8(1) << walks
            for step in steps:
                step_bits = self._coins[step % _PERIOD :].take(
                    symbols.take(positions, mode="clip"), mode="clip"
                )
                positions += (step_bits & bit_masks) != 0
            return
        random_bits = self._coins.data
        step_offsets = [step % _PERIOD for step in steps]
        for row, (pos, walk) in enumerate(zip(positions.tolist(), walks.tolist())):
            lookahead = symbols.take(
                np.arange(pos, pos + len(steps)), mode="clip"
            ).tolist()
            consumed = 0
            for offset in step_offsets:
                consumed += random_bits[offset + lookahead[consumed]] >> walk & 1
            positions[row] += consumed


def cluster_by_edit_distance(
    docs: DataFrame, embedding: EditEmbedding, max_edits: int = 8, percent: int = 0
) -> DataFrame:
    """Return the fingerprint, `component_id` (the cluster's minimum doc_id) and `kept` for each (doc_id, text) row.

    Two texts match if their Levenshtein distance over code points is at most max_edits, or `percent` of the
    longer text's length (rounded down) if that is greater.

    Candidate pairs share a fingerprint band or an `EditCandidates` blocking key. Every match is verified, so there
    are no false positives. Matches between short texts are never missed; others are missed with a probability of
    at most about 1e-5. Null text is treated as empty. Duplicate rows each get the same result. A row with a null
    doc_id joins the cluster of an identical text, or is kept with a null `component_id`. Other columns are ignored.
    """
    text = text_or_empty()
    candidates = EditCandidates(max_edits, percent)
    sketches = docs.select(
        F.col("doc_id").cast("bigint"),
        F.octet_length(text).alias("n_bytes"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        embedding.fingerprint(text).alias("fingerprint"),
        *candidates.sketch(text),
    )
    sketches = candidates.with_shared_keys(
        stored(sketches), embedding.bands(F.col("fingerprint"))
    )
    verify = partial(_verify, candidates)
    clusters_df = cluster_near_duplicates(
        docs, sketches, candidates.screen, verify, bytes_per_member=_BYTES_PER_MEMBER
    )
    return clusters_df.select("doc_id", "fingerprint", "component_id", "kept")


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the edit distance between two texts is at most max_edits."""
    return bool(
        EditDistances([left, right]).within(0, np.array([1]), np.array([max_edits]))[0]
    )


def _build_reservoir_schedule(
    num_samples: int, seed: int
) -> list[tuple[int, int, int]]:
    """Return (step, sample, salt) tuples sorted by step. Step n replaces each sample with probability 1 / (n + 1)."""
    draws = deterministic_random_ints(
        f"refills {seed}", num_samples * _REPLACEMENTS_PER_SAMPLE * 2, "<u4"
    ).reshape(num_samples, -1, 2)
    schedule = []
    for sample, sample_draws in enumerate(draws.tolist()):
        step = 0
        for draw, salt in sample_draws:
            schedule.append((step, sample, salt | 1))
            step = ((step + 1) << 32) // (draw + 1)
    return sorted(schedule)


def _verify(
    candidates: EditCandidates, payloads: Sequence[bytes]
) -> Callable[[int, np.ndarray], np.ndarray]:
    texts = [payload.decode() for payload in payloads]
    histograms = np.array([tallies(to_code_points(text)) for text in texts], np.int32)
    allowed_edits = candidates.bound(histograms.sum(1))
    distances = EditDistances(texts)

    def verify_pairs(query_idx: int, candidate_idx: np.ndarray) -> np.ndarray:
        thresholds = np.maximum(allowed_edits[candidate_idx], allowed_edits[query_idx])
        is_match = (
            edit_distance_lower_bound(histograms[query_idx], histograms[candidate_idx])
            <= thresholds
        )
        to_verify = np.flatnonzero(is_match)
        is_match[to_verify] = distances.within(
            query_idx, candidate_idx[to_verify], thresholds[to_verify]
        )
        return is_match

    return verify_pairs
