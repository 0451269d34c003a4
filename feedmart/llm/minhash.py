"""Near-duplicate detection using b-bit MinHash (Li and König, 2010).

Each document is represented as a set of word shingles. LSH banding of its MinHash values generates candidates.
A few low bits of each value are packed into a 64-byte signature, and Jaccard similarity is estimated from
popcounts on two signatures, corrected for chance collisions. Candidates that pass this filter are verified on
the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.frames import stored, text_or_empty
from feedmart.llm.linking import MAX_BLOCK_MEMBERS, cluster_near_duplicates
from feedmart.llm.randomness import deterministic_random_ints

_SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, signature binary, bands array<bigint>"
)
_SKETCH_ARROW_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "signature": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)
_SHINGLE_BATCH_SIZE = 1024


class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    The band width and the minimum similarity estimate are derived from this threshold. Each has a false negative
    rate below `miss_rate` for pairs exactly at the threshold, and a much lower rate for more similar pairs.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        percent: int = 80,
        minima: int = 256,
        bits: int = 2,
        miss_rate: float = 5e-6,
    ):
        if minima % 64 or not 0 < percent <= 100:
            raise ValueError(
                "minima must be a multiple of 64, and percent lie from 1 to 100."
            )
        self.shingle_words = shingle_words
        self.percent = percent
        self.minima = minima
        self.bits = bits
        threshold = percent / 100
        valid_widths = (
            rows
            for rows in range(1, minima + 1)
            if (1 - threshold**rows) ** (minima // rows) <= miss_rate
        )
        self.band_width = max(valid_widths, default=1)
        collision_prob = threshold + (1 - threshold) / 2**bits
        self.least_estimate = self._corrected(
            _binomial_quantile(minima, collision_prob, miss_rate)
        )
        self._permutations = (
            deterministic_random_ints("minhash permutations", minima, "<u4")[:, None]
            | 1
        )
        self._band_mixers = (
            deterministic_random_ints(
                "minhash bands", minima - minima % self.band_width, "<i8"
            )
            | 1
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes of UTF-8 text. Too few words yield one shorter shingle."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for shift in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[shift:]
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def sketch(self, text: bytes) -> tuple:
        """Return a text's shingle count, shingle set digest, packed signature and LSH band keys."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None, None
        keys = (shingles >> 32).astype(np.uint32)
        batch_starts = range(0, len(keys), _SHINGLE_BATCH_SIZE)
        min_hashes = np.min(
            [
                (self._permutations * keys[start : start + _SHINGLE_BATCH_SIZE]).min(1)
                for start in batch_starts
            ],
            0,
        )
        bands = (
            (min_hashes[: len(self._band_mixers)] * self._band_mixers)
            .reshape(-1, self.band_width)
            .sum(1)
        )
        # The low bits of a product depend only on the low bits of its factors, so XOR in higher bits.
        bit_planes = (
            (min_hashes ^ min_hashes >> 11) >> np.arange(self.bits)[:, None]
        ) & 1
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            np.packbits(bit_planes).tobytes(),
            bands,
        )

    def estimator(
        self, signatures: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that estimates the Jaccard similarity of one signature to several others, by index."""
        bit_planes = np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), self.bits, -1
        )

        def estimate_similarity(idx: int, candidates: np.ndarray) -> np.ndarray:
            mismatch_bits = np.bitwise_or.reduce(
                bit_planes[candidates] ^ bit_planes[idx], 1
            )
            return self._corrected(self.minima - np.bitwise_count(mismatch_bits).sum(1))

        return estimate_similarity

    def screen(
        self, signatures: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that checks whether signatures are near-duplicate candidates."""
        estimate_similarity = self.estimator(signatures)
        return (
            lambda idx, candidates: estimate_similarity(idx, candidates)
            >= self.least_estimate
        )

    def confirm(
        self, texts: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return an exact Jaccard threshold check, using bitsets of the shingles found in at least two texts."""
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = (doc_freqs > 1)[shingle_ids]
        rows = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
        columns = np.cumsum(doc_freqs > 1)[shingle_ids[is_shared]]
        bitsets = np.zeros(
            (len(shingle_sets), columns.max(initial=0) // 64 + 1), np.uint64
        )
        np.add.at(
            bitsets,
            (rows, columns // 64),
            np.uint64(1) << (columns % 64).astype(np.uint64),
        )

        def meets_threshold(idx: int, candidates: np.ndarray) -> np.ndarray:
            intersection = np.bitwise_count(bitsets[candidates] & bitsets[idx]).sum(
                1, dtype=np.int64
            )
            return (intersection > 0) & (
                100 * intersection
                >= self.percent * (sizes[idx] + sizes[candidates] - intersection)
            )

        return meets_threshold

    def _corrected(self, num_matches: np.ndarray | int) -> np.ndarray | float:
        random_match_prob = 2.0**-self.bits
        return (num_matches / self.minima - random_match_prob) / (1 - random_match_prob)


def near_duplicates(
    docs: DataFrame, minhash: MinHash, block_members: int = MAX_BLOCK_MEMBERS
) -> DataFrame:
    """Return n_shingles, `component_id` (the cluster's minimum doc_id) and `kept` for each (doc_id, text) row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Null or blank texts have no shingles and never
    match. Texts are never truncated, and duplicate rows get identical results. A row with a null id is assigned to
    the cluster of an identical shingle set if one exists, and is otherwise kept with a null `component_id`. Other
    columns are ignored.
    """

    def sketch_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(minhash.sketch, texts.to_pylist()), _SKETCH_ARROW_TYPE)

    text = text_or_empty().cast("binary")
    sketch = F.arrow_udf(sketch_batch, _SKETCH_SCHEMA)(text).alias("sketch")
    sketches = docs.select(
        F.col("doc_id").cast("bigint"), F.octet_length(text).alias("n_bytes"), sketch
    )
    sketches = stored(sketches.select("doc_id", "n_bytes", "sketch.*"))
    clusters = cluster_near_duplicates(
        docs, sketches, minhash.screen, minhash.confirm, block_members
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def _binomial_quantile(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the largest k such that P(X < k) <= `tail_prob`, where X ~ Binomial(trials, success_prob)."""
    pmf = (
        math.comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        for k in range(trials + 1)
    )
    return sum(cdf <= tail_prob for cdf in accumulate(pmf))
