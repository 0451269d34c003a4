"""Blocking keys and a prefilter for finding texts within an edit distance threshold, wherever the edits occur.

Short texts use pigeonhole partitioning, which has no false negatives. If a text is split into k + 1 segments,
k edits leave at least one intact and near its original position (Li, Deng, Wang and Feng, 2011). A text's keys
are therefore the hashes of its substrings that could be a segment of a matching text.

Longer texts are compared as multisets of character n-grams. One edit changes at most n n-grams, which gives a
lower bound on a pair's Jaccard similarity. The n-grams are sketched with MinHash (Dahlgaard, Knudsen and
Thorup, 2017), and the LSH bands and the prefilter are sized for that bound.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from feedmart.llm.frames import stored

# False negative probability of each stage (LSH bands, prefilter) when the edits change as many n-grams as possible.
MAX_MISS_PROBABILITY = 5e-6

_MIN_EDIT_PERCENT = 5
_MAX_CHANGED_NGRAM_PERCENT = 40
_MIN_SIMILARITY = (100 - _MAX_CHANGED_NGRAM_PERCENT) / (
    100 + _MAX_CHANGED_NGRAM_PERCENT
)
_BAND_WIDTH = 3
_NUM_BANDS = math.ceil(
    math.log(MAX_MISS_PROBABILITY) / math.log1p(-(_MIN_SIMILARITY**_BAND_WIDTH))
)
_NUM_SAMPLES = _NUM_BANDS * _BAND_WIDTH
# Derived from Hoeffding's inequality.
_MIN_MATCHING_SAMPLES = _MIN_SIMILARITY * _NUM_SAMPLES - math.sqrt(
    -math.log(MAX_MISS_PROBABILITY) * _NUM_SAMPLES / 2
)
_LENGTH_BUCKET_RATIO = 1.25
# Shorter segments match nearly everywhere, so all texts that would need them share one key.
_MIN_SEGMENT_LENGTH = 3
_HISTOGRAM_BINS = 64
_SIGNATURE_DTYPE = np.dtype(
    [
        ("length", "<i8"),
        ("tallies", "<i2", _HISTOGRAM_BINS),
        ("samples", "u1", _NUM_SAMPLES),
    ]
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_BIN = np.iinfo(np.uint64).max


class EditCandidates:
    """Generates candidate pairs within max_edits edits, or `percent` of the longer text's length if greater."""

    def __init__(self, max_edits: int, percent: int = 0):
        if not (0 <= max_edits <= 1000 and 0 <= percent <= 20):
            raise ValueError("Take 0 to 1000 edits and 0 to 20 percent.")
        self.max_edits, self.percent = max_edits, percent
        effective_percent = max(percent, _MIN_EDIT_PERCENT)
        self._gram = _MAX_CHANGED_NGRAM_PERCENT // effective_percent
        # A matching pair is guaranteed _MIN_SIMILARITY once its longer text reaches this length.
        self._long = max(1, math.ceil(100 * max_edits / effective_percent))

    def bound(self, length: int | np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for a pair whose longer text has this length."""
        return np.maximum(self.max_edits, length * self.percent // 100)

    def sketch(self, text: Column) -> list[Column]:
        """Return the `signature` and `short_text` columns for a non-null text column."""

        def compute_signatures(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.signature(value.as_py()) for value in texts], pa.binary()
            )

        short_text = F.when(F.length(text) < self._long, text)
        return [
            F.arrow_udf(compute_signatures, "binary")(text).alias("signature"),
            short_text.alias("short_text"),
        ]

    def with_shared_keys(self, sketches: DataFrame, extra_keys: Column) -> DataFrame:
        """Add `bands` to materialized sketches: the blocking keys and extra_keys shared with another `digest`.

        Nearly all keys are unique to one text. These go through a single shuffle of small rows and are never persisted.
        """

        def compute_keys(signatures: pa.Array, short_texts: pa.Array) -> pa.Array:
            return pa.array(
                list(map(self.keys, signatures.to_pylist(), short_texts.to_pylist())),
                pa.list_(pa.int64()),
            )

        hashed_df = sketches.withColumn("owner", F.xxhash64("digest"))
        all_keys = F.concat(
            F.arrow_udf(compute_keys, "array<bigint>")("signature", "short_text"),
            extra_keys,
        )
        keys_df = hashed_df.dropDuplicates(["digest"]).select(
            "owner", F.explode(all_keys).alias("key")
        )
        shared_df = keys_df.withColumn(
            "owners", F.count("*").over(Window.partitionBy("key"))
        ).filter(F.col("owners") > 1)
        return hashed_df.join(
            stored(
                shared_df.groupBy("owner").agg(F.collect_list("key").alias("bands"))
            ),
            "owner",
            "left",
        )

    def signature(self, text: str) -> bytes:
        """Serialize the text's length, character histogram (if short) and MinHashes (if it could match a long text)."""
        code_points = to_code_points(text)
        signature = np.zeros((), _SIGNATURE_DTYPE)
        signature["length"] = len(text)
        if len(text) < self._long:
            signature["tallies"] = tallies(code_points)
        if len(text) >= self._long - self.max_edits:
            signature["samples"] = _compute_minhashes(
                _hash_ngram_occurrences(code_points, self._gram)
            )
        return signature.tobytes()

    def keys(self, signature: bytes, short_text: str | None) -> np.ndarray:
        """Return a text's blocking keys. Texts within the threshold share at least one with high probability."""
        length, _, minhashes = np.frombuffer(signature, _SIGNATURE_DTYPE)[0].item()
        keys = [self._segment_keys(short_text)] if length < self._long else []
        if length >= self._long - self.max_edits:
            bands = (
                minhashes.reshape(_NUM_BANDS, -1) @ 256 ** np.arange(_BAND_WIDTH)
                | np.arange(_NUM_BANDS) << 32
            )
            min_bucket, max_bucket = (
                int(math.log(size, _LENGTH_BUCKET_RATIO))
                for size in (length - self.bound(length), length)
            )
            keys += [
                bands | length_bucket << 48
                for length_bucket in range(min_bucket, max_bucket + 1)
            ]
        return np.concatenate(keys)

    def screen(
        self, signatures: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a prefilter over signature indices that flags candidates possibly within the threshold of a query."""
        records = np.frombuffer(b"".join(signatures), _SIGNATURE_DTYPE)
        lengths, histograms, minhashes = (
            records[name] for name in _SIGNATURE_DTYPE.names
        )

        def prefilter(query_idx: int, candidate_idx: np.ndarray) -> np.ndarray:
            max_lengths = np.maximum(lengths[candidate_idx], lengths[query_idx])
            mask = np.abs(lengths[candidate_idx] - lengths[query_idx]) <= self.bound(
                max_lengths
            )
            short = np.flatnonzero(mask & (max_lengths < self._long))
            long = np.flatnonzero(mask & (max_lengths >= self._long))
            if len(short):
                mask[short] = (
                    edit_distance_lower_bound(
                        histograms[query_idx], histograms[candidate_idx[short]]
                    )
                    <= self.max_edits
                )
            if len(long):
                mask[long] = (
                    minhashes[candidate_idx[long]] == minhashes[query_idx]
                ).sum(1) >= _MIN_MATCHING_SAMPLES
            return mask

        return prefilter

    def _segment_keys(self, text: str) -> np.ndarray:
        """Hash the substrings that could be a segment of an equal-length or shorter match, at every allowed shift."""
        max_edits, keys = self.max_edits, set()
        for length_diff in range(max_edits + 1):
            length = len(text) - length_diff
            if length < _MIN_SEGMENT_LENGTH * (max_edits + 1):
                keys.add(0)
                break
            for segment in range(max_edits + 1):
                start, end = (
                    length * boundary // (max_edits + 1)
                    for boundary in (segment, segment + 1)
                )
                remaining = max_edits - segment
                seed = length * (max_edits + 1) + segment
                for shift in range(
                    max(-segment, length_diff - remaining),
                    min(segment, length_diff + remaining) + 1,
                ):
                    keys.add(
                        xxh3_64_intdigest(
                            text[start + shift : end + shift].encode(), seed
                        )
                    )
        return np.fromiter(keys, np.uint64).view(np.int64)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def tallies(code_points: np.ndarray) -> np.ndarray:
    """Return a histogram of the code points, binned by their low bits."""
    return np.bincount(code_points & (_HISTOGRAM_BINS - 1), minlength=_HISTOGRAM_BINS)


def edit_distance_lower_bound(
    query_histogram: np.ndarray, candidate_histograms: np.ndarray
) -> np.ndarray:
    """Return lower bounds on edit distance: one edit increments at most one bin and decrements at most one."""
    diff = candidate_histograms - query_histogram
    return (np.abs(diff).sum(1) + np.abs(diff.sum(1))) // 2


def _hash_ngram_occurrences(code_points: np.ndarray, n: int) -> np.ndarray:
    """Hash each n-gram of the padded text, giving repeated occurrences distinct hashes."""
    padded = np.zeros(len(code_points) + 2 * (n - 1), np.uint64)
    hashes = np.zeros(len(code_points) + n - 1, np.uint64)
    padded[n - 1 : len(hashes)] = code_points + 1
    for start in range(n):
        hashes += padded[start : start + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    hashes = np.sort(_mix_bits(hashes))
    positions = np.arange(1, len(hashes), dtype=np.uint64)
    hashes[1:] += positions - np.maximum.accumulate(
        positions * (hashes[1:] != hashes[:-1])
    )
    return _mix_bits(hashes)


def _compute_minhashes(ngrams: np.ndarray) -> np.ndarray:
    """Hash n-grams into bins in rounds until none is empty. Return the low byte of each bin's minimum (round, hash)."""
    minhashes = np.full(_NUM_SAMPLES, _EMPTY_BIN, np.uint64)
    next_round = 0
    batch_size = math.ceil(4 * _NUM_SAMPLES / len(ngrams))
    while minhashes.max() == _EMPTY_BIN:
        rounds = np.arange(next_round, next_round + batch_size, dtype=np.uint64)[
            :, None
        ]
        hashes = _mix_bits(ngrams + rounds * _HASH_MULTIPLIER)
        bins = ((hashes >> 32) * _NUM_SAMPLES >> 32).view(np.int64)
        np.minimum.at(
            minhashes, bins.ravel(), (rounds << 32 | hashes & 0xFFFFFFFF).ravel()
        )
        next_round += batch_size
    return minhashes.astype(np.uint8)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
