"""Toxicity scoring by compression distance, using zstandard dictionaries trained on toxic and non-toxic text.

Each text is split into windows, which are compressed with both dictionaries. A window is a *hit* if the toxic
dictionary saves at least a calibrated number of bytes. A logistic regression converts the hits into a score.

Each window is a single word. Only one or two words in a hundred distinguish a toxic document, and over longer
windows the noise between the two dictionaries outweighs the few bytes that such a word saves. For the same
reason, the dictionaries are trained contrastively: zstandard's built-in trainer selects frequent content, which
is the same in both classes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.labelled import (
    sample_labelled_docs,
    prior_log_odds,
    sigmoid,
    with_scores,
)
from feedmart.llm.texts import TokenizedTexts, split_words

_DICTIONARY_BYTES = 1 << 20
# Boundary markers favour matches at the start of a window. Padding is needed because zstandard finds no matches
# at the first byte or the last few, and stores short input uncompressed.
_OPENING, _CLOSING = "<<<", ">"
_LEAD, _TRAIL = b"\x01", bytes(24)
_NUM_FOLDS = 3
_SAVINGS_THRESHOLD_GRID = range(1, 8)
_STEM_LENGTHS = range(4, 13)
# A stem is toxic if its counts are e^10 times likelier with 95% of its uses in toxic text than under the base rate.
_TOXIC_SHARE, _LEAST_EVIDENCE = 0.95, 10.0
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class Dictionaries:
    """Raw content of the toxic and non-toxic zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def savings(self, windows: pa.Array) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary over the non-toxic one, floored at 0."""
        padded = [_LEAD + window + _TRAIL for window in _as_bytes(windows)]
        compress_toxic = _make_compressor(self.toxic)
        compress_non_toxic = _make_compressor(self.ordinary)
        toxic_sizes = np.fromiter(map(len, map(compress_toxic, padded)), np.int64)
        # Skip windows with no match in the toxic dictionary, since it cannot compress them any better.
        overhead = len(compress_toxic(_LEAD + _TRAIL)) - len(_LEAD + _TRAIL)
        savings = np.zeros(len(padded), np.int64)
        for index in np.flatnonzero(
            toxic_sizes < np.fromiter(map(len, padded), np.int64) + overhead
        ):
            savings[index] = max(
                len(compress_non_toxic(padded[index])) - toxic_sizes[index], 0
            )
        return savings


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    least_saving: int
    coefficients: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        windows = _extract_windows(texts)
        is_hit = (self.dictionaries.savings(windows.vocabulary) >= self.least_saving)[
            windows.codes
        ]
        return sigmoid(_compute_hit_features(windows, is_hit) @ self.coefficients)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 3_000, max_bytes: int = 6 << 20
) -> ToxicityModel:
    """Fit on at most max_rows whole texts and max_bytes per class, with labels as in `sample_labelled_docs`.

    The savings threshold and the logistic regression are calibrated on out-of-fold savings. With a single class
    or no labels, the dictionaries are empty and every text gets the same score: the smoothed proportion of
    label 1, which is below 0.5 when there are no labels.
    """
    labels_by_class = [labels.filter(F.col("label") == label) for label in (0, 1)]
    samples = [
        _collect_texts(sample_labelled_docs(docs, df, max_rows), max_rows, max_bytes)
        for df in labels_by_class
    ]
    is_toxic = np.repeat([False, True], [len(sample) for sample in samples])
    num_non_toxic, num_toxic = (
        df.count() if len(sample) else 0 for df, sample in zip(labels_by_class, samples)
    )
    population_log_odds = np.log((num_toxic + 0.5) / (num_non_toxic + 1))
    if not num_non_toxic or not num_toxic:
        return ToxicityModel(
            Dictionaries(b"", b""), 1, np.array([population_log_odds, 0, 0])
        )
    return _fit_calibrated_model(
        pa.concat_arrays(samples), is_toxic, population_log_odds
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the probability that the text is toxic) and `predicted`, without a shuffle.

    The score uses all of a text's windows and nothing else, so identical texts get identical scores. Null and
    empty texts score the same as any other text with no hits.
    """
    return with_scores(docs, model.scores)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows whose toxicity score is below 0.5, with their columns unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("doc")), model)
    return scored.filter(F.col("predicted") == 0).select("doc.*")


def _collect_texts(sample: DataFrame, max_rows: int, max_bytes: int) -> pa.Array:
    text_bytes = F.octet_length("text")
    sort_key = F.xxhash64("doc_id", "text")
    candidates = (
        sample.filter(text_bytes <= max_bytes // 8).orderBy(sort_key).limit(max_rows)
    )
    cumulative_bytes = F.sum(text_bytes).over(
        Window.orderBy(sort_key).rowsBetween(Window.unboundedPreceding, 0)
    )
    selected = candidates.select("text", cumulative_bytes.alias("bytes")).filter(
        F.col("bytes") <= max_bytes
    )
    return selected.toArrow()["text"].combine_chunks()


def _fit_calibrated_model(
    texts: pa.Array, is_toxic: np.ndarray, population_log_odds: float
) -> ToxicityModel:
    windows = _extract_windows(texts)
    doc_indices = windows.owners()
    is_first = _first_in_context(windows)
    in_toxic_doc = is_toxic[doc_indices]
    folds = doc_indices % _NUM_FOLDS
    savings = np.zeros(len(doc_indices), np.int64)
    for held_out in (folds == fold for fold in range(_NUM_FOLDS)):
        dictionaries = _train_dictionaries(windows, is_first & ~held_out, in_toxic_doc)
        savings[held_out] = dictionaries.savings(windows.vocabulary)[
            windows.codes[held_out]
        ]
    fits = {
        threshold: _fit_logistic_regression(
            _compute_hit_features(windows, savings >= threshold), is_toxic
        )
        for threshold in _SAVINGS_THRESHOLD_GRID
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    # Correct the intercept, because the classes were sampled at different rates.
    coefficients = fits[best_threshold][1] + [
        population_log_odds - prior_log_odds(is_toxic),
        0,
        0,
    ]
    return ToxicityModel(
        _train_dictionaries(windows, is_first, in_toxic_doc),
        best_threshold,
        coefficients,
    )


def _extract_windows(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words, strip surrounding punctuation and add boundary markers."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"^[^\pL\pN]+|[^\pL\pN]+$", ""
    )
    prefix, suffix, separator = (
        pa.scalar(text, normalized.type) for text in (_OPENING, _CLOSING, "")
    )
    encoded = pc.binary_join_element_wise(
        prefix, normalized, suffix, separator
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[words.codes], words.bounds
    )


def _first_in_context(windows: TokenizedTexts) -> np.ndarray:
    """Flag the first occurrence of each (previous, current, next) trigram, so duplicate passages count once."""
    codes = windows.codes.astype(np.int64)
    trigrams = (np.roll(codes, 1) * len(windows.vocabulary) + codes) * len(
        windows.vocabulary
    ) + np.roll(codes, -1)
    is_first = np.zeros(len(codes), bool)
    is_first[np.unique(trigrams, return_index=True)[1]] = True
    return is_first


def _train_dictionaries(
    windows: TokenizedTexts, train_mask: np.ndarray, in_toxic_doc: np.ndarray
) -> Dictionaries:
    """Build the toxic dictionary from mostly toxic windows with a toxic stem, and the non-toxic one from the rest."""
    vocabulary = windows.vocabulary
    toxic_counts = np.bincount(
        windows.codes[train_mask & in_toxic_doc], minlength=len(vocabulary)
    )
    non_toxic_counts = np.bincount(
        windows.codes[train_mask & ~in_toxic_doc], minlength=len(vocabulary)
    )
    base_rate = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + non_toxic_counts.sum() + 2
    )
    log_likelihood_ratio = toxic_counts * np.log(
        _TOXIC_SHARE / base_rate
    ) + non_toxic_counts * np.log((1 - _TOXIC_SHARE) / (1 - base_rate))
    has_toxic_stem = np.zeros(len(vocabulary), bool)
    for length in _STEM_LENGTHS:
        stems = (
            pc.utf8_slice_codeunits(vocabulary, 0, len(_OPENING) + length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        has_toxic_stem |= (
            np.bincount(stems, log_likelihood_ratio)[stems] >= _LEAST_EVIDENCE
        )
    is_toxic = has_toxic_stem & (toxic_counts > non_toxic_counts)
    return Dictionaries(
        _build_dictionary_content(vocabulary, toxic_counts * is_toxic),
        _build_dictionary_content(vocabulary, non_toxic_counts * ~is_toxic),
    )


def _build_dictionary_content(vocabulary: pa.Array, counts: np.ndarray) -> bytes:
    """Concatenate windows with the most frequent last, where they are cheapest to match and survive truncation."""
    order = np.argsort(counts, kind="stable")
    return b"".join(_as_bytes(vocabulary.take(order[counts[order] > 0])))[
        -_DICTIONARY_BYTES:
    ]


def _as_bytes(windows: pa.Array) -> list[bytes]:
    return windows.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    table_log = max(len(content).bit_length(), 10)
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=6,
        search_log=5,
        hash_log=table_log,
        chain_log=table_log,
        window_log=21,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.center(len(content) + 16), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def _compute_hit_features(windows: TokenizedTexts, is_hit: np.ndarray) -> np.ndarray:
    """Return the features of each text: intercept, log1p(distinct hits) and log1p(hits per 100 windows)."""
    doc_lengths = np.diff(windows.bounds)
    hit_indices = np.flatnonzero(is_hit)
    doc_indices = np.searchsorted(windows.bounds, hit_indices, "right") - 1
    hits = np.bincount(doc_indices, minlength=len(doc_lengths))
    distinct_hits = np.bincount(
        np.unique(doc_indices << 32 | windows.codes[hit_indices]) >> 32,
        minlength=len(doc_lengths),
    )
    return np.column_stack(
        [
            np.ones(len(doc_lengths)),
            np.log1p(distinct_hits),
            np.log1p(100 * hits / np.maximum(doc_lengths, 1)),
        ]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit an L2-regularized logistic regression by Newton's method and return its log loss and coefficients."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        predicted = sigmoid(features @ coefficients)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _L2_PENALTY * np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian, features.T @ (labels - predicted) - _L2_PENALTY * coefficients
        )
    log_odds = features @ coefficients
    return (
        float(np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum()),
        coefficients,
    )
