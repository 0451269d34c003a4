"""Surface-level document features that distinguish prose from menus, all-caps text, symbol runs and repetition.

No feature relies on a word list, so they apply to any language with whitespace-delimited words.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmart.llm.texts import split_words

_SENTENCE_ENDS = b".?!"
_PROSE_PUNCTUATION = b".,;:?'\"()-"
_SYMBOLS = bytes(set(string.punctuation.encode()) - set(_PROSE_PUNCTUATION))
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PROSE_PUNCTUATION,
    _SYMBOLS,
    bytes(range(128, 256)),
)
_BYTE_CLASS_MASKS = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    np.float64,
)
_SHORT_WORD_LENGTH = 3


class Features(NamedTuple):
    """Features of one text. Ratios are over its bytes, words, bigrams or lines, and are 0 when there are none."""

    log_words: float
    capitals: float
    digits: float
    prose_marks: float
    symbols: float
    beyond_ascii: float
    mean_word_length: float
    short_words: float
    letterless_words: float
    upper_case_words: float
    distinct_words: float
    commonest_word: float
    doubled_words: float
    repeated_pairs: float
    log_words_per_line: float
    finished_lines: float
    repeated_lines: float
    repeated_line_bytes: float


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of `Features` per text."""
    words = split_words(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    is_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
    word_features = np.column_stack(
        [lengths, has_letter & (lengths <= _SHORT_WORD_LENGTH), ~has_letter, is_upper]
    ).astype(float)
    texts_with_codes = zip(
        texts.cast(pa.large_binary()).to_pylist(),
        np.split(words.codes.astype(np.int64), words.bounds[1:-1]),
    )
    return np.array(
        [
            _compute_text_features(text, codes, word_features)
            for text, codes in texts_with_codes
        ]
    ).reshape(-1, len(Features._fields))


def _compute_text_features(
    text: bytes, codes: np.ndarray, word_features: np.ndarray
) -> Features:
    n_bytes = max(len(text), 1)
    n_words = max(len(codes), 1)
    n_bigrams = max(len(codes) - 1, 1)
    distinct_codes, counts = np.unique(codes, return_counts=True)
    bigrams = np.sort(codes[:-1] << 32 | codes[1:])
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_lines = max(len(lines), 1)
    distinct_lines = set(lines)
    return Features(
        np.log1p(len(codes)),
        *_BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes,
        *counts @ word_features[distinct_codes] / n_words,
        distinct_words=len(distinct_codes) / n_words,
        commonest_word=counts.max(initial=0) / n_words,
        doubled_words=np.count_nonzero(codes[:-1] == codes[1:]) / n_bigrams,
        repeated_pairs=np.count_nonzero(bigrams[:-1] == bigrams[1:]) / n_bigrams,
        log_words_per_line=np.log1p(len(codes) / n_lines),
        finished_lines=sum(line[-1] in _SENTENCE_ENDS for line in lines) / n_lines,
        repeated_lines=(len(lines) - len(distinct_lines)) / n_lines,
        repeated_line_bytes=(sum(map(len, lines)) - sum(map(len, distinct_lines)))
        / n_bytes,
    )
