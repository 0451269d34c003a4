"""Executor-side helpers for chunking text batches by size and splitting them into words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a text batch. The words of text i are vocabulary[codes[bounds[i]:bounds[i + 1]]]."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def runs(sizes: np.ndarray, max_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield one or more consecutive slices, each totalling less than `max_size` excluding its first item."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // max_size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of roughly `max_bytes` without splitting any text. Texts must be non-null."""
    return (
        texts[chunk] for chunk in runs(pc.binary_length(texts).to_numpy(), max_bytes)
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode the words, so each distinct word can be processed once."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values.filter(is_word).dictionary_encode()
    bounds = np.concatenate([[0], np.cumsum(is_word)])[parts.offsets.to_numpy()]
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), bounds)
