"""Encode full texts as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedmart.llm.texts import iter_chunks, split_words

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 900_000
_MAX_CACHED_WORD_LENGTH = 32
_TRAILING_PUNCTUATION = ".,;:!?"
# Latin letters except U+0130, whose lowercase form ends in a combining mark that would merge with the punctuation.
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-įı-ɏ]+[{_TRAILING_PUNCTUATION}]*$"
_PROBE_TEXT = " It's  a\tTest,\n\nof 12 3 SPACES!?\r\n. . 's \x0b\x0cCafé. end "
_EMPTY_BINARY = pa.scalar(b"", pa.large_binary())


class Encoder:
    """Encodes texts on executors and appends an end token id to each. Only the driver reads the tokenizer file.

    If a tokenizer discards whitespace, lowercases and splits words from punctuation, a text's ids are the
    concatenated ids of its words. Each worker then encodes a word once and caches it, which is about ten times
    faster. A probe text checks whether this holds; other tokenizers fall back to encoding full texts.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self._end = _as_bytes([end_id])
        self._by_word = _encode_by_word(tokenizer, {}, pa.array([_PROBE_TEXT])) == [
            _encode(tokenizer, _PROBE_TEXT)
        ]
        # Workers reuse broadcast values, so each worker's word cache persists across tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids followed by the end token id, packed as little-endian uint32."""
        tokenizer, cache = self._shared.value
        if self._by_word:
            return [
                ids + self._end
                for chunk in iter_chunks(texts)
                for ids in _encode_by_word(tokenizer, cache, chunk)
            ]
        return [_encode(tokenizer, text) + self._end for text in texts.to_pylist()]


def _encode_by_word(
    tokenizer: Tokenizer, cache: dict[str, bytes], texts: pa.Array
) -> list[bytes]:
    words = split_words(texts)
    is_plain = pc.match_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN)
    # Normalize "Word." to "word" and ".", which are far more frequent and so more likely to be cached.
    normalized = pc.replace_substring_regex(
        pc.ascii_lower(words.vocabulary), f"[{_TRAILING_PUNCTUATION}]+$", r" \0"
    )
    parts = split_words(pc.if_else(is_plain, normalized, words.vocabulary))
    part_ids = _encode_with_cache(
        tokenizer, cache, parts.vocabulary.to_numpy(zero_copy_only=False).tolist()
    )
    ids = pa.array(part_ids, pa.large_binary())
    for level in (parts, words):
        ids = pc.binary_join(
            pa.LargeListArray.from_arrays(level.bounds, ids.take(level.codes)),
            _EMPTY_BINARY,
        )
    return ids.to_pylist()


def _encode_with_cache(
    tokenizer: Tokenizer, cache: dict[str, bytes], words: list[str]
) -> list[bytes]:
    if len(cache) > _MAX_CACHED_WORDS:
        cache.clear()
    ids = list(map(cache.get, words))
    tokenize = tokenizer.model.tokenize
    for idx in [idx for idx, cached in enumerate(ids) if cached is None]:
        word = words[idx]
        # Normalization and pre-tokenization leave lowercase ASCII words unchanged, so call the model directly.
        is_lower_ascii = word.isascii() and word.isalpha() and word.islower()
        ids[idx] = (
            _as_bytes([token.id for token in tokenize(word)])
            if is_lower_ascii
            else _encode(tokenizer, word)
        )
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            cache[word] = ids[idx]
    return ids


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
