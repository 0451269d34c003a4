"""Exact bounded edit distance checks between one query text and many candidates.

For each edit count, the search tracks the furthest-reaching position on each diagonal of the dynamic programming
matrix (Ukkonen, 1985). It runs from both ends with half the edit budget each, and a pair is within the threshold
if the two wavefronts overlap (Myers, 1986). The search is vectorized across all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from feedmart.llm.edit_candidates import to_code_points

_UNREACHED = -(1 << 40)
# Random matches typically end within a machine word. Longer matches are extended in strides of this many symbols.
_STRIDE = 256


class _SymbolBuffer:
    """A padded buffer with views for reading one symbol, one machine word or one stride at any position."""

    def __init__(self, *parts: np.ndarray):
        self.symbols = symbols = np.concatenate(
            [*parts, np.zeros(_STRIDE, parts[0].dtype)]
        )
        length = len(symbols) - _STRIDE
        itemsize = symbols.itemsize
        self.words = np.ndarray(length, "<u8", symbols, strides=(itemsize,))
        self.strides = np.ndarray(
            (length, _STRIDE), symbols.dtype, symbols, strides=(itemsize, itemsize)
        )


class EditDistances:
    """Encodes a batch of texts once for repeated edit distance checks by index."""

    def __init__(self, texts: Sequence[str]):
        code_points = to_code_points("".join(texts))
        used = np.zeros(code_points.max(initial=0) + 1, bool)
        used[code_points] = True
        # Symbol ids start at 2. The sentinels 0 and 1 terminate candidate and query texts, so they never match.
        symbol_ids = np.cumsum(used) + 1
        self._lengths = np.array([len(text) for text in texts])
        boundaries = np.concatenate([[0], np.cumsum(self._lengths)])
        delimited = np.insert(
            symbol_ids.astype(np.min_scalar_type(symbol_ids[-1]))[code_points],
            boundaries,
            0,
        )
        starts = boundaries[:-1] + np.arange(1, len(boundaries))
        self._tape = _SymbolBuffer(delimited, delimited[::-1])
        self._starts = np.array([starts, 2 * len(delimited) - starts - self._lengths])

    def within(
        self, query_idx: int, candidate_idx: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates whose edit distance to the query is at most their threshold."""
        length = self._lengths[query_idx]
        is_match = np.zeros(len(candidate_idx), bool)
        length_diffs = self._lengths[candidate_idx] - length
        pairs = np.flatnonzero(np.abs(length_diffs) <= thresholds)
        if not len(pairs):
            return is_match
        text = self._tape.symbols[self._starts[0, query_idx] :][:length]
        sentinel = np.ones(1, self._tape.symbols.dtype)
        query_buffer = _SymbolBuffer(text, sentinel, text[::-1], sentinel)
        origins = np.array([[0], [length + 1]])

        # Arrays are indexed by (diagonal, direction, pair). A wavefront holds positions in the query buffer.
        half_budgets = (thresholds + 1) // 2
        distinct_budgets = set(half_budgets[pairs].tolist())
        max_budget = max(distinct_budgets)
        diagonals = np.arange(-max_budget, max_budget + 1)[:, None, None]
        offsets = self._starts.take(candidate_idx[pairs], 1) - origins + diagonals
        limits = origins + np.minimum(
            length, self._lengths[candidate_idx[pairs]] - diagonals
        )
        wavefront = np.full((3, 2, len(pairs)), _UNREACHED)
        wavefront[1] = origins - 1
        for edits in range(max_budget + 1):
            prev_wavefront, wavefront = wavefront, np.empty(
                (2 * edits + 5, 2, len(pairs)), np.int64
            )
            wavefront[:2] = wavefront[-2:] = _UNREACHED
            furthest = wavefront[2:-2]
            band = slice(max_budget - edits, max_budget + edits + 1)
            np.maximum(prev_wavefront[1:-1], prev_wavefront[2:], out=furthest)
            furthest += 1
            np.maximum(furthest, prev_wavefront[:-2], out=furthest)
            np.minimum(furthest, limits[band], out=furthest)
            _extend_matches(
                query_buffer,
                self._tape,
                furthest.reshape(-1),
                offsets[band].reshape(-1),
            )
            # Also check for overlap after 4, 8, 16, ... edits so that close pairs can exit early.
            if edits in distinct_budgets or (edits >= 4 and edits.bit_count() == 1):
                backward = wavefront[1:-1, 1] - origins[1]
                over_budget = np.flatnonzero(2 * edits > thresholds[pairs])
                backward[:, over_budget] = (
                    prev_wavefront[:, 1, over_budget] - origins[1]
                )
                backward_idx = np.clip(
                    length_diffs[pairs] - diagonals[band, 0] + edits + 1,
                    0,
                    2 * edits + 2,
                )
                is_match[pairs] = (
                    furthest[:, 0] + np.take_along_axis(backward, backward_idx, 0)
                    >= length
                ).any(0)
                active = np.flatnonzero(
                    ~is_match[pairs] & (half_budgets[pairs] > edits)
                )
                if not len(active):
                    break
                if len(active) < len(pairs):
                    pairs, wavefront, offsets, limits = (
                        arr.take(active, -1)
                        for arr in (pairs, wavefront, offsets, limits)
                    )
        return is_match


def _extend_matches(
    query: _SymbolBuffer,
    target: _SymbolBuffer,
    positions: np.ndarray,
    offsets: np.ndarray,
) -> None:
    """Advance `positions` in place while the query matches the target at the corresponding offsets."""
    target_positions = positions + offsets
    active = (
        query.symbols.take(positions, mode="clip")
        == target.symbols.take(target_positions, mode="clip")
    ).nonzero()[0]
    if not len(active):
        return
    starts = positions[active]
    mismatches = query.words[starts] ^ target.words[target_positions[active]]
    positions[active] = starts + np.bitwise_count(~mismatches & mismatches - 1) // (
        8 * query.symbols.itemsize
    )
    active = active[mismatches == 0]
    while len(active):
        starts = positions[active]
        mismatches = query.strides[starts] != target.strides[starts + offsets[active]]
        mismatches[:, -1] = True
        match_lengths = mismatches.argmax(1)
        positions[active] = starts + match_lengths
        active = active[match_lengths == _STRIDE - 1]
