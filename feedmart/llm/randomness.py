"""Pseudorandom tables that are reproducible across tasks, machines and library versions."""

from __future__ import annotations

import hashlib

import numpy as np


def deterministic_random_ints(seed: str, count: int, dtype: str) -> np.ndarray:
    """Return `count` unsigned integers derived only from `seed`, so persisted sketches remain comparable."""
    return np.frombuffer(
        hashlib.shake_128(seed.encode()).digest(count * np.dtype(dtype).itemsize), dtype
    )
