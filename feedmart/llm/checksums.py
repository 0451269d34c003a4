"""Vectorised masked CRC-32C checksums for batches of messages.

The standard library has no CRC-32C. Because a CRC is linear, messages can be split into fixed-size blocks that
NumPy processes as one batch. Each block's remainder is then shifted to its offset and combined by XOR.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The reflected Castagnoli polynomial, and the constant that TFRecord framing adds to a rotated checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_BLOCK_BYTES = 64
_ALL_ONES = np.uint32(0xFFFFFFFF)


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute masked (rotated and offset) checksums, which stay reliable when the data embeds its own checksum."""
    crc = crc32c(messages)
    return ((crc >> 15) | (crc << 17)) + np.uint32(_MASK_DELTA)


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message."""
    sizes = np.array([len(message) for message in messages], np.int64)
    block_counts = sizes // _BLOCK_BYTES + 1
    # Left-padding is safe because leading zero bytes do not change a zero-initialised register.
    padded = b"".join(
        part
        for message in messages
        for part in (bytes(_BLOCK_BYTES - len(message) % _BLOCK_BYTES), message)
    )
    registers = np.zeros(block_counts.sum(), np.uint32)
    for words in np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4).T:
        registers = _apply_linear_map(_ZERO_RUN_TABLES[2], registers ^ words)
    end_indices = np.cumsum(block_counts)
    trailing_bytes = (
        np.repeat(end_indices, block_counts) - 1 - np.arange(len(registers))
    ) * _BLOCK_BYTES
    remainders = np.bitwise_xor.reduceat(
        _feed_zero_bytes(registers, trailing_bytes), end_indices - block_counts
    )
    return (
        remainders ^ _feed_zero_bytes(np.full(len(sizes), _ALL_ONES), sizes) ^ _ALL_ONES
    )


def _feed_zero_bytes(registers: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    """Advance each CRC register in place by the corresponding number of zero bytes."""
    for power in range(int(byte_counts.max(initial=0)).bit_length()):
        indices = np.flatnonzero(byte_counts & (1 << power))
        registers[indices] = _apply_linear_map(
            _ZERO_RUN_TABLES[power], registers[indices]
        )
    return registers


def _apply_linear_map(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    """Apply a linear map stored as one lookup table for each of the four byte positions."""
    byte0, byte1, byte2, byte3 = (
        table[position].take((registers >> 8 * position) & 0xFF)
        for position in range(4)
    )
    return byte0 ^ byte1 ^ byte2 ^ byte3


def _build_zero_run_tables() -> list[np.ndarray]:
    """Build the lookup tables that advance a CRC register by 1, 2, 4, 8, ... zero bytes."""
    table = np.arange(256, dtype=np.uint32) << np.array(
        [[0], [8], [16], [24]], np.uint32
    )
    for _ in range(8):
        table = (table >> 1) ^ ((table & 1) * np.uint32(_POLYNOMIAL))
    tables = [table]
    while len(tables) < 32:
        tables.append(_apply_linear_map(tables[-1], tables[-1]))
    return tables


_ZERO_RUN_TABLES = _build_zero_run_tables()
