"""Vectorized masked CRC-32C checksums for batches of messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

from tallywick.llm.tasks import lengths_to_offsets

# The reflected Castagnoli polynomial, and the constant that the TFRecord format adds to a checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_BLOCK_DOUBLINGS = 5
_BLOCK_BYTES = 4 << _BLOCK_DOUBLINGS


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return masked (rotated and offset) checksums, which stay reliable for data that embeds its own CRC."""
    crcs = crc32c(messages)
    return (crcs >> 15 | crcs << 17) + np.uint32(_MASK_DELTA)


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return the CRC-32C checksum of each message.

    CRCs are linear, so the blocks of all messages are checksummed in one vectorized pass. Each block's CRC
    is then advanced past the remaining blocks of its message, and the results are combined with XOR.
    """
    block_counts = np.array(
        [(len(message) + 3) // _BLOCK_BYTES + 1 for message in messages], np.int64
    )
    padded = (
        (_initial_crc_prefix() + message).rjust(n * _BLOCK_BYTES, b"\0")
        for message, n in zip(messages, block_counts.tolist())
    )
    words = np.frombuffer(b"".join(padded), "<u4").reshape(-1, _BLOCK_BYTES // 4)
    block_crcs = np.zeros(len(words), np.uint32)
    for column in np.ascontiguousarray(words.T):
        block_crcs = _advance_crc(block_crcs ^ column, 0)

    offsets = lengths_to_offsets(block_counts)
    remaining_blocks = (
        np.repeat(offsets[1:], block_counts) - 1 - np.arange(len(block_crcs))
    )
    for bit in range(int(remaining_blocks.max(initial=0)).bit_length()):
        indices = np.flatnonzero(remaining_blocks >> bit & 1)
        block_crcs[indices] = _advance_crc(block_crcs[indices], _BLOCK_DOUBLINGS + bit)
    return ~np.bitwise_xor.reduceat(block_crcs, offsets[:-1])


def _advance_crc(crcs: np.ndarray, doublings: int) -> np.ndarray:
    """Advance the CRC registers by ``4 << doublings`` zero bytes."""
    low_table, high_table = _build_advance_tables(doublings)
    return low_table.take(crcs & 0xFFFF) ^ high_table.take(crcs >> 16)


@cache
def _build_advance_tables(doublings: int) -> np.ndarray:
    tables = np.arange(1 << 16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
    if doublings:
        return _advance_crc(_build_advance_tables(doublings - 1), doublings - 1)
    for _ in range(32):
        tables = tables >> 1 ^ (tables & 1) * np.uint32(_POLYNOMIAL)
    return tables


@cache
def _initial_crc_prefix() -> bytes:
    """Return the four-byte prefix that takes a zeroed CRC register to its initial value of all ones."""
    register = 0xFFFFFFFF
    for _ in range(32):
        register = (
            (register ^ _POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
        )
    return register.to_bytes(4, "little")
