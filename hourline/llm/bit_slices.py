"""Bit-sliced Hamming distance search over 64-bit fingerprints.

Bit plane `b` holds bit `b` of every fingerprint, 64 fingerprints per word. A single XOR compares
one bit of a probe against a whole block, and the 64 distances are accumulated in parallel in
bit-sliced counters, where each word holds one bit of every count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

LANES = 64
_ALL_LANES_MASK = np.uint64(2**LANES - 1)
_ONE = np.uint64(1)


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    byte_view = np.ascontiguousarray(values, "<u8").view(np.uint8)
    return np.unpackbits(byte_view, bitorder="little").reshape(-1, LANES)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: one row per bit and one word per block of 64."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    transposed = np.ascontiguousarray(unpack_bits(padded).T)
    return np.packbits(transposed, axis=1, bitorder="little").view("<u8")


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, bits: Sequence[int], radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find all index pairs `i < j < ends[i]` within Hamming distance `radius` over `bits`."""
    planes = to_bit_planes(fingerprints)
    probe, block, active = _candidate_blocks(ends)
    # Bias the counters so that a lane overflows exactly when its distance exceeds the radius.
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counters = [
        np.full(len(probe), _ALL_LANES_MASK * np.uint64(bias >> d & 1))
        for d in range(counter_width)
    ]

    def mismatch_mask(bit: int) -> np.ndarray:
        return (
            planes[bit][block]
            ^ (fingerprints[probe] >> np.uint64(bit) & _ONE) * _ALL_LANES_MASK
        )

    for i in range(0, len(bits), 2):
        first = mismatch_mask(bits[i])
        second = mismatch_mask(bits[i + 1]) if i + 1 < len(bits) else np.uint64(0)
        counters[0], carry = _carry_save_add(counters[0], first, second)
        for place in range(1, counter_width):
            counters[place], carry = counters[place] ^ carry, counters[place] & carry
        active &= ~carry
        if not active.all():
            remaining = np.flatnonzero(active)
            probe, block, active, *counters = (
                x[remaining] for x in (probe, block, active, *counters)
            )
        if not len(active):
            break
    match_idx, lane = np.nonzero(unpack_bits(active))
    return probe[match_idx], block[match_idx] * LANES + lane


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits per lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)


def _candidate_blocks(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each (probe, block) pair to compare, with a mask of the block's candidate lanes."""
    probe_indices = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    first_block = (probe_indices + 1) // LANES
    block_counts = (ends[probe_indices] - 1) // LANES - first_block + 1
    probe = np.repeat(probe_indices, block_counts)
    block = np.repeat(
        first_block - (np.cumsum(block_counts) - block_counts), block_counts
    ) + np.arange(len(probe))
    skip_low = np.maximum(probe + 1 - block * LANES, 0).astype(np.uint64)
    skip_high = np.maximum((block + 1) * LANES - ends[probe], 0).astype(np.uint64)
    return probe, block, (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high)
