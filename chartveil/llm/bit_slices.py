"""Bit-sliced Hamming distance search over 64-bit values, with 64 comparisons per machine word.

Values are stored as bit planes: plane ``b`` of a block is one word with bit ``b`` of its 64 values.
Distances from a probe to a block are also bit-sliced, one word per counter bit, and are updated
by carry-save addition. A block is pruned once all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from chartveil.llm.batches import slice_by_size

LANES = 64
BLOCKS_PER_BATCH = 2**14
PLANES_BETWEEN_CHECKS = 8

_ALL_LANES = np.uint64(2**LANES - 1)


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    as_bytes = values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little")


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values into bit planes: one row per bit, with one word per block of 64 values."""
    bits = unpack_bits(np.pad(values, (0, -len(values) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_near_pairs(
    values: np.ndarray, group_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of same-group index pairs within Hamming distance ``radius``.

    Groups are stored contiguously in ``values``, so small groups share a block.
    """
    planes = to_bit_planes(values)
    starts = np.arange(1, len(values) + 1)
    stops = np.repeat(np.cumsum(group_sizes), group_sizes)
    n_blocks = np.where(starts < stops, (stops - 1) // LANES - starts // LANES + 1, 0)
    for batch_slice in slice_by_size(n_blocks, BLOCKS_PER_BATCH):
        counts = n_blocks[batch_slice]
        probe_idx = np.repeat(np.arange(batch_slice.start, batch_slice.stop), counts)
        relative_block_idx = np.arange(len(probe_idx)) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        block_idx = starts[probe_idx] // LANES + relative_block_idx
        offsets = block_idx * LANES
        lane_masks = _lane_mask_from(starts[probe_idx] - offsets) & ~_lane_mask_from(
            stops[probe_idx] - offsets
        )
        matched_idx, lane_masks = _within_radius(
            planes, values[probe_idx], block_idx, lane_masks, radius
        )
        row_idx, lane_idx = np.nonzero(unpack_bits(lane_masks))
        yield probe_idx[matched_idx][row_idx], block_idx[matched_idx][
            row_idx
        ] * LANES + lane_idx


def _lane_mask_from(start_lane: np.ndarray) -> np.ndarray:
    shifted = _ALL_LANES << np.clip(start_lane, 0, LANES - 1).astype(np.uint64)
    return np.where(start_lane < LANES, shifted, np.uint64(0))


def _within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's selected lanes. Return matching indices and lane masks."""
    n_counter_bits = max(radius.bit_length(), 1)
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    bias = 2**n_counter_bits - 1 - radius
    counter_bits = [
        np.full_like(lane_masks, _ALL_LANES * (bias >> n & 1))
        for n in range(n_counter_bits)
    ]
    active_idx = np.arange(len(probes))
    for bit in range(0, len(planes), 2):
        left, right = (
            planes[b][block_idx] ^ (probes >> b & 1) * _ALL_LANES
            for b in (bit, bit + 1)
        )
        parity = left ^ right
        counter_bits[0], carry = (
            counter_bits[0] ^ parity,
            left & right | counter_bits[0] & parity,
        )
        for n in range(1, n_counter_bits):
            counter_bits[n], carry = counter_bits[n] ^ carry, counter_bits[n] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % PLANES_BETWEEN_CHECKS == 0:
            remaining_idx = np.flatnonzero(lane_masks)
            active_idx, probes, block_idx, lane_masks, *counter_bits = (
                array[remaining_idx]
                for array in (active_idx, probes, block_idx, lane_masks, *counter_bits)
            )
    return active_idx, lane_masks
