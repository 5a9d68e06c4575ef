"""Segment texts so that identical byte windows get the same key regardless of position.

A window's *anchor* is its fixed-length substring with the smallest hash: a minimizer, as
in Roberts et al., "Reducing storage requirements for biological sequence comparison" (2004).
Consecutive windows usually share an anchor, in which case they form one *segment*.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tripleloom.llm.arrays import mix64, sliding_minimum

MIN_ANCHOR_BYTES = 8
# Scan 2**_BLOCK_BITS windows at a time to bound memory use regardless of text length.
_BLOCK_BITS = 16
# Repetitive text repeats the same anchor. Merge such segments within spans of this many windows.
_JOINED_WINDOWS = 64
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchorSegments(NamedTuple):
    """Parallel arrays of each segment's row, start in the text, window count and anchor hash."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray


def iter_anchor_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> Iterator[AnchorSegments]:
    """Yield segments that cover every window of every text exactly once. Sizes are in bytes."""
    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.union1d(offsets, start_limits)
    for block_start in range(0, len(data) - window_size + 1, 1 << _BLOCK_BITS):
        block = data[block_start : block_start + (1 << _BLOCK_BITS) + window_size - 1]
        n_windows = len(block) - window_size + 1
        is_boundary = np.zeros(n_windows, bool)
        is_boundary[
            boundaries[
                slice(*boundaries.searchsorted([block_start, block_start + n_windows]))
            ]
            - block_start
        ] = True
        starts, keys = _segment_block(block, is_boundary, window_size, anchor_size)
        lengths = np.diff(starts, append=n_windows)
        starts += block_start
        rows = offsets.searchsorted(starts, "right") - 1
        in_bounds = starts < start_limits[rows]
        yield AnchorSegments(
            rows[in_bounds],
            (starts - offsets[rows])[in_bounds],
            lengths[in_bounds],
            keys[in_bounds],
        )


def _segment_block(
    block: np.ndarray, is_boundary: np.ndarray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    uint64_view = np.ndarray(len(block) - 7, "<u8", block, strides=(1,))
    # Pack the position into the low 32 bits so that the minimum also gives the anchor's position.
    packed_hashes = uint64_view[: len(block) - anchor_size + 1] * _ODD_MULTIPLIER
    packed_hashes &= 0xFFFFFFFF_00000000
    packed_hashes |= np.arange(len(packed_hashes), dtype=np.uint64)
    minimizers = sliding_minimum(packed_hashes, window_size - anchor_size + 1)
    is_start = is_boundary.copy()
    is_start[0] = True
    is_start[1:] |= minimizers[1:] != minimizers[:-1]
    starts = np.flatnonzero(is_start)
    anchor_positions = (minimizers[starts] & 0xFFFFFFFF).view(np.int64)
    keys = np.zeros(len(starts), np.uint64)
    for byte_offset in (*range(0, anchor_size - 8, 8), anchor_size - 8):
        keys = mix64(keys + uint64_view[anchor_positions + byte_offset])
    keep_mask = is_boundary[starts]
    keep_mask[0] = True
    keep_mask[1:] |= (keys[1:] != keys[:-1]) | (np.diff(starts // _JOINED_WINDOWS) > 0)
    return starts[keep_mask], keys[keep_mask]
