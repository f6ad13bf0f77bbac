"""Compute minimisers: hashes of sliding text windows that adjacent windows tend to share.

See Roberts, Hayes, Hunt, Mount and Yorke, "Reducing storage requirements for biological sequence
comparison", 2004.
"""

from __future__ import annotations

import numpy as np

# Small enough for one batch's arrays to fit in the CPU cache.
WINDOW_BATCH_SIZE = 15_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def minimiser_runs(
    content: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and minimiser of each run of windows sharing a minimiser.

    Runs are ordered by start and cover exactly the windows that fall within a single text, as
    delimited by ``offsets``.
    """
    starts = offsets[:-1]
    ends = offsets[1:] - (window - 1)
    starts, ends = starts[ends > starts], ends[ends > starts]
    num_windows = ends.max(initial=0)
    is_boundary = np.zeros(num_windows + 1, bool)
    is_boundary[starts] = is_boundary[ends] = is_boundary[::WINDOW_BATCH_SIZE] = True
    minimisers = [np.empty(0, np.uint64)]
    for start in range(0, num_windows, WINDOW_BATCH_SIZE):
        stop = min(start + WINDOW_BATCH_SIZE, num_windows)
        min_hashes = _window_minimisers(content[start : stop + window - 1], window)
        is_boundary[start + 1 : stop] |= min_hashes[1:] != min_hashes[:-1]
        minimisers.append(min_hashes[np.flatnonzero(is_boundary[start:stop])])

    boundaries = np.flatnonzero(is_boundary)
    coverage_deltas = np.zeros(len(boundaries), np.int8)
    coverage_deltas[np.searchsorted(boundaries, starts)] += 1
    coverage_deltas[np.searchsorted(boundaries, ends)] -= 1
    in_text = np.cumsum(coverage_deltas[:-1], dtype=np.int8) > 0
    return (
        boundaries[:-1][in_text],
        np.diff(boundaries)[in_text],
        np.concatenate(minimisers)[in_text],
    )


def _window_minimisers(content: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimum k-mer hash; k is the largest power of two <= 2/3 of ``window``."""
    kmer_size = 1 << (max(2 * window // 3, 1).bit_length() - 1)
    width = min(kmer_size, 8)
    words = np.ndarray(len(content) - width + 1, f"<u{width}", content, strides=(1,))
    hashes = _mix_hashes(words.astype(np.uint64))
    while width < kmer_size:
        hashes = _mix_hashes(hashes[:-width] + (hashes[width:] >> 1))
        width *= 2
    span, kmers_per_window = 1, window - kmer_size + 1
    while span < kmers_per_window:
        step = min(span, kmers_per_window - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 32
    return hashes
