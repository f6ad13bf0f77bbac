"""Column-wise suffix sorting of a string collection using sequential file I/O.

Implements the algorithm of Bauer, Cox and Rosone ("Lightweight algorithms for constructing and
inverting the BWT of string collections", 2013) with the LCP extension of Cox, Garofalo, Rosone and
Sciortino (2016). Strings are processed from right to left. Each pass inserts one suffix per string:
it sequentially reads the previous pass's Burrows-Wheeler transform (BWT) and longest common prefix
(LCP) array from a file, and writes the updated arrays to the next file.

Running time is quadratic in string length, so this is intended for many short strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem


def build_suffix_array(
    symbols: np.ndarray, offsets: np.ndarray, max_lcp: int, work_folder: str
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays of the byte strings ``symbols[offsets[i]:offsets[i + 1]]``.

    The suffix array holds positions in ``symbols``, sorted by the suffix that runs from each
    position to the end of its string. Ties put the longer string's suffix first. The LCP array
    holds the number of leading bytes each suffix shares with the previous one, capped at
    ``max_lcp``. Intermediate files are written to a temporary subdirectory of ``work_folder``
    (a path or URI). Only that subdirectory is deleted afterwards.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = offsets[longest_first]
    lengths = lengths[longest_first]
    max_length = int(lengths.max(initial=0))
    # Strings of at least j bytes are active in column j. Each starts with its empty suffix.
    active_counts = np.searchsorted(-lengths, -np.arange(max_length + 1), side="right")
    # The byte preceding a full string is arbitrary; those entries are never used.
    preceding_symbols = np.insert(symbols, 0, 0)

    with _open_pass_files(work_folder, np.min_scalar_type(max_lcp)) as pass_files:
        latest_rows = np.empty(0, np.int64)
        for column in range(max_length, -1, -1):
            new_symbols = preceding_symbols[starts[: active_counts[column]] + column]
            bwt, lcp, latest_rows = _insert_column(
                *pass_files.read(), latest_rows, new_symbols, max_lcp
            )
            pass_files.write(bwt, lcp)
        bwt, lcp = pass_files.read()
    positions = _locate_suffixes(bwt, latest_rows, starts, active_counts)
    return positions[len(starts) :], lcp[len(starts) :]


def _insert_column(
    bwt: np.ndarray,
    lcp: np.ndarray,
    latest_rows: np.ndarray,
    new_symbols: np.ndarray,
    max_lcp: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend the suffixes at ``latest_rows`` by one byte and add newly active strings.

    ``new_symbols`` holds the byte preceding each new suffix. Returns the updated BWT and LCP
    arrays and the row indices of the inserted suffixes.
    """
    num_strings = len(new_symbols)
    # LF mapping: a suffix extended by its BWT byte sorts by that byte, then by its current row.
    byte_order = np.argsort(bwt, kind="stable")
    is_latest = np.zeros(len(bwt), bool)
    is_latest[latest_rows] = True
    ranks = np.flatnonzero(is_latest.take(byte_order))
    new_rows = np.arange(num_strings)
    new_rows[np.argsort(bwt[latest_rows].astype(np.int64) * len(bwt) + latest_rows)] = (
        num_strings + ranks
    )

    is_existing = np.ones(len(bwt) + num_strings, bool)
    is_existing[new_rows] = False
    new_bwt = np.empty(len(is_existing), np.uint8)
    new_lcp = np.zeros(len(is_existing), lcp.dtype)
    new_bwt[is_existing], new_lcp[is_existing] = bwt, lcp
    new_bwt[new_rows] = new_symbols

    # Inserting a suffix affects its own LCP and its successor's. Adjacent suffixes with the same
    # first byte have an LCP of 1 plus that of their remainders, which is a range minimum over the
    # rows between the remainders.
    affected_ranks = np.concatenate([ranks[ranks > 0], ranks[ranks + 1 < len(bwt)] + 1])
    previous_rows = byte_order[affected_ranks - 1]
    current_rows = byte_order[affected_ranks]
    same_byte = bwt[previous_rows] == bwt[current_rows]
    remainder_lcp = _range_minima(
        lcp, previous_rows[same_byte] + 1, current_rows[same_byte] + 1
    )
    new_lcp[num_strings + affected_ranks] = 0
    new_lcp[num_strings + affected_ranks[same_byte]] = (
        np.minimum(remainder_lcp, max_lcp - 1) + 1
    )
    return new_bwt, new_lcp, new_rows


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:stop]`` for each range. Ranges must be non-empty."""
    minima = values[starts]
    wide_ranges = np.flatnonzero(stops - starts > 1)
    # reduceat also reduces the gaps between ranges; sorting by descending start makes them empty.
    wide_ranges = wide_ranges[np.argsort(-starts[wide_ranges])]
    bounds = np.ravel([starts[wide_ranges], stops[wide_ranges]], "F")
    minima[wide_ranges] = np.minimum.reduceat(
        np.concatenate([values, values[:1]]), bounds
    )[::2]
    return minima


def _locate_suffixes(
    bwt: np.ndarray,
    full_string_rows: np.ndarray,
    starts: np.ndarray,
    active_counts: np.ndarray,
) -> np.ndarray:
    """Recover each row's suffix position by following the LF mapping for all strings at once."""
    sort_keys = bwt.astype(np.int16)
    sort_keys[full_string_rows] = -1
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(sort_keys, kind="stable")] = np.arange(len(bwt))
    positions = np.empty(len(bwt), np.int64)
    rows = np.arange(len(starts))
    for column, num_strings in reversed(list(enumerate(active_counts))):
        positions[rows[:num_strings]] = starts[:num_strings] + column
        rows[:num_strings] = lf_mapping[rows[:num_strings]]
    return positions


class _PassFiles:
    """Spill files for the BWT and LCP between passes. Each is written once, read once and deleted."""

    def __init__(self, filesystem: FileSystem, folder: str, lcp_type: np.dtype) -> None:
        self._storage = filesystem
        self._folder = folder
        self._lcp_type = lcp_type
        self._written = 0
        self.write(np.empty(0, np.uint8), np.empty(0, lcp_type))

    def write(self, bwt: np.ndarray, lcp: np.ndarray) -> None:
        self._written += 1
        self._sizes = lcp.nbytes, bwt.nbytes
        with self._storage.open_output_stream(self._path) as file:
            file.write(lcp)
            file.write(bwt)

    def read(self) -> tuple[np.ndarray, np.ndarray]:
        with self._storage.open_input_stream(self._path) as file:
            lcp, bwt = [file.read(size) for size in self._sizes]
        self._storage.delete_file(self._path)
        return np.frombuffer(bwt, np.uint8), np.frombuffer(lcp, self._lcp_type)

    @property
    def _path(self) -> str:
        return f"{self._folder}/pass-{self._written}"


@contextmanager
def _open_pass_files(work_folder: str, lcp_type: np.dtype) -> Iterator[_PassFiles]:
    filesystem, parent_dir = FileSystem.from_uri(work_folder)
    temp_dir = f"{parent_dir}/{uuid4().hex}"
    filesystem.create_dir(temp_dir)
    try:
        yield _PassFiles(filesystem, temp_dir, lcp_type)
    finally:
        filesystem.delete_dir(temp_dir)
