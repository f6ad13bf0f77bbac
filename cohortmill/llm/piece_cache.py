"""Per-worker cache of token ids for previously encoded text pieces, backed by flat arrays.

A Python dictionary would use three times the memory and require one call per piece.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from cohortmill.llm.arrays import to_binary_array, byte_lengths, flatten_bytes

KEY_BYTES = 24
PIECE_BATCH_SIZE = 1 << 13

# Keys are padded with 0xFF, which never occurs in UTF-8. Row n is the padding mask for n bytes.
# Oversized pieces map to the key of the empty piece, which is never cached.
_KEY_PADDING = np.where(
    np.arange(KEY_BYTES) < np.r_[: KEY_BYTES + 1, 0][:, None], 0, 0xFF
)
_KEY_PADDING = _KEY_PADDING.astype(np.uint8).view(np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PieceCache:
    """Hash table with linear probing, keyed by the raw bytes of each piece.

    Caches the first ``capacity`` pieces of up to :data:`KEY_BYTES` bytes, at about 64 bytes each;
    frequent words tend to appear early. Other pieces are re-encoded in each call containing them.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], capacity: int = 1 << 20
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._slot_bits = (4 * capacity - 1).bit_length()
        self._entry_at = np.zeros(1 << self._slot_bits, np.int32)
        # Entry 0 is the sentinel for a cache miss.
        self._size = 1
        self._keys = np.zeros((capacity + 1, KEY_BYTES // 8), np.uint64)
        self._id_offsets = np.zeros(2, np.int32)
        self._ids = np.zeros(0, np.int32)

    def ids_of(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return token ids for each non-empty UTF-8 piece ``data[offsets[i]:offsets[i + 1]]``."""
        keys = _keys(data, offsets)
        entries = np.empty(len(keys), np.int32)
        for start in range(0, len(keys), PIECE_BATCH_SIZE):
            chunk = slice(start, start + PIECE_BATCH_SIZE)
            entries[chunk] = self._find(keys[chunk])[1]

        misses = np.flatnonzero(entries == 0)
        distinct = to_binary_array(data, offsets).take(misses).dictionary_encode()
        too_long = byte_lengths(distinct.dictionary) > KEY_BYTES
        order = np.argsort(too_long, kind="stable")
        uncached = distinct.dictionary.take(order)
        entries[misses] = self._size + np.argsort(order)[distinct.indices.to_numpy()]
        ids = self._with_appended(
            self._encode(uncached.cast(pa.string()).to_pylist())
        ).take(entries)
        self._remember(
            uncached[: min((~too_long).sum(), self._capacity + 1 - self._size)]
        )
        return ids

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot and entry, or the first empty slot probed and 0 on a miss."""
        hashes = np.zeros(len(keys), np.uint64)
        for word in keys.T:
            hashes = (hashes ^ word ^ word >> 29) * _HASH_MULTIPLIER
        slots = (hashes >> 64 - self._slot_bits).view(np.int64)
        entries = self._entry_at.take(slots)
        collisions = np.flatnonzero(self._belongs_to_other(entries, keys))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._entry_at)
            entries[collisions] = self._entry_at[slots[collisions]]
            collisions = collisions[
                self._belongs_to_other(entries[collisions], keys[collisions])
            ]
        return slots, entries

    def _belongs_to_other(self, entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
        first, second, third = (self._keys.take(entries, axis=0) ^ keys).T
        return (entries != 0) & (first | second | third != 0)

    def _with_appended(self, ids: pa.Array) -> pa.Array:
        """Write ``ids`` after the cached id lists and return the combined list array."""
        used = self._id_offsets[self._size]
        self._ids = _written(self._ids, used, ids.values.to_numpy())
        self._id_offsets = _written(
            self._id_offsets, self._size, used + ids.offsets.to_numpy()
        )
        buffers = [None, pa.py_buffer(self._id_offsets)]
        count = self._size + len(ids)
        return pa.Array.from_buffers(
            ids.type, count, buffers, children=[pa.array(self._ids)]
        )

    def _remember(self, pieces: pa.Array) -> None:
        """Insert ``pieces`` into the cache, using the first ``len(pieces)`` appended id lists."""
        pending = np.arange(self._size, self._size + len(pieces))
        self._keys[pending] = _keys(*flatten_bytes(pieces))
        self._size += len(pieces)
        while len(pending):
            slots, _ = self._find(self._keys[pending])
            self._entry_at[slots] = pending
            pending = pending[self._entry_at[slots] != pending]


def _keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(data) + 1, f"V{KEY_BYTES}", padded, strides=(1,))
    keys = windows[offsets[:-1]].view(np.uint64).reshape(-1, KEY_BYTES // 8)
    keys |= _KEY_PADDING.take(np.minimum(np.diff(offsets), KEY_BYTES + 1), axis=0)
    return keys


def _written(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` to ``buffer`` at ``start``, growing it if needed, and return the buffer."""
    stop = start + len(values)
    if stop > len(buffer):
        buffer = np.concatenate(
            [buffer[:start], np.empty(stop * 3 // 2 - start, buffer.dtype)]
        )
    buffer[start:stop] = values
    return buffer
