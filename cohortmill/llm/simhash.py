"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join.

The join traverses pairs of trie nodes top-down and prunes a pair once the Hamming distance between
their paths exceeds ``max_distance``. To distribute it, the 64 bits are split into more than
``max_distance`` segments, so similar fingerprints must match exactly on some segments. Those
segments form the trie prefix, where no mismatch is allowed, so each subtrie below them is joined
only with itself and can be shuffled to any task. Oversized subtries are joined tile by tile. The
result is exact: every pair within ``max_distance`` is connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, explode, lit, lpad
from xxhash import xxh64_intdigest

from cohortmill.llm.arrays import columns, runs, rebatch_by_group
from cohortmill.llm.rows import select_rows_by_key, row_key
from cohortmill.llm.shipping import Batches, make_batch_udf, map_batches
from cohortmill.llm.tiles import SpanningForest, assign_blocks, tiled, with_components
from cohortmill.operators.aggregates import top_k
from cohortmill.operators.joins import salted_join
from cohortmill.storage import materialize

FINGERPRINT_BITS = 64
SHINGLE_BATCH_SIZE = 65_535
NODE_PAIR_BATCH_SIZE = 1 << 17

_SUBTRIE_KEYS = ("path", "top_bits")


def near_duplicate_documents(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = 16_384,
) -> DataFrame:
    """Return the id, hexadecimal ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and ``component_id`` is
    the minimum id in the connected component. Null or blank text has fingerprint zero and is linked
    like any other. Duplicate rows are preserved. Null ids are ignored when taking the minimum, so
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input produces an empty result.
    """
    grouped = _group_near_duplicates(
        docs, id_column, text_column, shingle_words, max_distance, block_size
    )
    return grouped.select(
        col("key.id").alias(id_column),
        F.lower(lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = 16_384,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`near_duplicate_documents` component.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text.
    """
    grouped = _group_near_duplicates(
        docs, id_column, text_column, shingle_words, max_distance, block_size
    )
    representatives = top_k(
        grouped, "group", [asc_nulls_last("key.id"), "key.digest"], 1
    )
    selection = representatives.select("key", lit(1).alias("copies"))
    return select_rows_by_key(docs, row_key(id_column, text_column), selection)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half of the shingles' XXH64 hashes (seed 42).

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return ``(node, anchor)`` edges connecting distinct fingerprints within ``max_distance``."""
    masks = _top_bit_masks(fingerprints.count(), max_distance, block_size)
    members = fingerprints.select(
        "node", explode(lit(masks).cast("array<long>")).alias("top_bits")
    )
    members = members.withColumn("path", col("node").bitwiseAND(col("top_bits")))
    tiles = tiled(assign_blocks(members, _SUBTRIE_KEYS, block_size), _SUBTRIE_KEYS)
    return map_batches(
        tiles, _join_tiles, "node long, anchor long", max_distance=max_distance
    )


class Tries:
    """Path-compressed binary tries, each over one ascending run of distinct 64-bit values.

    Node i is the root of run i. For each node, ``first`` is the row index of its first value,
    ``open_bits`` masks the bits below its prefix (zero for a leaf), and ``zero_child`` is the index
    of its left child. The right child is at ``zero_child + 1``.
    """

    def __init__(
        self, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        first, last = starts, starts + sizes - 1
        levels, num_nodes = [], 0
        while len(first):
            num_nodes += len(first)
            open_bits = values[first] ^ values[last]
            for shift in (1, 2, 4, 8, 16, 32):
                open_bits |= open_bits >> shift
            is_internal = open_bits != 0
            levels.append(
                (first, open_bits, num_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            first = first[is_internal]
            last = last[is_internal]
            middle = _batch_binary_search(
                values, first, last, values[first] | open_bits[is_internal] >> 1
            )
            first = np.ravel([first, middle + 1], "F")
            last = np.ravel([middle, last], "F")
        self.first, self.open_bits, self.zero_child = map(np.concatenate, zip(*levels))
        self._paths = values[self.first]

    def join(
        self, node_pairs: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row pairs under ``node_pairs`` (2 x n) within Hamming distance ``max_distance``."""
        stack = [node_pairs]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > NODE_PAIR_BATCH_SIZE:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            paths = self._paths[pairs]
            open_bits = self.open_bits[pairs]
            distances = np.bitwise_count(
                (paths[0] ^ paths[1]) & ~(open_bits[0] | open_bits[1])
            )
            ordered = np.where(open_bits[0] >= open_bits[1], pairs, pairs[::-1])
            higher, lower = ordered[:, distances <= max_distance]
            is_leaf = self.open_bits[higher] == 0
            is_match = is_leaf & (higher != lower)
            yield self.first[higher[is_match]], self.first[lower[is_match]]
            if not is_leaf.all():
                stack.append(self._descend(higher[~is_leaf], lower[~is_leaf]))

    def _descend(self, higher: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Replace the higher node of each pair with its children; a self-pair expands to 3 pairs."""
        is_self_pair = higher == lower
        self_child = self.zero_child[higher[is_self_pair]]
        child = self.zero_child[higher[~is_self_pair]]
        right_nodes = [
            self_child,
            self_child + 1,
            self_child + 1,
            lower[~is_self_pair],
            lower[~is_self_pair],
        ]
        return np.block(
            [[self_child, self_child, self_child + 1, child, child + 1], right_nodes]
        )


def _batch_binary_search(
    values: np.ndarray, low: np.ndarray, high: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Find the index of the last value at or below each target by vectorized binary search.

    Requires ``values[low] <= targets < values[high]``.
    """
    while (high - low > 1).any():
        middle = (low + high) // 2
        search_right = values[middle] <= targets
        low = np.where(search_right, middle, low)
        high = np.where(search_right, high, middle)
    return low


def _group_near_duplicates(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
    block_size: int,
) -> DataFrame:
    """Return each row's ``key``, fingerprint (``node``), ``group`` and ``component_id``."""
    simhash_udf = make_batch_udf(
        docs.sparkSession, _fingerprints, "long", shingle_words=shingle_words
    )
    hashed = docs.select(
        row_key(id_column, text_column).alias("key"),
        simhash_udf(col(text_column).cast("binary")).alias("node"),
    )
    fingerprints = materialize(hashed, "fingerprints")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("key.id").alias("first_id")), "classes"
    )
    components = with_components(
        nodes, link_similar_fingerprints(nodes, max_distance, block_size)
    )
    return salted_join(fingerprints, components, "node")


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprints = [fingerprint(text.as_py() or b"", shingle_words) for text in texts]
    return pa.array(np.array(fingerprints, np.uint64).view(np.int64))


def _top_bit_masks(
    num_fingerprints: int, max_distance: int, block_size: int
) -> list[int]:
    """Return signed masks such that any pair within ``max_distance`` matches under at least one.

    The masks are just wide enough for a typical subtrie to fit in a block. Their width does not
    affect which fingerprints are connected.
    """
    if not 0 <= max_distance <= FINGERPRINT_BITS // 4:
        raise ValueError(f"max_distance must lie between 0 and {FINGERPRINT_BITS // 4}")
    num_matching = 1
    while (
        num_fingerprints
        >> (FINGERPRINT_BITS * num_matching // (num_matching + max_distance))
        > block_size // 2
    ):
        num_matching += 1
    bits = np.left_shift(1, np.arange(FINGERPRINT_BITS, dtype=np.int64))
    segments = [
        int(segment.sum())
        for segment in np.array_split(bits, num_matching + max_distance)
    ]
    return [sum(subset) for subset in combinations(segments, num_matching)]


def _join_tiles(batches: Batches, max_distance: int) -> Batches:
    """Build a trie for each side of each tile, then self-join it or join it with the other side."""
    for batch in rebatch_by_group(batches, [*_SUBTRIE_KEYS, "tile"]):
        nodes, sides = columns(batch, "node", "side")
        _, tile_sizes = runs(*columns(batch, *_SUBTRIE_KEYS, "tile"))
        tile_ids = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
        nodes = nodes[np.lexsort([nodes.view(np.uint64), sides, tile_ids])]
        starts, sizes = runs(tile_ids, sides)
        self_roots = np.flatnonzero(sides[starts] == 0)
        cross_roots = np.flatnonzero(np.diff(tile_ids[starts]) == 0)
        root_pairs = np.block(
            [[self_roots, cross_roots], [self_roots, cross_roots + 1]]
        )
        forest = SpanningForest(nodes)
        for left_rows, right_rows in Tries(nodes.view(np.uint64), starts, sizes).join(
            root_pairs, max_distance
        ):
            forest.link(left_rows, right_rows)
        edges = pa.record_batch({"node": forest.nodes, "anchor": forest.anchors})
        yield edges.filter(forest.nodes != forest.anchors)
