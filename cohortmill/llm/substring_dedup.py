"""Exact substring deduplication with suffix arrays, keeping the copy with the smallest document id.

A *window* is a substring of ``min_length`` bytes. Equal windows are adjacent in a suffix array,
with common prefixes of at least that length. Building one array column by column for the whole
corpus would be sequential, so the corpus is split into small collections that co-locate equal
windows:

1. Documents are hash-partitioned into shards of a few megabytes. This is the only shuffle of full
   texts. A row with enough duplicates to overflow its shard is processed once, and its result is
   replicated.
2. Each window gets an *anchor*, the minimum hash of its fixed-length substrings (a minimiser).
   Equal windows have equal anchors, and about ten consecutive windows share one. Every shard emits
   its distinct anchors in packed arrays, at a few bytes each.
3. An anchor that occurs in multiple documents gets a *route*, a partition key derived from the
   position of its first occurrence. Anchors within a shared passage thus mostly get the same route.
4. Each shard extracts the text around its routed anchors. These *fragments* are shuffled by route
   and suffix-sorted column by column (:mod:`cohortmill.llm.bwt`) to find duplicate windows.
5. A hot anchor is split across many routes. Each route leaves only its first copy of every window
   unresolved, and those copies are then compared across routes.

Hashes only determine partitioning. Removal is always based on an exact byte comparison.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from cohortmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    columns,
    flatten_bytes,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    runs,
    rebatch_by_group,
)
from cohortmill.llm.bwt import build_suffix_array
from cohortmill.llm.minimisers import minimiser_runs
from cohortmill.llm.shipping import Batches, map_batches, ship_library
from cohortmill.operators.aggregates import explode_range
from cohortmill.operators.joins import salted_join
from cohortmill.storage import materialize, qualify_path, new_scratch_path

# Anchors that first occur within the same block of this many bytes share a route.
PLACE_BYTES = 64
MAX_FRAGMENT_WINDOWS = 96
FRAGMENTS_PER_COLLECTION = 4_096

_ANCHORS_SCHEMA = "bucket long, shard long, tags binary, places binary, uses binary"
_ROUTES_SCHEMA = "shard long, anchors binary, routes binary"
_FRAGMENTS_SCHEMA = "route long, id long, shard long, start long, content binary"
_MATCHES_SCHEMA = "shard long, start long, windows long, id long, open_window binary"
_RESULT_SCHEMA = (
    "id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary, "
    "copies long"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 4 << 20,
    uses_per_route: int = 512,
    work_folder: str | None = None,
) -> DataFrame:
    """Return the id, ``n_bytes``, ``removed`` ranges and ``kept`` bytes of each input row.

    A byte of UTF-8 text is removed if it falls in a window that also occurs in a document with a
    smaller id. Windows are matched on the original input and never span documents. ``removed``
    lists maximal ranges, with ``stop`` exclusive. ``kept`` is binary because a range may end inside
    a multi-byte character.

    Null text is treated as empty. Rows with the same id, including exact duplicates, are not
    deduplicated against each other, and rows with a null id are excluded from matching. Other
    columns are ignored, and empty input produces an empty result. The last three arguments do not
    affect the result. ``work_folder`` holds temporary files for suffix sorting; it defaults to the
    session's shared folder and should be on low-latency storage.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        coalesce(col(text_column).cast("binary"), lit(b"")).alias("text"),
    )
    texts, total_bytes, has_heavy_duplicates = _collapse_heavy_duplicates(
        texts, shard_bytes
    )
    stages = _DedupStages(
        window=min_length,
        shards=max(
            total_bytes // shard_bytes + 1,
            min(total_bytes >> 16, spark.sparkContext.defaultParallelism),
        ),
        uses_per_route=uses_per_route,
        work_folder=qualify_path(
            spark, work_folder or new_scratch_path(spark, "suffixes")
        ),
    )
    # Three stages read the shards. They reuse this shuffle as long as they are in one query plan.
    shard_id = pmod("digest", lit(stages.shards))
    shards = texts.withColumn("shard", shard_id).drop("digest").groupBy("shard")

    anchors = shards.applyInArrow(
        lambda rows: stages.list_anchors(rows), _ANCHORS_SCHEMA
    )
    routes = anchors.groupBy("bucket").applyInArrow(
        lambda rows: stages.route(rows), _ROUTES_SCHEMA
    )
    fragments = shards.cogroup(routes.groupBy("shard")).applyInArrow(
        lambda rows, anchor_routes: stages.cut_fragments(rows, anchor_routes),
        _FRAGMENTS_SCHEMA,
    )
    by_route = fragments.repartition("route").sortWithinPartitions("route")
    matches = _resolve_matches(
        map_batches(by_route, stages.find_repeats, _MATCHES_SCHEMA)
    )
    result = shards.cogroup(matches.groupBy("shard")).applyInArrow(
        lambda rows, duplicates: stages.remove(rows, duplicates), _RESULT_SCHEMA
    )
    if has_heavy_duplicates:
        result = explode_range(result, "copy", "copies")
    return result.drop("copy", "copies").withColumnRenamed("id", id_column)


def _collapse_heavy_duplicates(
    texts: DataFrame, shard_bytes: int
) -> tuple[DataFrame, int, bool]:
    """Collapse groups of identical rows whose combined size exceeds a shard.

    Returns the rows with ``digest`` and ``copies`` columns, their total size in bytes, and whether
    any were collapsed. Collapsing all duplicates would shuffle every text a second time.
    """
    texts = texts.withColumn("digest", xxhash64("id", "text"))
    # Add a per-row overhead so that large numbers of empty texts are also spread across shards.
    length = F.max(octet_length("text") + 16).alias("length")
    sizes = materialize(
        texts.groupBy("digest").agg(count("*").alias("rows"), length), "sizes"
    )
    group_bytes = col("rows") * col("length")
    is_heavy = (col("rows") > 1) & (group_bytes > shard_bytes)
    effective_bytes = when(is_heavy, col("length")).otherwise(group_bytes)
    total_bytes, num_heavy_groups = sizes.agg(
        F.sum(effective_bytes), count_if(is_heavy)
    ).first()
    single_copy = lit(1).cast("long").alias("copies")
    if not num_heavy_groups:
        return texts.select("*", single_copy), total_bytes or 0, False
    flagged = salted_join(
        texts, materialize(sizes.where(is_heavy), "floods"), "digest", "left"
    )
    uncollapsed = flagged.where(col("rows").isNull()).select(
        *texts.columns, single_copy
    )
    collapsed = (
        flagged.dropna(subset="rows")
        .groupBy(*texts.columns)
        .agg(count("*").alias("copies"))
    )
    return uncollapsed.unionByName(materialize(collapsed, "merged")), total_bytes, True


def _resolve_matches(matches: DataFrame) -> DataFrame:
    """Return confirmed duplicate runs, plus unresolved windows with a smaller id on another route."""
    is_confirmed = col("open_window").isNull()
    window_spec = Window.partitionBy(
        "open_window", when(is_confirmed, F.hash("shard", "start"))
    )
    flagged = matches.withColumn("beaten", col("id") > F.min("id").over(window_spec))
    return flagged.where(is_confirmed | col("beaten")).select(
        "shard", "start", "windows"
    )


class _Shard:
    """A shard's concatenated texts, in an order that is deterministic across stages and retries."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.ids = rows["id"].combine_chunks()
        self.copies = rows["copies"]
        self.content, self.offsets = flatten_bytes(rows["text"].combine_chunks())

    def anchor_runs(
        self, window_size: int, num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor of each run, skipping rows with a null id.

        An anchor's upper 32 bits are the bucket it is matched in; its lower 32 bits are a tag.
        """
        offsets = self.offsets[: len(self.offsets) - self.ids.null_count]
        starts, window_counts, hashes = minimiser_runs(
            self.content, offsets, window_size
        )
        return (
            starts,
            window_counts,
            (hashes % np.uint64(num_buckets << 32)).view(np.int64),
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of each byte position. Positions must be in ascending order."""
        counts_per_row = np.diff(np.searchsorted(positions, self.offsets))
        return np.repeat(np.arange(len(counts_per_row)), counts_per_row)


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side stages. There are as many anchor buckets as shards, so their sizes match."""

    window: int
    shards: int
    uses_per_route: int
    work_folder: str

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        """Return a shard's distinct anchors by bucket, with their first position and ``uses``.

        ``uses`` is twice the number of runs, plus one if they occur in multiple documents.
        """
        shard = _Shard(rows)
        starts, _, anchors = shard.anchor_runs(self.window, self.shards)
        order = np.argsort(anchors)
        group_starts, counts = runs(anchors[order])
        first_run = np.minimum.reduceat(order, group_starts)
        last_run = np.maximum.reduceat(order, group_starts)
        row_idx = shard.rows_at(starts)
        uses = 2 * np.minimum(counts, 0x7FFF) + (
            row_idx[first_run] != row_idx[last_run]
        )
        anchors = anchors[first_run]
        bucket_starts, bucket_sizes = runs(anchors >> 32)
        offsets = lengths_to_offsets(bucket_sizes)
        return pa.table(
            {
                "bucket": anchors[bucket_starts] >> 32,
                "shard": np.full(len(bucket_starts), shard.number),
                "tags": to_binary_array(anchors.astype("<u4"), offsets),
                "places": to_binary_array(
                    (starts[first_run] // PLACE_BYTES).astype("<u2"), offsets
                ),
                "uses": to_binary_array(uses.astype("<u2"), offsets),
            }
        )

    def route(self, anchor_stats: pa.Table) -> pa.Table:
        """Assign routes to one bucket's shared anchors, returning one row per shard.

        A negative route marks a hot anchor that is split across multiple routes.
        """
        anchor_stats = anchor_stats.sort_by("shard")
        tags, sizes = _unpack_arrays(anchor_stats["tags"], "<u4")
        uses, _ = _unpack_arrays(anchor_stats["uses"], "<u2")
        positions, _ = _unpack_arrays(anchor_stats["places"], "<u2")
        shard_ids = np.repeat(anchor_stats["shard"].to_numpy(), sizes)

        by_tag = np.sort(
            tags.astype(np.uint64) << 32 | np.arange(len(tags), dtype=np.uint64)
        )
        _, counts = runs(by_tag >> 32)
        order = by_tag.astype(np.uint32)
        order = order[np.repeat(counts > 1, counts) | (uses[order] % 2 == 1)]

        group_starts, counts = runs(tags[order])
        first_position = (
            shard_ids[order[group_starts]] << 16 | positions[order[group_starts]]
        )
        cumulative_uses = lengths_to_offsets(uses[order] // 2)[:-1]
        salt = (
            cumulative_uses - np.repeat(cumulative_uses[group_starts], counts)
        ) // self.uses_per_route
        routes = np.repeat(first_position, counts) << 20 | salt % (1 << 20)
        routes = np.where(
            np.repeat(salt[group_starts + counts - 1] > 0, counts), ~routes, routes
        )

        by_shard = np.argsort(order)
        order, routes = order[by_shard], routes[by_shard]
        shard_starts, shard_sizes = runs(shard_ids[order])
        anchors = anchor_stats["bucket"][0].as_py() << 32 | tags[order].astype(np.int64)
        return pa.table(
            {
                "shard": shard_ids[order[shard_starts]],
                "anchors": to_binary_array(anchors, lengths_to_offsets(shard_sizes)),
                "routes": to_binary_array(routes, lengths_to_offsets(shard_sizes)),
            }
        )

    def cut_fragments(self, rows: pa.Table, anchor_routes: pa.Table) -> pa.Table:
        """Extract bounded-length fragments of consecutive windows that share a route."""
        shard = _Shard(rows)
        starts, window_counts, anchors = shard.anchor_runs(self.window, self.shards)
        shared_anchors, _ = _unpack_arrays(anchor_routes["anchors"], "<i8")
        route_idx = pc.index_in(anchors, value_set=pa.array(shared_anchors))
        is_shared = np.asarray(route_idx.is_valid())
        starts, window_counts = starts[is_shared], window_counts[is_shared]
        routes = _unpack_arrays(anchor_routes["routes"], "<i8")[0][
            np.asarray(route_idx.drop_null())
        ]

        window_offsets = lengths_to_offsets(window_counts)
        group_starts, counts = runs(
            routes, starts - window_offsets[:-1], shard.rows_at(starts)
        )
        starts, routes = starts[group_starts], routes[group_starts]
        stops = (
            starts
            + window_offsets[group_starts + counts]
            - window_offsets[group_starts]
        )

        fragment_counts = -((starts - stops) // MAX_FRAGMENT_WINDOWS)
        starts = (
            np.repeat(starts, fragment_counts)
            + concat_ranges(0, fragment_counts) * MAX_FRAGMENT_WINDOWS
        )
        window_counts = np.minimum(
            np.repeat(stops, fragment_counts) - starts, MAX_FRAGMENT_WINDOWS
        )
        lengths = window_counts + self.window - 1
        contents = [
            _extract_substrings(shard.content, starts[chunk], lengths[chunk])
            for chunk in chunk_slices(lengths, 1 << 20)
        ]
        return pa.table(
            {
                "route": np.repeat(routes, fragment_counts),
                "id": shard.ids.take(shard.rows_at(starts)),
                "shard": np.full(len(starts), shard.number),
                "start": starts,
                "content": pa.chunked_array(contents, pa.binary()),
            }
        )

    def find_repeats(self, batches: Batches) -> Batches:
        """Find duplicate windows by suffix-sorting fragments, a few complete routes at a time."""
        for fragments in rebatch_by_group(batches, ["route"], FRAGMENTS_PER_COLLECTION):
            _, sizes = runs(*columns(fragments, "route"))
            bounds = lengths_to_offsets(sizes)
            for chunk in chunk_slices(sizes, FRAGMENTS_PER_COLLECTION):
                yield from self._judge_collection(
                    fragments[bounds[chunk.start] : bounds[chunk.stop]]
                )

    def _judge_collection(self, fragments: pa.RecordBatch) -> Batches:
        """Yield runs of windows found under a smaller id in the collection, then unresolved windows.

        Identical fragments are sorted as a single string with their minimum id.
        """
        routes, ids, shard_ids, starts = columns(
            fragments, "route", "id", "shard", "start"
        )
        encoded = fragments["content"].dictionary_encode()
        string_idx = encoded.indices.to_numpy()
        symbols, offsets = flatten_bytes(encoded.dictionary)
        string_ids = np.full(len(offsets) - 1, np.iinfo(np.int64).max)
        np.minimum.at(string_ids, string_idx, ids)

        suffixes, lcp = build_suffix_array(
            symbols, offsets, self.window, self.work_folder
        )
        group_starts = np.flatnonzero(lcp < self.window)
        group_min_ids = np.minimum.reduceat(
            np.repeat(string_ids, np.diff(offsets))[suffixes], group_starts
        )
        min_ids = np.empty(len(symbols), np.int64)
        min_ids[suffixes] = np.repeat(
            group_min_ids, np.diff(group_starts, append=len(suffixes))
        )

        window_counts = np.diff(offsets)[string_idx] - (self.window - 1)
        fragment_idx = np.repeat(np.arange(len(ids)), window_counts)
        local_offsets = concat_ranges(0, window_counts)
        positions = offsets[string_idx][fragment_idx] + local_offsets
        is_duplicate = min_ids[positions] < ids[fragment_idx]

        def build_matches(
            window_idx: np.ndarray, counts: np.ndarray, content: pa.Array
        ) -> pa.RecordBatch:
            rows = fragment_idx[window_idx]
            return pa.record_batch(
                [
                    shard_ids[rows],
                    starts[rows] + local_offsets[window_idx],
                    counts,
                    ids[rows],
                    content,
                ],
                ["shard", "start", "windows", "id", "open_window"],
            )

        run_starts, counts = runs(fragment_idx, is_duplicate)
        is_confirmed = is_duplicate[run_starts]
        yield build_matches(
            run_starts[is_confirmed],
            counts[is_confirmed],
            pa.nulls(is_confirmed.sum(), pa.binary()),
        )
        unresolved_idx = np.flatnonzero(~is_duplicate & (routes < 0)[fragment_idx])
        ones = np.ones(len(unresolved_idx), np.int64)
        content = _extract_substrings(
            symbols, positions[unresolved_idx], ones * self.window
        )
        yield build_matches(unresolved_idx, ones, content)

    def remove(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Merge a shard's runs of duplicate windows into byte ranges and remove them."""
        shard = _Shard(rows)
        starts, window_counts = columns(duplicates.sort_by("start"), "start", "windows")
        stops = starts + window_counts + self.window - 1
        row_idx = shard.rows_at(starts)
        span_ids = np.cumsum(starts > np.roll(stops, 1))
        group_starts, counts = runs(span_ids, row_idx)
        starts = starts[group_starts]
        stops = stops[group_starts + counts - 1]
        row_idx = row_idx[group_starts]

        bounds = np.concatenate(
            [[0], np.ravel([starts, stops], "F"), [len(shard.content)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        span_offsets = np.searchsorted(starts, shard.offsets)
        kept_offsets = shard.offsets - lengths_to_offsets(stops - starts)[span_offsets]
        doc_starts = shard.offsets[row_idx]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        return pa.table(
            {
                "id": shard.ids,
                "n_bytes": np.diff(shard.offsets),
                "removed": to_list_array(spans, span_offsets),
                "kept": to_binary_array(shard.content[keep_mask], kept_offsets),
                "copies": shard.copies,
            }
        )


def _extract_substrings(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return to_binary_array(
        content[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def _unpack_arrays(
    packed: pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a column of packed arrays and the element count per row."""
    content, offsets = flatten_bytes(packed.combine_chunks())
    values = content.view(dtype)
    return values, np.diff(offsets) // values.itemsize
