"""Approximate nearest neighbour search by inner product over balanced posting lists.

The design follows SPANN (Chen et al., "SPANN: highly-efficient billion-scale approximate nearest
neighbor search", 2021). Only the centroids and their graph are held in memory. Vectors are kept in
posting lists in shared storage, with boundary vectors replicated across several. A query traverses
the graph and probes the lists whose centroid distance is within a given ratio of the nearest.

The ratio is calibrated against brute-force search on a sample of queries, so recall holds for any
data distribution. Cost does vary: the less clustered the data, the more lists a query probes.

Inner product search is reduced to Euclidean search by scaling all vectors into the unit ball and
adding a dimension that places them on the unit sphere (Bachrach et al., 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    sqrt,
    xxhash64,
)

from cohortmill.functions.numbers import share_of_rows
from cohortmill.llm.arrays import (
    to_list_array,
    lists_to_matrix,
    columns,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    runs,
)
from cohortmill.llm.centroids import CentroidGraph, find_nearest_centroids
from cohortmill.llm.shipping import Batches, map_batches
from cohortmill.llm.vectors import is_valid_vector, l2_normalize
from cohortmill.operators.aggregates import top_k
from cohortmill.storage import materialize

# Maximum number of values (64 MB of doubles) in a vector sample collected to one machine.
MAX_SAMPLE_VALUES = 1 << 23
SCORE_BATCH_SIZE = 1 << 20
SEARCH_BATCH_SIZE = 256

_RESULT_SCHEMA = "query_id long, id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. Every row is indexed, regardless of the sample size.

    Centroids are fitted on at most ``sample_size`` vectors, sampled by id hash. There is one centroid
    per ``list_size`` input vectors, capped at one per four sampled vectors. A vector is assigned to
    up to ``replicas`` lists within ``closure`` times its nearest centroid distance. Oversized lists,
    such as those with many duplicates, are split into pages of about ``page_size`` vectors, all of
    which are searched. Pages are distributed across shards of about ``shard_values`` values, with
    one task per shard.
    """

    list_size: int = 32
    replicas: int = 4
    closure: float = 1.15
    sample_size: int = 32_768
    page_size: int = 1_024
    shard_values: int = 1 << 22
    seed: int = 0


@dataclass(frozen=True)
class _IndexMetadata:
    """Broadcast metadata: the graph, and each list's primary vector count (``homes``) and pages."""

    graph: CentroidGraph
    homes: np.ndarray
    first_pages: np.ndarray
    shards: int


@dataclass(frozen=True)
class VectorIndex:
    """Materialized posting lists and their metadata, created by :func:`build_index`."""

    postings: DataFrame
    _directory: Broadcast | None
    _dimension: int
    _id_column: str
    _vector_column: str

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.97,
        calibration_queries: int = 200,
        ratio: float | None = None,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, id, ``score``.

        ``queries`` must have the index's id and vector columns and is filtered by the same rules. A
        query never matches its own id, and returns fewer than ``k`` rows only if no more exist.
        Scores are double-precision inner products; ties go to the smaller id. The distance ``ratio``
        defaults to the smallest value that achieves ``recall`` on a sample of the queries.
        """
        queries = self._usable(queries)
        directory = self._directory
        if directory is None:
            return self._ranked(
                queries.sparkSession.createDataFrame([], _RESULT_SCHEMA), k
            )
        if ratio is None:
            sample = _sample_by_hash(
                queries, calibration_queries, self._dimension, seed=1
            )
            ratio = self._calibrated_ratio(sample, k, recall)
        schema = _build_vector_schema(queries, "shard long, pages array<long>")
        # Repartition evenly: graph traversal costs far more than the queries' byte size suggests.
        queries = queries.repartition(directory.value.shards, "id")
        probes = map_batches(
            queries, _plan_probes, schema, directory=directory, ratio=ratio, k=k
        )
        schema = _build_vector_schema(self.postings, "page long, shard long")
        paged = map_batches(self.postings, _assign_pages, schema, directory=directory)
        shards = paged.groupBy("shard").cogroup(probes.groupBy("shard"))
        return self._ranked(
            shards.applyInArrow(
                lambda left, right: _scan(left, right, k), _RESULT_SCHEMA
            ),
            k,
        )

    def measure_recall(
        self, queries: DataFrame, results: DataFrame, k: int, sample_size: int = 1_000
    ) -> float | None:
        """Measure recall@k of ``results`` against brute-force search on a sample of queries.

        The sample is independent of the calibration sample. Returns None if there are no neighbours.
        """
        sample = _sample_by_hash(
            self._usable(queries), sample_size, self._dimension, seed=2
        )
        join_keys = ["query_id", self._id_column]
        hits = results.select(*join_keys, lit(True).alias("hit"))
        compared = self._brute_force(sample, k).join(hits, join_keys, "left")
        return compared.agg(share_of_rows("hit")).first()[0]

    def _usable(self, df: DataFrame) -> DataFrame:
        return _deduplicate_by_id(
            _select_valid_vectors(df, self._id_column, self._vector_column),
            self._dimension,
        )

    def _ranked(self, candidates: DataFrame, k: int) -> DataFrame:
        # Replicas of a vector have identical scores, so distinct() deduplicates them.
        deduplicated = candidates.repartition("query_id").distinct()
        return top_k(deduplicated, "query_id", [desc("score"), "id"], k).select(
            "query_id",
            col("place").alias("rank"),
            col("id").alias(self._id_column),
            "score",
        )

    def _brute_force(self, sample: pa.Table, k: int) -> DataFrame:
        primaries = self.postings.where("is_home").select("id", "vector")
        queries = self.postings.sparkSession.sparkContext.broadcast(sample)
        return self._ranked(
            map_batches(
                primaries, _brute_force_search, _RESULT_SCHEMA, queries=queries, k=k
            ),
            k,
        )

    def _calibrated_ratio(self, sample: pa.Table, k: int, recall: float) -> float:
        """Return the ``recall`` quantile of the minimum ratio needed to reach each true neighbour."""
        # Small enough to collect: at most k neighbours per sampled query, with one row per replica.
        exact = self._brute_force(sample, k).select(
            "query_id", col(self._id_column).alias("id")
        )
        neighbour_postings = self.postings.join(broadcast(exact), "id").select(
            "query_id", "id", "list"
        )
        if not (neighbour_postings := sorted(neighbour_postings.collect())):
            return 1.0
        query_ids, ids, list_ids = np.transpose(neighbour_postings)
        rows = np.searchsorted(sample["id"].to_numpy(), query_ids)
        points = _augment_queries(sample)
        centroids = self._directory.value.graph.centroids
        min_distances = np.sqrt(find_nearest_centroids(points, centroids, 1)[1][:, 0])
        ratios = (
            np.linalg.norm(points[rows] - centroids[list_ids], axis=1)
            / _clamp_distance(min_distances)[rows]
        )
        min_ratios = np.minimum.reduceat(ratios, runs(query_ids, ids)[0])
        return float(np.quantile(min_ratios, recall, method="higher")) * (1 + 1e-9)


def build_index(
    vectors: DataFrame,
    settings: IndexSettings = IndexSettings(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Build an index over all valid rows of ``vectors``.

    A row is excluded if its id is null, or its vector is null, zero, contains non-finite values or
    does not have the most common dimension. Rows are deduplicated by id, keeping the vector that
    sorts first. Other columns are ignored. Searching an empty index returns no rows.
    """
    valid_df = _select_valid_vectors(vectors, id_column, vector_column)
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    dimension_stats = valid_df.groupBy(F.size("vector").alias("dimension")).agg(
        F.count("*").alias("count"), sqrt(F.max(squared_norm))
    )
    dimension, count, max_norm = dimension_stats.orderBy(
        desc("count"), "dimension"
    ).first() or (1, 0, 0)
    valid_df = _deduplicate_by_id(valid_df, dimension)
    if not count:
        postings = valid_df.select(
            "*", lit(0).alias("list"), lit(True).alias("is_home")
        )
        return VectorIndex(postings, None, dimension, id_column, vector_column)

    sample = _augment_vectors(
        _sample_by_hash(valid_df, settings.sample_size, dimension, settings.seed),
        max_norm,
    )
    num_lists = max(min(count // settings.list_size, len(sample) // 4), 1)
    graph = CentroidGraph.fit(sample, num_lists, settings.seed)
    sc = vectors.sparkSession.sparkContext
    schema = _build_vector_schema(valid_df, "list long, is_home boolean")
    assignments = map_batches(
        valid_df,
        _assign_posting_lists,
        schema,
        graph=sc.broadcast(graph),
        longest=max_norm,
        settings=settings,
    )
    postings = materialize(assignments, "postings")

    sizes, primary_counts = np.zeros((2, len(graph.centroids)), np.int64)
    list_counts = postings.groupBy("list").agg(F.count("*"), count_if("is_home"))
    for list_id, size, primary_count in list_counts.collect():
        sizes[list_id], primary_counts[list_id] = size, primary_count
    num_shards = math.ceil(sizes.sum() * dimension / settings.shard_values)
    first_pages = lengths_to_offsets(-(-sizes // settings.page_size))
    metadata = _IndexMetadata(
        graph, primary_counts, first_pages, max(num_shards, sc.defaultParallelism)
    )
    return VectorIndex(
        postings, sc.broadcast(metadata), dimension, id_column, vector_column
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    renamed = df.select(col(id_column).cast("long"), vector_column).toDF("id", "vector")
    return renamed.where(col("id").isNotNull() & is_valid_vector("vector"))


def _deduplicate_by_id(df: DataFrame, dimension: int) -> DataFrame:
    return top_k(df.where(F.size("vector") == dimension), "id", ["vector"], 1).drop(
        "place"
    )


def _build_vector_schema(df: DataFrame, extra_fields: str) -> str:
    """Build a DDL schema of id, vector and ``extra_fields``, preserving the vector type of ``df``."""
    return f"id long, vector {dict(df.dtypes)['vector']}, {extra_fields}"


def _sample_by_hash(df: DataFrame, size: int, dimension: int, seed: int) -> pa.Table:
    """Collect the rows with the smallest id hashes, sorted by id. Ids must be unique."""
    size = max(min(size, MAX_SAMPLE_VALUES // dimension), 1)
    ids = df.select("id").orderBy(xxhash64(lit(seed), "id")).limit(size)
    return df.join(broadcast(ids), "id").toArrow().sort_by("id")


def _augment_vectors(batch: pa.RecordBatch | pa.Table, longest: float) -> np.ndarray:
    scaled = lists_to_matrix(batch["vector"]) / (longest or 1.0)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _augment_queries(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack(
        [l2_normalize(lists_to_matrix(batch["vector"])), np.zeros(batch.num_rows)]
    )


def _clamp_distance(distance: np.ndarray | float) -> np.ndarray | float:
    return np.maximum(distance, 1e-9)


def _assign_posting_lists(
    batches: Batches, graph: Broadcast, longest: float, settings: IndexSettings
) -> Batches:
    for batch in batches:
        points = _augment_vectors(batch, longest)
        rows, list_ids, is_primary = graph.value.assign(
            points, settings.replicas, settings.closure
        )
        yield pa.record_batch(
            [*batch.take(rows).columns, list_ids, is_primary],
            ["id", "vector", "list", "is_home"],
        )


def _assign_pages(batches: Batches, directory: Broadcast) -> Batches:
    first_pages = directory.value.first_pages
    for batch in batches:
        ids, list_ids = columns(batch, "id", "list")
        id_hashes = ids * 0x2545F4914F6CDD1D >> 32
        pages = first_pages[list_ids] + id_hashes % np.diff(first_pages)[list_ids]
        yield pa.record_batch(
            [batch["id"], batch["vector"], pages, pages % directory.value.shards],
            ["id", "vector", "page", "shard"],
        )


def _plan_probes(
    batches: Batches, directory: Broadcast, ratio: float, k: int
) -> Batches:
    """Yield the pages to probe for each query and shard."""
    metadata: _IndexMetadata = directory.value
    page_counts = np.diff(metadata.first_pages)
    for batch in batches:
        for start in range(0, batch.num_rows, SEARCH_BATCH_SIZE):
            queries = batch.slice(start, SEARCH_BATCH_SIZE)
            pages_per_query = []
            for point in _augment_queries(queries):
                list_ids, distances = metadata.graph.search(point, ratio, k + 1)
                min_lists = (
                    np.searchsorted(np.cumsum(metadata.homes[list_ids]), k + 1) + 1
                )
                num_in_range = np.searchsorted(
                    distances, ratio * _clamp_distance(distances[0]), side="right"
                )
                list_ids = list_ids[: max(min_lists, num_in_range)]
                pages_per_query.append(
                    concat_ranges(metadata.first_pages[list_ids], page_counts[list_ids])
                )
            rows = np.repeat(
                np.arange(len(pages_per_query)),
                [len(pages) for pages in pages_per_query],
            )
            pages = np.concatenate(pages_per_query)
            pages = pages[np.argsort(rows * metadata.shards + pages % metadata.shards)]
            run_starts, counts = runs(rows, pages % metadata.shards)
            yield pa.record_batch(
                [
                    *queries.take(rows[run_starts]).columns,
                    pages[run_starts] % metadata.shards,
                    to_list_array(pages, lengths_to_offsets(counts)),
                ],
                ["id", "vector", "shard", "pages"],
            )


def _scan(postings: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` matches from the pages it probes in one shard."""
    accumulator = _TopKAccumulator(probes, k)
    if postings.num_rows and probes.num_rows:
        postings = postings.sort_by("page")
        (ids, pages), vectors = columns(postings, "id", "page"), lists_to_matrix(
            postings["vector"]
        )
        probed_pages = np.asarray(pc.list_flatten(probes["pages"]))
        order = np.argsort(probed_pages, kind="stable")
        query_rows = np.asarray(
            pc.list_parent_indices(probes["pages"].combine_chunks())
        )[order]
        run_starts, counts = runs(probed_pages[order])
        page_starts = np.searchsorted(pages, probed_pages[order[run_starts]])
        page_stops = np.searchsorted(
            pages, probed_pages[order[run_starts]], side="right"
        )
        for start, count, page in zip(
            run_starts, counts, map(slice, page_starts, page_stops)
        ):
            accumulator.offer(
                query_rows[start : start + count], ids[page], vectors[page]
            )
    return pa.Table.from_batches([accumulator.result()])


def _brute_force_search(batches: Batches, queries: Broadcast, k: int) -> Batches:
    accumulator = _TopKAccumulator(queries.value, k)
    for batch in batches:
        query_rows = np.arange(queries.value.num_rows)
        accumulator.offer(
            query_rows, np.asarray(batch["id"]), lists_to_matrix(batch["vector"])
        )
    yield accumulator.result()


class _TopKAccumulator:
    """Track the top ``k`` distinct ids for each query.

    Matrix products are used only to select candidates, since their rounding depends on row position.
    Candidates are rescored element by element so that identical vectors get identical scores.
    """

    def __init__(self, queries: pa.Table, k: int) -> None:
        self._query_ids = np.asarray(queries["id"])
        self._k = k
        self._queries = (
            lists_to_matrix(queries["vector"]) if queries.num_rows else np.empty((0, 1))
        )
        self._rounding = 1e-12 * np.abs(self._queries).sum(axis=1)
        self._to_beat = np.full(queries.num_rows, -np.inf)
        self._entries = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._unsorted = 0

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score ``vectors`` against the queries indexed by ``query_rows``."""
        max_abs = np.abs(vectors).max(initial=0)
        for query_chunk in chunk_slices(
            np.full(len(query_rows), len(ids)), SCORE_BATCH_SIZE
        ):
            chunk_rows = query_rows[query_chunk]
            approx_scores = self._queries[chunk_rows] @ vectors.T
            cutoffs = self._to_beat[chunk_rows]
            if len(ids) > self._k and np.isinf(cutoffs).any():
                # Use the top k + 1, since one may be a self-match.
                cutoffs = np.maximum(
                    cutoffs, np.partition(approx_scores, -self._k - 1)[:, -self._k - 1]
                )
            rows, hits = np.nonzero(
                approx_scores
                >= (cutoffs - self._rounding[chunk_rows] * max_abs)[:, None]
            )
            is_not_self = self._query_ids[chunk_rows[rows]] != ids[hits]
            rows = chunk_rows[rows[is_not_self]]
            hits = hits[is_not_self]
            for pair_chunk in chunk_slices(
                np.full(len(rows), vectors.shape[1]), SCORE_BATCH_SIZE
            ):
                scores = np.cumsum(
                    self._queries[rows[pair_chunk]] * vectors[hits[pair_chunk]], axis=1
                )[:, -1]
                self._entries.append(
                    (rows[pair_chunk], ids[hits[pair_chunk]], scores.copy())
                )
            self._unsorted += len(rows)
            if self._unsorted > self._k * len(self._query_ids):
                self._keep_best()

    def result(self) -> pa.RecordBatch:
        """Return the top matches as rows of ``query_id``, ``id`` and ``score``."""
        self._keep_best()
        rows, ids, scores = self._entries[0]
        return pa.record_batch(
            {"query_id": self._query_ids[rows], "id": ids, "score": scores}
        )

    def _keep_best(self) -> None:
        rows, ids, scores = map(np.concatenate, zip(*self._entries))
        order = np.lexsort([ids, -scores, rows])
        order = order[runs(rows[order], ids[order])[0]]
        ranks = concat_ranges(1, runs(rows[order])[1])
        kth_indices = order[ranks == self._k]
        self._to_beat[rows[kth_indices]] = scores[kth_indices]
        order = order[ranks <= self._k]
        self._entries, self._unsorted = [(rows[order], ids[order], scores[order])], 0
