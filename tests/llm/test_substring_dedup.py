"""Test column-wise suffix sorting and substring deduplication against brute force."""

import os
import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from cohortmill.llm.arrays import lengths_to_offsets, concat_ranges
from cohortmill.llm.bwt import build_suffix_array
from cohortmill.llm.minimisers import minimiser_runs
from cohortmill.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_test_df,
    physical_plan,
    generate_text,
)
from tests.support.compare import assert_same_rows

BYTE_STRINGS_STRATEGY = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=25).map(bytes), max_size=12
)


def concat_with_offsets(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(strings), np.uint8), lengths_to_offsets(
        [len(text) for text in strings]
    )


@settings(max_examples=150, deadline=None)
@given(BYTE_STRINGS_STRATEGY, st.sampled_from([1, 4, 50, 255, 300]))
def test_suffix_and_lcp_arrays(tmp_path_factory, strings, depth):
    spill_dir = tmp_path_factory.mktemp("passes")
    suffixes = [text[i:] for text in strings for i in range(len(text))]
    positions, lcp = build_suffix_array(
        *concat_with_offsets(strings), depth, str(spill_dir)
    )
    sort_keys = list(zip(suffixes, (-len(text) for text in strings for _ in text)))
    assert positions.tolist() == sorted(
        range(len(sort_keys)), key=sort_keys.__getitem__
    )
    adjacent_pairs = zip([b"", *sorted(suffixes)], sorted(suffixes))
    assert lcp.tolist() == [
        min(len(os.path.commonprefix(pair)), depth) for pair in adjacent_pairs
    ]
    assert not list(spill_dir.iterdir())


@settings(max_examples=150, deadline=None)
@given(BYTE_STRINGS_STRATEGY, st.integers(1, 24))
def test_runs_cover_each_window_once_and_equal_windows_share_a_hash(strings, window):
    content, offsets = concat_with_offsets(strings)
    starts, counts, hashes = minimiser_runs(content, offsets, window)
    window_starts = [
        i for start, end in pairwise(offsets) for i in range(start, end - window + 1)
    ]
    assert concat_ranges(starts, counts).tolist() == window_starts
    substrings = [content[i : i + window].tobytes() for i in window_starts]
    assert len(set(zip(substrings, np.repeat(hashes, counts)))) == len(set(substrings))


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids: dict[bytes, int] = {}
    for doc_id, text in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for i in range(len(text) - window + 1):
            min_doc_ids.setdefault(text[i : i + window], doc_id)
    expected = []
    for doc_id, text in encoded_docs:
        removal_mask = [False] * len(text)
        for i in range(len(text) - window + 1 if doc_id is not None else 0):
            if min_doc_ids[text[i : i + window]] < doc_id:
                removal_mask[i : i + window] = [True] * window
        removed_spans = [
            list(span)
            for removed, span in groupby(range(len(text)), removal_mask.__getitem__)
            if removed
        ]
        retained_bytes = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        expected.append(
            (
                doc_id,
                len(text),
                [(span[0], span[-1] + 1) for span in removed_spans],
                retained_bytes,
            )
        )
    return expected


def generate_overlapping_documents() -> list[tuple]:
    """Generate documents with shared passages of varying length, boilerplate and periodic text."""
    rng = random.Random(5)
    base_text = generate_text(rng, 300)
    boilerplate = generate_text(rng, 14)
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        base_text,
        base_text[:49],
        "x" * 49,
        "x" * 50,
        "ab" * 900,
        "ba" * 60,
    ]
    for _ in range(60):
        start = rng.randrange(len(base_text))
        passage = base_text[start : start + rng.choice([30, 48, 50, 52, 99, 400])]
        texts.append(
            generate_text(rng, 4)
            + boilerplate
            + generate_text(rng, 6)
            + passage
            + generate_text(rng, 3)
        )
    texts.append(generate_text(rng, 6_000) + base_text)
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    return [
        *rows,
        rows[30],
        (rows[31][0], base_text),
        (None, base_text),
        (2**62, boilerplate),
    ]


@pytest.mark.parametrize(
    "window, layout",
    [(50, {}), (50, {"shard_bytes": 900, "uses_per_route": 3}), (7, {})],
)
def test_removal_matches_brute_force(spark, window, layout):
    rows = generate_overlapping_documents()
    result_rows = remove_repeated_passages(
        create_test_df(spark, rows), window, **layout
    ).collect()
    actual = [
        (*row[:2], list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert_same_rows(actual, brute_force_dedup(rows, window))


@pytest.mark.parametrize("flooding_id", [2, None])
def test_hot_key_duplicates_are_spread_across_partitions(sliced_spark, flooding_id):
    text = generate_text(random.Random(8), 20)
    rows = [(flooding_id, text), (1, text[:70]), (3, text)]
    duplicates_df = sliced_spark.range(39_999).select(
        lit(flooding_id).cast("long"), lit(text)
    )
    docs_df = (
        create_test_df(sliced_spark, rows).select("doc_id", "text").union(duplicates_df)
    )
    result_df = remove_repeated_passages(docs_df, shard_bytes=10_000)
    partition_counts = (
        result_df.groupBy("doc_id", "kept", spark_partition_id()).count().collect()
    )
    for (doc_id, *_, retained_bytes), expected_count in zip(
        brute_force_dedup(rows, 50), [40_000, 1, 1]
    ):
        assert (
            sum(
                row["count"]
                for row in partition_counts
                if row[:2] == (doc_id, retained_bytes)
            )
            == expected_count
        )
    assert max(row["count"] for row in partition_counts) < 20_000


def test_texts_are_shuffled_once(spark, sample_data):
    docs_df = spark.read.parquet(str(sample_data / "sf0.001" / "documents.parquet"))
    result_df = remove_repeated_passages(docs_df)
    assert len(result_df.collect()) == docs_df.count()
    assert physical_plan(result_df).count("FileScan") == 1


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "")]])
def test_empty_table_or_empty_texts(spark, rows):
    result_df = remove_repeated_passages(create_test_df(spark, rows))
    assert_same_rows(result_df, [(doc_id, 0, [], b"") for doc_id, _ in rows])
