"""Test SimHash fingerprints and the trie join against reference implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from cohortmill.llm import simhash
from cohortmill.llm.tiles import SpanningForest
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_test_df,
    compute_components_and_degrees,
    generate_text,
)
from tests.support.compare import assert_same_rows


def reference_simhash(text: str | None) -> int:
    lowercased = "".join(
        chr(ord(char) + 32) if "A" <= char <= "Z" else char for char in text or ""
    )
    words = [
        word
        for word in lowercased.translate(dict.fromkeys(range(9, 14), " ")).split(" ")
        if word
    ]
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_similar_fingerprints(seed: int, count: int) -> np.ndarray:
    """Generate distinct fingerprints by flipping a few bits of previously generated ones."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64), 0]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 7))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    base_text = generate_text(rng, 250)
    texts = [*EDGE_CASE_TEXTS, base_text, base_text.upper(), generate_text(rng, 70_000)]
    texts += [
        f"{base_text} {generate_text(rng, rng.randint(1, 25))}" for _ in range(40)
    ]
    documents = list(zip(rng.sample(range(999), len(texts)), texts))
    return [
        *documents,
        documents[3],
        documents[20],
        (None, base_text),
        (None, "a text without an id"),
    ]


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 10**6), st.integers(2, 120), st.integers(0, 6))
def test_trie_join_finds_each_similar_pair_once(seed, count, max_distance):
    fingerprints = generate_similar_fingerprints(seed, count)
    tries = simhash.Tries(fingerprints, np.array([0]), np.array([len(fingerprints)]))
    pairs = [
        sorted(pair)
        for batch in tries.join(np.zeros((2, 1), int), max_distance)
        for pair in zip(*batch)
    ]
    is_similar = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
    )
    assert sorted(pairs) == np.argwhere(is_similar).tolist()


@pytest.mark.parametrize("count", [10, 10**9, 10**12])
def test_similar_fingerprints_share_a_subtrie_at_any_corpus_size(count):
    masks = simhash._top_bit_masks(count, 4, 16_384)
    rng = random.Random(count)
    for _ in range(2_000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(differing_bits & mask == 0 for mask in masks)


def test_oversized_subtries_preserve_connected_components(spark):
    fingerprints = generate_similar_fingerprints(7, 300)
    nodes = np.sort(fingerprints.view(np.int64))
    fingerprints_df = create_test_df(spark, zip(nodes.tolist()), "node long")
    forest = SpanningForest(nodes)
    edges = simhash.link_similar_fingerprints(
        fingerprints_df, 4, block_size=8
    ).collect()
    forest.link(*np.searchsorted(nodes, np.transpose(edges)))
    bits = nodes.view(np.uint64).tolist()
    components, _ = compute_components_and_degrees(
        len(nodes), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 4
    )
    assert forest.anchors.tolist() == [
        nodes[min(component)] for component in components
    ]


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark, rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups, _ = compute_components_and_degrees(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    min_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    docs_df = create_test_df(spark, rows)
    expected = [
        (row[0], f"{value:016x}", min_id)
        for row, value, min_id in zip(rows, fingerprints, min_ids)
    ]
    assert_same_rows(simhash.near_duplicate_documents(docs_df), expected)

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    canonical_rows = {row for row, min_id in zip(rows, min_ids) if row[0] == min_id}
    assert_same_rows(deduplicated_df.select("doc_id", "text"), canonical_rows)


def test_empty_table(spark):
    assert simhash.near_duplicate_documents(create_test_df(spark, [])).collect() == []
