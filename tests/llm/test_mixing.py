"""Test source targets against a reference allocation and check that sources interleave evenly."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from cohortmill.llm.mixing import mix_sources, named_weights, cyclic_weights
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_test_df,
    physical_plan,
    generate_text,
    allocate_capped_budget,
    count_words,
)
from tests.support.compare import assert_same_rows

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["", "B", "a", "hot", "mute", "é", "￮", "🙂", None]
SETTINGS = {"volume": 1.5, "max_repeats": 2, "block_words": 16}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(6)
    sampled_sources = rng.choices(SOURCES, [2, 3, 3, 12, 0, 3, 3, 3, 3], k=150)
    docs = [
        (generate_text(rng, rng.randint(1, 60)), source) for source in sampled_sources
    ]
    docs += [
        *((text, "a") for text in EDGE_CASE_TEXTS),
        (None, "mute"),
        (generate_text(rng, 3_000), "B"),
    ]
    doc_rows = [(doc_id, *doc) for doc_id, doc in enumerate(docs)]
    return [*doc_rows, doc_rows[0], doc_rows[0], (None, "no id at all", "")]


@pytest.fixture(scope="module")
def mix(sliced_spark, rows):
    return mix_sources(
        create_test_df(sliced_spark, rows, SCHEMA),
        cyclic_weights([5, 2, 1]),
        **SETTINGS,
    )


@pytest.fixture(scope="module")
def usage(mix) -> list:
    return mix.usage().collect()


def test_each_source_meets_target_word_count(rows, usage):
    sizes = {
        src: sum(count_words(text) for _, text, source in rows if source == src)
        for src in SOURCES
    }
    targets = allocate_capped_budget(
        sizes, dict(zip(SOURCES, [5, 2, 1] * 3)), 1.5 * sum(sizes.values())
    )
    expected = [
        (id_, count_words(text), sizes[src], float(targets[src]))
        for id_, text, src in rows
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 0.5
        )


def test_blocks_have_equal_size_and_every_prefix_preserves_source_proportions(mix):
    slots = sorted(mix.schedule.groupBy("slot", "source").sum("words").collect())
    assert len({slot for slot, _, _ in slots}) == len(slots)
    totals = Counter(source for _, source, _ in slots)
    seen = Counter()
    for prefix_len, (_, source, num_words) in enumerate(slots, 1):
        seen[source] += 1
        assert num_words == 16 or seen[source] == totals[source]
        assert all(
            abs(seen[src] - totals[src] * prefix_len / len(slots)) < 4 for src in totals
        )


def test_whole_documents_are_repeated_as_scheduled(mix, rows, usage):
    mixed_df = mix.documents()
    copy_counts = Counter(
        map(tuple, mixed_df.select("doc_id", "text", "source").collect())
    )
    assert set(copy_counts) <= set(rows)
    expected = Counter()
    for row in usage:
        expected[row.doc_id] += row.size and int(row.taken / row.size + 0.5)
    assert {row[0]: count for row, count in copy_counts.items()} == +expected
    assert not any(
        op in physical_plan(mixed_df) for op in ("Python", "InArrow", "NestedLoop")
    )


def test_documents_follow_schedule_order(mix):
    word_counts = Counter()
    for segment in sorted(
        mix.schedule.collect(), key=lambda row: (row.slot, row.offset)
    ):
        word_counts[
            segment.key.id, segment.row, segment.epoch, segment.size
        ] += segment.words
    expected = [
        id_ for (id_, _, _, size), count in word_counts.items() if 2 * count >= size
    ]
    assert [row.doc_id for row in mix.documents().collect()] == expected


def test_usage_reports_first_slot(mix, usage):
    first_slots_df = mix.schedule.where("epoch = 0 AND first_word = 0").select(
        "key.id", "slot"
    )
    assert_same_rows(
        first_slots_df, [(row.doc_id, row.first_slot) for row in usage if row.taken]
    )
    assert all(row.first_slot is None for row in usage if not row.taken)


def test_mix_is_independent_of_row_order_and_partitioning(spark, rows, usage):
    rerun = mix_sources(
        create_test_df(spark, rows[::-1], SCHEMA), cyclic_weights([5, 2, 1]), **SETTINGS
    )
    assert_same_rows(rerun.usage(), usage)


def test_excludes_unweighted_sources_even_when_under_budget(spark):
    docs = create_test_df(
        spark, [(1, "a b c", "x"), (2, "d e", None), (3, "f g h i", "y")], SCHEMA
    )
    mix = mix_sources(docs, named_weights({"x": 3, None: 1}))
    assert_same_rows(mix.usage().select("doc_id", "taken"), [(1, 3), (2, 2), (3, 0)])


def test_empty_table(spark):
    assert (
        mix_sources(create_test_df(spark, [], SCHEMA), cyclic_weights([1]))
        .usage()
        .collect()
        == []
    )


def test_duplicate_rows_are_distributed_across_partitions(sliced_spark):
    skewed_df = sliced_spark.range(20_000).selectExpr(
        "1L doc_id", "'two words' text", "'a' source"
    )
    mixed_df = mix_sources(skewed_df, named_weights({"a": 1}), **SETTINGS).documents()
    partition_sizes = [
        row["count"] for row in mixed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert mixed_df.columns == skewed_df.columns
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 15_000
