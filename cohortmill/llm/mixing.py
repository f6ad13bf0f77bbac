"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are reshuffled every epoch and concatenated until the source reaches its
target. The resulting stream is split into blocks with a fixed word count. The mix is a sequence of
slots holding one block each: slot i maps to the i-th van der Corput point and receives the next
block from the source whose cumulative weight interval contains that point. Any contiguous range of
the mix therefore matches each source's share to within a few blocks, whereas random sampling would
deviate by the square root of the range's length.

No step collects a whole source in one place, and the number of sources is unbounded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cohortmill.functions.numbers import ceil_div, floor_div, zero_if_null
from cohortmill.llm.rows import select_rows_in_order, row_key
from cohortmill.operators.aggregates import explode_range, scalar_aggregate
from cohortmill.operators.joins import salted_join, skew_join
from cohortmill.operators.ordered import partition_by_order
from cohortmill.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Bin size that turns the range join between slots and sources into an equi-join.
POINTS_PER_CELL = 64

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name; the key ``None`` matches the null source."""
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(default)))


def cyclic_weights(pattern: Sequence[float]) -> Weights:
    """Assign weights round-robin from ``pattern`` to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", col("source").isNull())
        ranked = (
            partition_by_order(flagged, [], ["unnamed", "source"]).position("rank").rows
        )
        pattern_index = ((col("rank") - 1) % len(pattern)).cast("int")
        return ranked.select(
            *sources.columns, lit(list(pattern))[pattern_index].alias("weight")
        )

    return assign_weights


@dataclass(frozen=True)
class Mix:
    """A weighted mix of documents, created by :func:`mix_sources`.

    ``schedule`` has one row per document segment in a slot: the ``slot``, the segment's ``offset``
    in it, the ``source``, the document's ``key`` (a struct containing its ``id``), ``row`` and
    ``size``, the ``epoch``, and the segment's ``first_word`` and number of ``words``. Slot numbers
    define the order of the mix and are not contiguous.
    """

    schedule: DataFrame
    _docs: DataFrame
    _key: Column
    _sizes: DataFrame
    _id_column: str

    def usage(self) -> DataFrame:
        """Return usage statistics for each input row.

        The columns are the id, ``size``, ``source_size``, the source's ``target``, ``taken`` (words
        scheduled), ``source`` and ``first_slot`` (null if the document is never scheduled).
        """
        row_usage = self.schedule.groupBy("row").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self._sizes.join(row_usage, "row", "left").select(
            col("key.id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            zero_if_null("taken").alias("taken"),
            "source",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all columns, repeated and ordered according to the schedule.

        Text is never truncated: each occurrence is placed where its first word is scheduled, and
        the document that crosses a source's target is included if at least half of it is scheduled.
        When written, each file holds a contiguous range of the mix, and file names sort in mix order.
        """
        occurrences = self.schedule.groupBy("key", "row", "epoch", "size").agg(
            F.sum("words").alias("used"),
            F.min(struct("slot", "offset")).alias("position"),
        )
        selected = occurrences.where(2 * col("used") >= col("size"))
        return select_rows_in_order(
            self._docs, self._key, selected.select("key", "position")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    volume: float = 1.0,
    max_repeats: float = 1.0,
    block_words: int = 1_024,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mix:
    """Schedule ``volume`` times the word count of ``docs``, allocated across sources by weight.

    Each target is capped at ``max_repeats`` times the source's size, and the excess is redistributed
    by weight. Each source contributes its target to the nearest word, and no document is used more
    than ``ceil(max_repeats)`` times. The result is deterministic for the same rows and ``seed``,
    regardless of partitioning.

    Words are delimited by ASCII whitespace. Null or blank text has size 0 and is never scheduled.
    Null is a valid source and id, and duplicate rows count as separate documents. Other columns are
    ignored or passed through, and empty input gives an empty mix.
    """
    key = row_key(id_column, text_column, source_column)
    word_count = zero_if_null(regexp_count(text_column, lit(WORD_PATTERN))).cast("long")
    doc_sizes = docs.select(
        key.alias("key"),
        col(source_column).alias("source"),
        word_count.alias("size"),
        monotonically_increasing_id().alias("row"),
    )
    sizes = materialize(doc_sizes, "sizes")
    sources = weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    quotas = materialize(
        _allocate_quotas(sources, volume, max_repeats, block_words), "shares"
    )
    sizes = salted_join(sizes, quotas, "source", nulls_match=True)

    segments = _split_into_blocks(sizes, block_words, seed)
    schedule = skew_join(segments, _assign_slots(quotas), "block").drop("block")
    return Mix(schedule, docs, key, sizes, id_column)


def van_der_corput(index: Column, bits: int) -> Column:
    """Reverse the bits of ``index`` to get its base-2 van der Corput point times 2 ** ``bits``."""
    point = lit(0).cast("long")
    for bit in range(bits):
        point = point * 2 + getbit(index, lit(bit))
    return point


def _allocate_quotas(
    sources: DataFrame, volume: float, max_repeats: float, block_words: int
) -> DataFrame:
    """Compute each source's ``target``, whole-word ``quota``, ``blocks`` and ``first_block``.

    Uses water-filling: each target is min(cap, weight * level) for a common level. Sources are
    sorted by the level at which they reach their cap, and each yields an estimate of the level by
    assuming all earlier sources are capped. Every estimate is a lower bound and the maximum is exact.
    """
    weight = col("weight").cast("double")
    usable_size = when(weight > 0, col("source_size")).otherwise(0)
    cap = usable_size * float(max_repeats)
    with_cap_level = sources.withColumn("full_at", try_divide(cap, weight))
    ordered = partition_by_order(with_cap_level, [], ["full_at", "source"])
    cumulative = (
        ordered.running_sum("size_so_far", usable_size)
        .running_sum("weight_so_far", weight)
        .rows
    )
    budget = scalar_aggregate(ordered.rows, F.sum("source_size") * float(volume))
    remaining_words = budget - (col("size_so_far") - usable_size) * float(max_repeats)
    remaining_weight = (
        scalar_aggregate(ordered.rows, F.sum(weight)) - col("weight_so_far") + weight
    )
    levels = cumulative.where(weight > 0).select(
        try_divide(remaining_words, remaining_weight).alias("level")
    )
    level = levels.agg(F.max("level")).first()[0] or 0.0

    target = least(cap, weight * level)
    quota = least(F.round(target).cast("long"), floor(cap))
    num_blocks = ceil_div(quota, block_words)
    return ordered.running_sum("blocks_so_far", num_blocks).rows.select(
        "source",
        "source_size",
        target.alias("target"),
        quota.alias("quota"),
        num_blocks.alias("blocks"),
        (col("blocks_so_far") - num_blocks).alias("first_block"),
    )


def _split_into_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source's shuffled stream into blocks, returning one row per document segment."""
    last_epoch = floor_div(col("quota") - 1, col("source_size"))
    occurrences = (
        sizes.where((col("size") > 0) & (col("quota") > 0))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "key"))
        .select("first_block", "epoch", "lot", "row", "key", "source", "size", "quota")
    )
    stream = partition_by_order(
        occurrences, "first_block", ["epoch", "lot", "row"]
    ).running_sum("end", "size")
    start = col("end") - col("size")
    stop = least("end", "quota")
    block_numbers = sequence(
        floor_div(start, block_words), floor_div(stop - 1, block_words)
    )
    block_start = col("number") * block_words
    segment_start = greatest(start, block_start)
    return (
        stream.rows.where(start < stop)
        .withColumn("number", explode(block_numbers))
        .select(
            (col("first_block") + col("number")).alias("block"),
            (segment_start - block_start).alias("offset"),
            "source",
            "key",
            "row",
            "size",
            "epoch",
            (segment_start - start).alias("first_word"),
            (least(stop, block_start + block_words) - segment_start).alias("words"),
        )
    )


def _assign_slots(quotas: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``block``, matching a source's k-th slot to its k-th block.

    The first 2 ** b points are all multiples of 2 ** -b. Each source's range of the unit interval
    contains one point per block, so the source gets exactly as many slots as it has blocks. Points
    beyond the last range leave their slots empty.
    """
    total_blocks = quotas.agg(F.sum("blocks")).first()[0] or 1
    bits = (total_blocks - 1).bit_length()
    slots = quotas.sparkSession.range(1 << bits).toDF("slot")
    points = slots.withColumn("point", van_der_corput(col("slot"), bits))

    first_block = col("first_block")
    last_block = col("first_block") + col("blocks") - 1
    first_cell = floor_div(first_block, POINTS_PER_CELL)
    block_ranges = quotas.where(col("blocks") > 0).select(
        "first_block",
        "blocks",
        (floor_div(last_block, POINTS_PER_CELL) - first_cell + 1).alias("cells"),
    )
    cells = explode_range(block_ranges, "nth", "cells").withColumn(
        "cell", first_cell + col("nth") - 1
    )
    source_slots = (
        points.withColumn("cell", floor_div("point", POINTS_PER_CELL))
        .join(cells, "cell")
        .where(col("point").between(first_block, last_block))
        .select("first_block", "slot")
    )
    ranked = (
        partition_by_order(source_slots, "first_block", "slot").position("rank").rows
    )
    return ranked.select((first_block + col("rank") - 1).alias("block"), "slot")
