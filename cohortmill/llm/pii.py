"""Detect PII with rules, then discover more identifiers by bootstrapping from context patterns.

Every match of the rules in :mod:`cohortmill.llm.pii_rules` is a *seed*. The one or two words before
or after a mention are its *patterns*, so patterns and identifier strings (*instances*) form a
bipartite graph. Confidence propagates iteratively, as in Agichtein and Gravano's Snowball (2000):

* A pattern's confidence is the fraction of its corpus occurrences that are adjacent to a trusted
  instance. For example, "the" precedes many addresses, but far more ordinary words.
* An instance becomes trusted if it is adjacent to confident patterns. It then supports its other
  patterns in the next iteration, until an iteration adds no instances.

Any token can be an instance. Identifier-like tokens are in the graph from the start. Other tokens
are added if they are known seeds, or once a sufficient fraction of their occurrences is adjacent
to confident patterns: "reach me at" adds "john.smith", but not "the".

Every mention of a trusted instance is reported, regardless of context. The texts are never
shuffled. They are scanned twice to build the graph and, if any pattern is confident, twice more to
find and count adjacent tokens. The search repeats whenever those tokens extend the graph.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    greatest,
    inline,
    length,
    lit,
    lower,
    pmod,
    shiftright,
    signum,
    size,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from cohortmill.llm.arrays import byte_lengths, chunk_slices
from cohortmill.llm.pii_rules import (
    KINDS,
    TOKEN_PATTERN,
    Span,
    candidate_spans,
    passes_prefilter,
    looks_like_identifier,
    rule_spans,
    word_aligned_spans,
)
from cohortmill.llm.rows import pack_rows, row_key
from cohortmill.llm.shipping import Batches, make_batch_udf, map_batches
from cohortmill.operators.joins import skew_join
from cohortmill.storage import materialize

DISCOVERED_KIND = "identifier"
# Number of characters on each side of a mention to search for context words.
CONTEXT_RADIUS = 80
# Size of the bit filters used to skip irrelevant strings. They have no false negatives.
FILTER_BITS = 1 << 24

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_CONTEXTS_TYPE = pa.list_(
    pa.struct({"side": pa.string(), "words": pa.string(), "phrase": pa.int64()})
)
_CONTEXTS_SCHEMA = "array<struct<side: string, words: string, phrase: long>>"
_MENTION_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "instance": pa.string(),
        "by_form": pa.bool_(),
        "patterns": _CONTEXTS_TYPE,
    }
)
_MENTIONS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, instance: string, by_form: boolean, "
    f"patterns: {_CONTEXTS_SCHEMA}>>"
)
_PATTERN_KEYS = ["phrase", "side", "words"]
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Support and confidence thresholds for patterns and instances.

    A pattern must be adjacent to ``min_support`` distinct trusted instances, so duplicate documents
    cannot inflate its support. ``prior`` is a smoothing term added to its occurrence count.

    A token that is not identifier-like is treated as an ordinary word unless at least
    ``min_word_share`` of its occurrences are adjacent to confident patterns. 0 disables this check.
    """

    min_support: int = 3
    min_pattern_confidence: float = 0.4
    min_instance_confidence: float = 0.5
    prior: float = 1.0
    min_word_share: float = 0.2


@dataclass(frozen=True)
class PiiResult:
    """Result of :func:`detect_pii`.

    ``discovered`` lists each new ``instance`` with its ``confidence`` and iteration (``turn``).
    ``patterns`` lists the confident patterns: ``side``, ``words``, ``support``, ``confidence``.
    """

    discovered: DataFrame
    patterns: DataFrame
    _found: DataFrame
    _docs: DataFrame
    _id_column: str
    _text_column: str

    def spans(self) -> DataFrame:
        """Return each input row's id and ``spans``, each with a ``kind``, ``start`` and ``end``.

        Offsets are in code points, end-exclusive. Spans are sorted by start and then by kind, in
        the order email, ip, card, phone. Discovered spans have the kind ``identifier``.
        """
        return self._found.select(col("key.id").alias(self._id_column), "spans")

    def redacted(self, **derived: Callable[[Column], Column]) -> DataFrame:
        """Return the input rows with each span replaced by its kind, such as ``[EMAIL]``.

        Overlapping spans merge into one placeholder. Rows without spans are unchanged. ``derived``
        specifies columns, such as a length, to recompute from each redacted text if they exist.
        """
        affected = self._found.where(size("spans") > 0).distinct()
        docs = pack_rows(self._docs, row_key(self._id_column, self._text_column))
        text = col("doc")[self._text_column]
        redact_udf = make_batch_udf(docs.sparkSession, _redact, "string")
        redacted_text = redact_udf(when(col("spans").isNotNull(), text), "spans")
        doc = col("doc").withField(self._text_column, coalesce(redacted_text, text))
        for name in set(derived) & set(self._docs.columns):
            doc = doc.withField(
                name, coalesce(derived[name](redacted_text), col("doc")[name])
            )
        return (
            skew_join(docs, affected, "key", "left")
            .select(doc.alias("doc"))
            .select("doc.*")
        )


def detect_pii(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    *,
    known: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> PiiResult:
    """Detect PII in each full text. ``known`` may supply extra seeds in an ``instance`` column.

    A known seed may contain any characters and span multiple words.

    Instances are compared in lowercase. Null text is treated as empty and has no spans. Null ids
    and duplicate rows are preserved, and every occurrence is counted. Other columns are ignored
    or passed through, and empty input produces empty results.
    """
    keyed_docs = docs.select(row_key(id_column, text_column), text_column).toDF(
        "key", "text"
    )
    texts = keyed_docs.select("text")
    if known is not None:
        known = known.select(lower("instance").alias("instance")).where(
            length("instance") > 0
        )
        known = materialize(known.distinct(), "known")
    targets = known
    while True:
        scanned, mentions = _scan(keyed_docs, targets)
        seeds = mentions.where(col("kind").isNotNull()).select("instance")
        if known is not None:
            seeds = seeds.union(known)
        graph = _build_pattern_graph(
            mentions, texts.select(col("text").cast("binary")), settings
        )
        trusted, patterns = _bootstrap(graph, seeds.distinct(), settings)
        if patterns.isEmpty():
            break
        candidates = _find_candidates(texts, patterns, targets, settings)
        if candidates.isEmpty():
            break
        targets = candidates if targets is None else targets.union(candidates)

    span = struct(lit(DISCOVERED_KIND).alias("kind"), "start", "end")
    new_matches = (
        skew_join(mentions.where(col("kind").isNull()), trusted, "instance")
        .groupBy("key")
        .agg(collect_set(span).alias("added"))
    )
    rule_based_spans = transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda mention: struct(mention["kind"], mention["start"], mention["end"]),
    )
    rule_matches = scanned.select(
        "key", rule_based_spans.cast(_SPANS_SCHEMA).alias("ruled")
    )
    spans = concat("ruled", coalesce("added", array().cast(_SPANS_SCHEMA)))
    matches = skew_join(rule_matches, new_matches, "key", "left").select(
        "key", _sort_spans(spans).alias("spans")
    )
    discovered = trusted.where(col("turn") > 0)
    return PiiResult(
        discovered, patterns.drop("phrase"), matches, docs, id_column, text_column
    )


def _sort_spans(spans: Column) -> Column:
    def sort_key(span: Column) -> Column:
        return span["start"].cast("long") * 8 + array_position(
            lit(list(KINDS)), span["kind"]
        )

    return array_sort(spans, lambda a, b: signum(sort_key(a) - sort_key(b)).cast("int"))


def _scan(
    keyed_docs: DataFrame, targets: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return per-document scan results and one row per mention matched by format or ``targets``."""
    wanted, lengths = None, []
    if targets is not None:
        wanted = _build_bit_filter(targets, F.crc32("instance"))
        compound = targets.where(
            ~col("instance").rlike(rf"(?U)\A(?:{TOKEN_PATTERN.pattern})\z")
        )
        lengths = compound.agg(collect_set(length("instance"))).first()[0]
    scan_udf = make_batch_udf(
        keyed_docs.sparkSession,
        _find_mentions,
        _MENTIONS_SCHEMA,
        wanted=wanted,
        lengths=lengths,
    )
    scanned = materialize(
        keyed_docs.select("key", scan_udf("text").alias("mentions")), "mentions"
    )
    mentions = scanned.select("key", inline("mentions"))
    if targets is not None:
        matched = skew_join(
            mentions.where(~col("by_form")), targets, "instance", "left_semi"
        )
        mentions = mentions.where("by_form").unionByName(matched)
    return scanned, mentions


def _find_candidates(
    texts: DataFrame,
    patterns: DataFrame,
    targets: DataFrame | None,
    settings: BootstrapSettings,
) -> DataFrame:
    """Find instances outside the graph that are adjacent to ``patterns`` sufficiently often."""
    neighbours = map_batches(
        texts,
        _count_neighbours,
        f"instance string, patterns {_CONTEXTS_SCHEMA}, beside long",
        phrases=_build_bit_filter(patterns, col("phrase")),
        wanted=_build_bit_filter(patterns, F.crc32(concat_ws(" ", "side", "words"))),
    )
    neighbours = neighbours.groupBy("instance", "patterns").agg(
        F.sum("beside").alias("beside")
    )
    if targets is not None:
        neighbours = skew_join(neighbours, targets, "instance", "left_anti")
    matched = skew_join(
        neighbours.select("*", inline("patterns")), patterns, _PATTERN_KEYS
    )
    # Deduplicate so that a mention matching several confident patterns is counted once.
    matched = matched.select(*neighbours.columns).distinct()
    words = materialize(
        matched.groupBy("instance").agg(F.sum("beside").alias("beside")), "words"
    )
    if words.isEmpty():
        return words.select("instance")
    wanted = _build_bit_filter(words, F.crc32("instance"))
    counts = map_batches(
        texts, _count_tokens, "instance string, occurrences long", wanted=wanted
    )
    occurrences = counts.groupBy("instance").agg(
        F.sum("occurrences").alias("occurrences")
    )
    meets_threshold = col("beside") / col("occurrences") >= settings.min_word_share
    candidates = words.join(occurrences, "instance").where(meets_threshold)
    return materialize(candidates.select("instance"), "proposed")


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Build pattern-to-instance edges, weighted by their ``share`` of the pattern's occurrences.

    Patterns adjacent to fewer than ``min_support`` distinct instances can never qualify, so they
    are pruned.
    """
    edges = (
        mentions.select("instance", inline("patterns"))
        .groupBy(*_PATTERN_KEYS, "instance")
        .count()
    )
    eligible = (
        edges.groupBy(*_PATTERN_KEYS)
        .agg(F.count("*").alias("instances"), F.sum("count").alias("mentions"))
        .where(col("instances") >= settings.min_support)
    )
    eligible = materialize(eligible, "patterns")
    wanted = _build_bit_filter(eligible, col("phrase"))
    counts = map_batches(
        texts, _count_phrases, "phrase long, occurrences long", wanted=wanted
    )
    occurrences = counts.groupBy("phrase").agg(
        F.sum("occurrences").alias("occurrences")
    )
    share = col("count") / (greatest("occurrences", "mentions") + settings.prior)
    graph = skew_join(
        edges, eligible.join(occurrences, "phrase", "left"), _PATTERN_KEYS
    )
    return materialize(
        graph.select(*_PATTERN_KEYS, "instance", share.alias("share")), "graph"
    )


def _bootstrap(
    graph: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Propagate confidence until convergence; return trusted instances and confident patterns."""
    trusted = seeds.select(
        "instance", lit(1.0).alias("confidence"), lit(0).alias("turn")
    )
    iteration = 0
    while True:
        iteration += 1
        patterns = (
            skew_join(graph, trusted, "instance")
            .groupBy(*_PATTERN_KEYS)
            .agg(
                F.count("*").alias("support"),
                F.round(F.sum(col("share") * col("confidence")), 9).alias("confidence"),
            )
            .where(col("support") >= settings.min_support)
            .where(col("confidence") >= settings.min_pattern_confidence)
        )
        patterns = materialize(patterns, "confident")
        # Patterns on the same side overlap, so use only the highest confidence from each side.
        error_before, error_after = (
            1 - F.max(when(col("side") == side, col("confidence")).otherwise(0))
            for side in ("before", "after")
        )
        promoted = (
            skew_join(graph, patterns, _PATTERN_KEYS)
            .groupBy("instance")
            .agg(
                (1 - error_before * error_after).alias("confidence"),
                lit(iteration).alias("turn"),
            )
            .where(col("confidence") >= settings.min_instance_confidence)
            .join(trusted, "instance", "left_anti")
        )
        promoted = materialize(promoted, "promoted")
        if promoted.isEmpty():
            return trusted, patterns
        trusted = materialize(trusted.unionByName(promoted), "trusted")


def _build_bit_filter(df: DataFrame, hash_expr: Column) -> Broadcast:
    """Build and broadcast a fixed-size, single-hash Bloom filter of ``hash_expr`` over ``df``."""
    bit = pmod(hash_expr, lit(FILTER_BITS))
    bitmasks = df.groupBy(shiftright(bit, 6).alias("cell")).agg(
        bit_or(call_function("shiftleft", lit(1).cast("long"), (bit % 64).cast("int")))
    )
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for index, mask in bitmasks.collect():
        bits[index] = mask
    return df.sparkSession.sparkContext.broadcast(bits)


def _might_contain(
    bits: np.ndarray | memoryview, hashes: np.ndarray | int
) -> np.ndarray | bool:
    bit = hashes & (FILTER_BITS - 1)
    return bits[bit >> 6] >> (bit & 63) & 1 == 1


def _count_phrases(batches: Batches, wanted: Broadcast) -> Batches:
    """Count the unigrams and bigrams that pass the ``wanted`` filter."""
    for batch in batches:
        for chunk in chunk_slices(byte_lengths(batch[0]), 4 << 20):
            texts = batch[0][chunk].drop_null().to_pylist()
            hashes = np.concatenate(
                [_hash_phrases(_words(text)) for text in [b"", *texts]]
            )
            passes_filter = _might_contain(wanted.value, hashes)
            hashes, occurrences = np.unique(hashes[passes_filter], return_counts=True)
            yield pa.record_batch({"phrase": hashes, "occurrences": occurrences})


def _count_neighbours(
    batches: Batches, phrases: Broadcast, wanted: Broadcast
) -> Batches:
    """Count each plain token per combination of adjacent patterns passing the ``wanted`` filter."""
    bits = memoryview(wanted.value)

    def iter_neighbours(text: str) -> Iterator[tuple]:
        # Prefilter ASCII text only: words split on ASCII delimiters, so in other text a pattern
        # may be joined to the adjacent token.
        if (
            text.isascii()
            and not _might_contain(
                phrases.value, _hash_phrases(_words(text.encode()))
            ).any()
        ):
            return
        for instance, start, end in _plain_tokens(text):
            if patterns := tuple(
                _build_pattern(side, words)
                for side, words in _contexts(text, start, end)
                if _might_contain(bits, crc32(b" ".join([side.encode(), *words])))
            ):
                yield instance, patterns

    for counts in _count_in_chunks(batches, iter_neighbours):
        instances, patterns = zip(*counts)
        columns = (
            pa.array(instances),
            pa.array(patterns, _CONTEXTS_TYPE),
            pa.array(counts.values()),
        )
        yield pa.record_batch(list(columns), ["instance", "patterns", "beside"])


def _count_tokens(batches: Batches, wanted: Broadcast) -> Batches:
    """Count the plain tokens that pass the ``wanted`` filter."""
    bits = memoryview(wanted.value)

    def iter_tokens(text: str) -> Iterator[str]:
        return (
            token
            for token, _, _ in _plain_tokens(text)
            if _might_contain(bits, crc32(token.encode()))
        )

    for counts in _count_in_chunks(batches, iter_tokens):
        yield pa.record_batch(
            {"instance": list(counts), "occurrences": list(counts.values())}
        )


def _count_in_chunks(
    batches: Batches, extract: Callable[[str], Iterator]
) -> Iterator[Counter]:
    for batch in batches:
        for chunk in chunk_slices(byte_lengths(batch[0]), 4 << 20):
            texts = batch[0][chunk].drop_null().to_pylist()
            if counts := Counter(item for text in texts for item in extract(text)):
                yield counts


def _plain_tokens(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield lowercased tokens with their offsets, skipping rule matches and likely identifiers."""
    for start, end in candidate_spans(text, _find_rule_spans(text)):
        if not looks_like_identifier(token := text[start:end]):
            yield token.lower(), start, end


def _find_rule_spans(text: str) -> list[Span]:
    return rule_spans(text) if passes_prefilter(text) else []


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _hash_phrases(words: list[bytes]) -> np.ndarray:
    """Return all unigram hashes followed by all bigram hashes."""
    unigrams = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )
    return np.concatenate([unigrams, unigrams[:-1] * 0x2545F4914F6CDD1D + unigrams[1:]])


def _find_mentions(
    texts: pa.Array, wanted: Broadcast | None, lengths: list[int]
) -> pa.Array:
    bits = None if wanted is None else memoryview(wanted.value)
    results = []
    for chunk in chunk_slices(byte_lengths(texts), 1 << 20):
        mentions = [
            _extract_mentions(text or "", bits, lengths)
            for text in texts[chunk].to_pylist()
        ]
        results.append(pa.array(mentions, pa.list_(_MENTION_TYPE)))
    return pa.concat_arrays(results)


def _extract_mentions(
    text: str, wanted: memoryview | None, lengths: list[int]
) -> list[tuple]:
    """Extract rule matches and candidate mentions. Candidates have a null kind.

    Candidates are identifier-like or pass the ``wanted`` filter. ``lengths`` holds the lengths of
    the target strings that are not a single token.
    """
    if wanted is None and not passes_prefilter(text):
        return []

    def passes_filter(mention: str) -> bool:
        return wanted is not None and _might_contain(
            wanted, crc32(mention.lower().encode())
        )

    rule_matches = _find_rule_spans(text)
    spans = dict.fromkeys(rule_matches, True)
    for start, end in candidate_spans(text, rule_matches):
        if (
            by_form := looks_like_identifier(token := text[start:end])
        ) or passes_filter(token):
            spans[None, start, end] = by_form
    for start, end in (
        word_aligned_spans(text, rule_matches, lengths) if lengths else ()
    ):
        if passes_filter(text[start:end]):
            spans.setdefault((None, start, end), False)
    return [
        (
            kind,
            start,
            end,
            text[start:end].lower(),
            by_form,
            _extract_patterns(text, start, end),
        )
        for (kind, start, end), by_form in spans.items()
    ]


def _extract_patterns(text: str, start: int, end: int) -> list[tuple[str, str, int]]:
    return [_build_pattern(side, words) for side, words in _contexts(text, start, end)]


def _build_pattern(side: str, words: list[bytes]) -> tuple[str, str, int]:
    return side, b" ".join(words).decode(), int(_hash_phrases(words)[-1])


def _contexts(text: str, start: int, end: int) -> list[tuple[str, list[bytes]]]:
    before = _words(text[max(start - CONTEXT_RADIUS, 0) : start].encode())
    after = _words(text[end : end + CONTEXT_RADIUS].encode())
    contexts = [("before", before[-count:]) for count in (1, 2) if count <= len(before)]
    contexts += [("after", after[:count]) for count in (1, 2) if count <= len(after)]
    return contexts


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact(text: str, text_spans: list[dict]) -> str:
        parts, position = [], 0
        for span in text_spans:
            if span["start"] >= position:
                parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
            position = max(position, span["end"])
        return "".join(parts) + text[position:]

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [text and redact(text, text_spans) for text, text_spans in pairs], pa.string()
    )
