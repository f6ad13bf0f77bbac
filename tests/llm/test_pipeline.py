"""Test each stage of the corpus pipeline. Rows added to the sample data are synthetic."""

import hashlib
from collections import Counter
from itertools import cycle

from tokenizers import Tokenizer

import corpus_pipeline
from cohortmill.llm.pii_rules import rule_spans
from cohortmill.llm.queries import read_corpus_table
from cohortmill.llm.simhash import fingerprint
from cohortmill.storage import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_test_df,
    compute_components_and_degrees,
    allocate_capped_budget,
    count_words,
    tokenizer_path,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_produces_expected_output(spark, sample_data):
    sf_dir = str(sample_data / "sf0.001")
    rows = read_corpus_table(spark, sf_dir, "documents").collect()
    rows += [
        *((n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS, 900)),
        *rows[:5],
    ]
    docs = input_df = create_test_df(
        spark, [*rows, (None, *rows[7][1:])], DOCUMENTS_SCHEMA
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, sf_dir))
        results.append(docs.collect())
    filtered, deduped, redacted, mixed, encoded = results

    retained_ids = {row.doc_id for row in filtered}
    labels = read_corpus_table(spark, sf_dir, "labels").collect()
    assert sum(
        (row.doc_id in retained_ids) == row.quality for row in labels
    ) > 0.9 * len(labels)

    simhashes = [fingerprint((row.text or "").encode(), 4) for row in filtered]
    components, _ = compute_components_and_degrees(
        len(filtered), lambda a, b: (simhashes[a] ^ simhashes[b]).bit_count() <= 4
    )
    assert set(deduped) < set(filtered) and len(deduped) == len(
        set(map(min, components))
    )

    pii_free = {row for row in deduped if not rule_spans(row.text or "")}
    assert len(pii_free) < len(redacted) == len(deduped) and pii_free < set(redacted)
    assert not any(rule_spans(row.text or "") for row in redacted)
    assert all(row.n_chars == len(row.text) for row in set(redacted) - pii_free)

    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    sources = sorted(
        {row.source for row in redacted}, key=lambda src: (src is None, src)
    )
    sizes = {
        src: [count_words(row.text) for row in redacted if row.source == src]
        for src in sources
    }
    totals = {source: sum(word_counts) for source, word_counts in sizes.items()}
    weights = dict(zip(sources, cycle([5, 2, 1])))
    for source, target in allocate_capped_budget(
        totals, weights, 1.5 * sum(totals.values())
    ).items():
        sampled_words = sum(
            count_words(row.text) for row in mixed if row.source == source
        )
        assert abs(sampled_words - target) <= (max(sizes[source]) + 1) / 2

    reference = Tokenizer.from_file(tokenizer_path())
    texts = dict(row[:2] for row in mixed)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    for doc_id, *result in encoded:
        ids = reference.encode(texts[doc_id], add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = [
            hashlib.sha256(value.encode()).hexdigest() for value in digest_inputs
        ]
        assert result == [len(ids), *digests, ids]


def test_empty_corpus(spark, tmp_path):
    create_test_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_test_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
