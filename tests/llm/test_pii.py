"""Test PII rules against reference regexes, and test pattern-based identifier discovery.

All addresses, numbers and account names in this file are synthetic.
"""

import hashlib
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit

from cohortmill.llm.pii import detect_pii
from cohortmill.llm.pii_rules import candidate_spans, rule_spans
from cohortmill.llm.queries import personal_data_spans
from tests.llm.support import EDGE_CASE_TEXTS, create_test_df, generate_text
from tests.support.compare import assert_same_rows

PII_FRAGMENTS = [*"0125@.-+ ()aé_%", "255", "256", "007"]
PII_FRAGMENTS += ["4111 1111 1111 1111", "1.2.3.4", "x@y.zz", "+1 555"]


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value: str) -> bool:
        doubled = "".join(
            str(digit * (1 + i % 2))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 12 <= len(extract_digits(s)) <= 19 and is_luhn_valid(s),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 9 <= len(extract_digits(s)) <= 15,
        ),
    }
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join))
def test_rules_match_reference_regexes(text):
    assert rule_spans(text) == reference_pii_spans(text)


@pytest.mark.parametrize("unit", ["a", "7", "7 ", "7.", "a@", "+1", "a.", "(1", "_-"])
def test_scans_repetitive_input_in_linear_time(unit):
    text = unit * 100_000 + "@"
    start_time = time.process_time()
    list(candidate_spans(text, rule_spans(text)))
    assert time.process_time() - start_time < 3


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(9)
    texts = [
        f"Please reach me at user{n}@example.org {generate_text(rng, 5)}"
        for n in range(30)
    ]
    # The first iteration discovers these handles, which then seed the "account name" pattern.
    texts += [f"Or reach me at @handle_{n} {generate_text(rng, 5)}" for n in range(6)]
    texts += [
        f"{generate_text(rng, 5)} Account name: @handle_{n % 6}" for n in range(24)
    ]
    # "the" also precedes seeds, but mostly precedes ordinary words.
    texts += [
        f"the 10.0.0.{n} " + " the ".join(generate_text(rng, 9).split())
        for n in range(10)
    ]
    # Duplicates of a single document must not establish a pattern.
    texts += ["serial code 192.0.2.1"] * 20
    return (
        dict(enumerate(texts))
        | {
            500: "🙂 Account name: ZX-99812, and later just zx-99812.",
            501: "In the ISO-9001 norm, serial code AB-12345 is from 2024-03-01.",
            502: "Call +4111 1111 1111 116 or 1.2.3.4@example.org now",
        }
        | dict(enumerate(EDGE_CASE_TEXTS, 600))
    )


@pytest.fixture(scope="module")
def found(spark, texts):
    rows = [*texts.items(), (500, texts[500]), (None, texts[0])]
    return detect_pii(create_test_df(spark, rows).withColumn("length", lit(-1)))


def test_patterns_discover_identifiers_iteratively(found):
    iterations = dict(found.discovered.select("instance", "turn").collect())
    assert iterations == {f"@handle_{n}": 1 for n in range(6)} | {"zx-99812": 2}
    patterns = {row.words for row in found.patterns.collect()}
    assert {"me at", "account name"} <= patterns and not {"the", "code"} & patterns


def test_spans_include_rule_matches_and_discovered_identifiers(found, texts):
    rows = found.spans().collect()
    assert len(rows) == len(texts) + 2
    spans = {doc_id: list(map(tuple, doc_spans)) for doc_id, doc_spans in rows}
    for doc_id, text in texts.items():
        assert [
            span for span in spans[doc_id] if span[0] != "identifier"
        ] == reference_pii_spans(text or "")
    assert spans[500] == [("identifier", 16, 24), ("identifier", 41, 49)]
    assert spans[501] == [] and spans[None] == spans[0]


def test_redaction_preserves_non_pii_data(found, texts):
    rows = found.redacted(length=length, absent=length).collect()
    redacted = {row.doc_id: (row.text, row.length) for row in rows}
    assert len(rows) == len(texts) + 2 and {row.spans for row in rows} == {"extra"}
    assert (
        redacted[500][0]
        == "🙂 Account name: [IDENTIFIER], and later just [IDENTIFIER]."
    )
    assert redacted[502] == ("Call [PHONE] or [EMAIL] now", 27)
    assert all(
        redacted[doc_id] == (texts[doc_id], -1)
        for doc_id in texts
        if doc_id == 501 or doc_id >= 600
    )


def test_known_identifiers_are_seeds(spark):
    known_df = create_test_df(spark, [("emp-00042",)], "instance string")
    result = detect_pii(create_test_df(spark, [(1, "Badge EMP-00042")]), known=known_df)
    assert_same_rows(result.spans(), [(1, [("identifier", 6, 15)])])


def test_redacts_known_identifiers_in_any_format(spark):
    # These names are synthetic.
    names = ["John.Smith", "bo", "x7", "Ann O'Neil", "#zoë", "", None]
    known_df = create_test_df(spark, [(name,) for name in names], "instance string")
    texts = [
        "ask john.smith or BO about both",
        "x7, x77",
        "ann o'neil, not ann o'neill; #Zoë",
    ]
    redacted_df = detect_pii(
        create_test_df(spark, enumerate(texts)), known=known_df
    ).redacted()
    assert dict(redacted_df.select("doc_id", "text").collect()) == {
        0: "ask [IDENTIFIER] or [IDENTIFIER] about both",
        1: "[IDENTIFIER], x77",
        2: "[IDENTIFIER], not ann o'neill; [IDENTIFIER]",
    }


def test_patterns_discover_identifiers_in_any_format_but_ignore_common_words(spark):
    # These addresses and names are synthetic.
    names = ["john.smith", "bo", "x7"]
    texts = ["so John.Smith wrote", "nickname quux", "reach me at the desk"]
    texts += [f"reach me at user{n}@example.org" for n in range(30)]
    texts += [f"reach me at {name}" for name in names]
    texts += [f"nickname {name}" for name in names] * 2 + ["over the hill"] * 20
    result = detect_pii(create_test_df(spark, enumerate(texts)))
    iterations = dict(result.discovered.select("instance", "turn").collect())
    assert iterations == dict.fromkeys(names, 1) | {"quux": 2}
    redacted = dict(
        result.redacted().where("doc_id < 3").select("doc_id", "text").collect()
    )
    assert redacted == {
        0: "so [IDENTIFIER] wrote",
        1: "nickname [IDENTIFIER]",
        2: texts[2],
    }


def test_report_matches_reference_on_sample_corpus(spark, sample_data):
    sf_dir = sample_data / "sf0.01"
    expected = []
    for doc in spark.read.parquet(str(sf_dir / "documents.parquet")).collect():
        spans = reference_pii_spans(doc.text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append((doc.doc_id, *counts, digest, serialized, 0))
    assert_same_rows(personal_data_spans(spark, str(sf_dir)), expected)


def test_empty_table(spark):
    assert detect_pii(create_test_df(spark, [])).spans().collect() == []
