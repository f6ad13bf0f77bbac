"""Test piecewise encoding and tree merging against the reference tokenizers library."""

import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from cohortmill.llm.arrays import flatten_bytes
from cohortmill.llm.bpe import (
    EncodedText,
    merge_encodings,
    decode_documents,
    encode_documents,
    split_into_leaves,
)
from cohortmill.llm.piece_cache import PieceCache
from cohortmill.llm.tokenizer import Codec
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_test_df,
    generate_text,
    tokenizer_path,
)
from tests.support.compare import assert_same_rows

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *"aAeJsSt'!.1<|> \n\t\r\x0b\x1c \u0085 　éΣİ漢🙂̖́̌가",
    *[
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "̸",
        "=",
    ],
]
REPEATED_FRAGMENTS = st.tuples(
    st.sampled_from(EDGE_CASE_FRAGMENTS), st.sampled_from([1, 1, 1, 1, 2, 3, 70, 201])
)
TEXTS = st.lists(REPEATED_FRAGMENTS, max_size=25).map(
    lambda parts: "".join(fragment * n for fragment, n in parts)
)


@cache
def both(name: str) -> tuple[Codec, Tokenizer]:
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    return Codec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_with_reference(reference: Tokenizer, text: str | None) -> list[int]:
    return reference.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | TEXTS | st.text(), min_size=1, max_size=4))
def test_piecewise_encoding_matches_reference(name, texts):
    codec, reference = both(name)
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [encode_with_reference(reference, text) for text in texts]
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        ids.to_pylist(), False
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=200, deadline=None)
@given(TEXTS, st.sampled_from([9, 100, 300]))
def test_merged_leaf_encodings_match_reference(name, text, leaf_size):
    codec, reference = both(name)
    leaves = [
        EncodedText(leaf, np.array(codec.encode_one(leaf), int))
        for leaf in split_into_leaves(text, leaf_size)
    ]
    assert merge_encodings(leaves, codec).ids.tolist() == encode_with_reference(
        reference, text
    )


def test_merge_reencodes_only_leaf_boundaries_in_text_without_separators(monkeypatch):
    codec, reference = both(TOKENIZERS[0])
    text = "".join(filter(str.isalpha, generate_text(random.Random(1), 8_000)))
    leaves = [
        EncodedText(leaf, np.array(codec.encode_one(leaf)))
        for leaf in split_into_leaves(text, 8_000)
    ]
    windows, encode_one = [], codec.encode_one
    monkeypatch.setattr(
        codec, "encode_one", lambda window: windows.append(window) or encode_one(window)
    )
    assert merge_encodings(leaves, codec).ids.tolist() == encode_with_reference(
        reference, text
    )
    assert sum(map(len, windows)) < len(text) / 10


def test_full_cache_encodes_only_cache_misses():
    misses = []

    def encode_as_bytes(pieces: list[str]) -> pa.Array:
        misses.extend(pieces)
        return pa.array(
            [list(piece.encode()) for piece in pieces], pa.list_(pa.int32())
        )

    piece_cache = PieceCache(encode_as_bytes, capacity=50)
    words = ["x" * 25, *map(str, range(80)), "x" * 24]
    for expected in (words, words[:1] + words[51:]):
        misses.clear()
        ids = piece_cache.ids_of(*flatten_bytes(pa.array(words * 2)))
        assert ids.to_pylist() == [list(word.encode()) for word in words * 2]
        assert sorted(misses) == sorted(expected)


def test_unsplittable_tokenizer_falls_back_to_full_text_encoding():
    reference = Tokenizer.from_file(tokenizer_path(TOKENIZERS[1]))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "Pieces, if cut,\nwould each gain a space."
    assert Codec(reference.to_str()).encode(pa.array([text]))[
        0
    ].as_py() == encode_with_reference(reference, text)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encodes_and_decodes_documents_of_any_length(spark, name):
    rng, reference = random.Random(2), both(name)[1]
    long_text = generate_text(rng, 3_000)
    rows = [*enumerate([*EDGE_CASE_TEXTS, long_text, " " * 900, "a<|endoftext|>" * 99])]
    rows += [
        (8, long_text),
        (8, long_text.upper()),
        (None, long_text),
        (None, "short"),
        rows[3],
    ]
    encoded_df = encode_documents(
        create_test_df(spark, rows), tokenizer_path(name), leaf_size=200
    )
    expected_ids = [encode_with_reference(reference, text) for _, text in rows]
    expected = [
        (row[0], ids, reference.decode(ids, False))
        for row, ids in zip(rows, expected_ids)
    ]
    assert_same_rows(decode_documents(encoded_df, tokenizer_path(name)), expected)


def test_empty_table_and_null_ids(spark):
    assert encode_documents(create_test_df(spark, []), tokenizer_path()).collect() == []
    encoded_df = create_test_df(spark, [(1, None)], "doc_id long, ids array<int>")
    assert_same_rows(decode_documents(encoded_df, tokenizer_path()), [(1, [], "")])
