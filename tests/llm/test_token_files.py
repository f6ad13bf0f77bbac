"""Test lossless round trips through the range coder and the token files."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, overlay
from tokenizers import Tokenizer

from cohortmill.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    compress,
    decompress,
)
from cohortmill.llm.token_files import read_tokens, write_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_test_df,
    generate_text,
    tokenizer_path,
)


def bits_per_id(token_ids: np.ndarray) -> float:
    block = compress(token_ids, 50_000)
    assert np.array_equal(decompress(block), token_ids)
    return 8 * len(block) / len(token_ids)


@settings(max_examples=30, deadline=None)
@given(
    st.sampled_from([0, 1, 2, 511, 512, 513, 9_000]),
    st.sampled_from([1, 2, 256, 49_408, 65_536, MAX_VOCABULARY]),
    st.sampled_from([1.01, 1.5, 6.0]),
    st.integers(0, 999),
)
def test_round_trip(count, vocab_size, skew, seed):
    token_ids = -np.random.default_rng(seed).zipf(skew, count) % vocab_size
    assert np.array_equal(decompress(compress(token_ids, vocab_size)), token_ids)


def test_each_context_order_improves_compression():
    rng, count = np.random.default_rng(0), 200_000
    assert bits_per_id(rng.integers(0, 50_000, count)) < 17
    assert bits_per_id(rng.integers(0, 16, count)) < 4.5
    assert bits_per_id(np.resize(rng.permutation(1_000), count)) < 1
    # Each id is the sum of the previous two, so only an order-2 context can predict it.
    token_ids = [1, 1]
    while len(token_ids) < count:
        token_ids.append((token_ids[-1] + token_ids[-2]) % 625)
    assert bits_per_id(np.array(token_ids)) < 1.5


def test_rejects_corrupt_blocks_and_out_of_vocabulary_ids():
    block = compress(np.arange(40), 100)
    for i in range(len(block)):
        with pytest.raises(CorruptBlockError):
            decompress(block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :])
    with pytest.raises(CorruptBlockError):
        decompress(block[:-4])
    with pytest.raises(ValueError):
        compress(np.array([100]), 100)


def test_documents_round_trip_in_doc_id_order(sliced_spark, tmp_path):
    rng = random.Random(4)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 5_000),
        *(generate_text(rng, 30) for _ in range(30)),
    ]
    rows = list(zip(rng.sample(range(-20, 900), len(texts)), texts))
    rows += [rows[12], (None, "last of all")]
    output_dir = str(tmp_path / "tokens")
    write_tokens(
        create_test_df(sliced_spark, rows),
        output_dir,
        tokenizer_path(),
        2,
        block_tokens=300,
    )

    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        start += len(token_ids)
    actual = sorted(
        read_tokens(sliced_spark, output_dir).collect(), key=lambda row: row.start
    )
    assert list(map(tuple, actual)) == expected
    blocks_df = sliced_spark.read.parquet(output_dir)
    assert 1 < blocks_df.select("part").distinct().count() < blocks_df.count()

    # Deliberately corrupt the blocks to trigger a checksum failure.
    corrupted_df = blocks_df.withColumn(
        "code", overlay("code", lit(b"\x00\xff\x00"), 25)
    )
    corrupted_df.write.parquet(f"{output_dir}-damaged")
    with pytest.raises(PythonException, match="checksum"):
        read_tokens(sliced_spark, f"{output_dir}-damaged").collect()


def test_empty_table(spark, tmp_path):
    write_tokens(
        create_test_df(spark, []), str(tmp_path / "tokens"), tokenizer_path(), 2
    )
    assert read_tokens(spark, str(tmp_path / "tokens")).collect() == []
