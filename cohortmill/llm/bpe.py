"""BPE encoding and decoding, with long texts encoded in parallel and combined by a tree merge.

Short texts are encoded without a shuffle. Long texts are recursively split in half, at arbitrary
character positions, into short leaves. The leaves are distributed across the cluster and encoded
independently. Their token ids are then merged bottom-up: a window around each boundary is
re-encoded, and doubled in size until its tokens exactly match those of the half on either side.

A local match is sufficient because a token sequence is the BPE encoding of its text if and only if
every adjacent token pair is (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
)

from cohortmill.llm.arrays import byte_lengths, matrix_to_lists, chunk_slices
from cohortmill.llm.shipping import Batches, map_batches
from cohortmill.llm.tokenizer import BATCH_BYTES, Codec, codec_for, broadcast_tokenizer

INITIAL_RADIUS = 64
# Higher than BPE alone requires, because pre-tokenizers look ahead a few characters.
MIN_MATCHING_TOKENS = 4

_ENCODED_SCHEMA = "id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"
_LEAF_SCHEMA = "id long, digest string, leaf int, text string"


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str | os.PathLike,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    leaf_size: int = 32_768,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize documents, returning the id and the full text's token ``ids`` for each input row.

    Token ids match the ``tokenizers`` library with no special tokens, truncation or padding. Texts
    over ``leaf_size`` bytes are split into leaves of at most that many characters; only these texts
    are shuffled. Null text is treated as empty and yields no tokens. Null ids, duplicate ids and
    duplicate rows are preserved. Other columns are ignored, and empty input gives an empty result.

    ``with_decoded`` adds the ``text`` column of :func:`decode_documents` without needing a second
    Python worker.
    """
    tokenizer = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def apply_encoder(df: DataFrame, encoder: Callable[..., Batches]) -> DataFrame:
        if with_decoded:
            return map_batches(
                df,
                _encode_then_decode,
                _DECODED_SCHEMA,
                tokenizer=tokenizer,
                first=encoder,
            )
        return map_batches(df, encoder, _ENCODED_SCHEMA, tokenizer=tokenizer)

    texts_df = docs_df.select(
        col(id_column).cast("long").alias("id"),
        coalesce(text_column, lit("")).alias("text"),
    )
    is_long = octet_length("text") > leaf_size
    encoded_short_df = apply_encoder(
        texts_df.where(~is_long), partial(_encode, keep=["id"])
    )

    digest = concat_ws(":", "id", sha2("text", 256)).alias("digest")
    long_texts_df = texts_df.where(is_long).select("id", digest, "text")
    leaves_df = map_batches(
        long_texts_df, _split_documents, _LEAF_SCHEMA, leaf_size=leaf_size
    )
    encoded_leaves_df = map_batches(
        leaves_df.repartition("digest", "leaf"),
        _encode,
        f"{_LEAF_SCHEMA}, ids array<int>",
        tokenizer=tokenizer,
        keep=leaves_df.columns,
    )
    sorted_leaves_df = encoded_leaves_df.repartition("digest").sortWithinPartitions(
        "digest", "leaf"
    )
    encoded_long_df = apply_encoder(sorted_leaves_df, _merge_leaves)
    return encoded_short_df.unionByName(encoded_long_df).withColumnRenamed(
        "id", id_column
    )


def decode_documents(
    encoded_df: DataFrame,
    tokenizer_path: str | os.PathLike,
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return each row's id, token ``ids`` and decoded ``text``, including special tokens.

    A null token array is treated as empty and decodes to an empty string. Decoding is lossy if the
    tokenizer folds case or drops whitespace. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)
    ids = coalesce(ids_column, array()).cast("array<int>")
    tokens_df = encoded_df.select(
        col(id_column).cast("long").alias("id"), ids.alias("ids")
    )
    decoded_df = map_batches(
        tokens_df, _decode_batches, _DECODED_SCHEMA, tokenizer=tokenizer
    )
    return decoded_df.withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class EncodedText:
    """A text and the token ids produced by encoding it in isolation."""

    text: str
    ids: np.ndarray


def split_into_leaves(text: str, leaf_size: int) -> list[str]:
    """Recursively halve ``text`` into leaves of at most ``leaf_size`` characters."""
    if len(text) <= leaf_size:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_size) + split_into_leaves(
        text[middle:], leaf_size
    )


def merge_encodings(leaves: Sequence[EncodedText], codec: Codec) -> EncodedText:
    """Merge encoded leaves into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_encodings(leaves[:middle], codec)
    right = merge_encodings(leaves[middle:], codec)
    radius = max([INITIAL_RADIUS, *(2 * len(token) for token in codec.added_tokens)])
    while (ids := _splice_encodings(left, right, radius, codec)) is None:
        radius *= 2
    return EncodedText(left.text + right.text, ids)


def _splice_encodings(
    left: EncodedText, right: EncodedText, radius: int, codec: Codec
) -> np.ndarray | None:
    """Splice two encodings by re-encoding their boundary. Return None if the window is too small."""
    start = max(len(left.text) - radius, 0)
    stop = radius
    # Unicode normalisation reorders and composes runs of combining marks, so never split a run.
    while start > 0 and _is_combining_mark(left.text[start]):
        start -= 1
    while stop < len(right.text) and _is_combining_mark(right.text[stop]):
        stop += 1
    tail, head = left.text[start:], right.text[:stop]
    tail_ids, head_ids, window_ids = (
        np.array(codec.encode_one(text), np.int32) for text in (tail, head, tail + head)
    )

    # The tail shares its end with the left half and its start with the window, so tokens that match
    # both are aligned in all three sequences. The same applies to the head.
    prefix_len = _common_prefix_length(tail_ids, window_ids) if start > 0 else 0
    suffix_len = (
        _common_prefix_length(head_ids[::-1], window_ids[::-1])
        if stop < len(right.text)
        else 0
    )
    left_trim = len(tail_ids) - prefix_len
    right_trim = len(head_ids) - suffix_len
    if (
        start > 0
        and _common_prefix_length(tail_ids[::-1], left.ids[::-1])
        < left_trim + MIN_MATCHING_TOKENS
    ):
        return None
    if (
        stop < len(right.text)
        and _common_prefix_length(head_ids, right.ids)
        < right_trim + MIN_MATCHING_TOKENS
    ):
        return None
    boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
    return np.concatenate(
        [left.ids[: len(left.ids) - left_trim], boundary_ids, right.ids[right_trim:]]
    )


def _is_combining_mark(character: str) -> bool:
    return unicodedata.category(character).startswith("M")


def _common_prefix_length(ids: np.ndarray, other_ids: np.ndarray) -> int:
    """Return the length of the common prefix of two token id arrays."""
    min_length = min(len(ids), len(other_ids))
    return int(
        np.flatnonzero(ids[:min_length] != other_ids[:min_length]).min(
            initial=min_length
        )
    )


def _encode(batches: Batches, tokenizer: Broadcast, keep: list[str]) -> Batches:
    for batch in batches:
        codec = codec_for(tokenizer.value)
        for row_slice in chunk_slices(byte_lengths(batch["text"]), BATCH_BYTES):
            chunk = batch[row_slice]
            yield chunk.select(keep).append_column("ids", codec.encode(chunk["text"]))


def _decode_batches(batches: Batches, tokenizer: Broadcast) -> Batches:
    for batch in batches:
        codec = codec_for(tokenizer.value)
        for row_slice in chunk_slices(
            np.diff(batch["ids"].offsets.to_numpy()), BATCH_BYTES // 4
        ):
            chunk = batch[row_slice]
            yield chunk.append_column("text", codec.decode(chunk["ids"]))


def _encode_then_decode(
    batches: Batches, tokenizer: Broadcast, first: Callable[..., Batches]
) -> Batches:
    return _decode_batches(first(batches, tokenizer), tokenizer)


def _split_documents(batches: Batches, leaf_size: int) -> Batches:
    for batch in batches:
        for row_index, text in enumerate(batch["text"]):
            leaves = split_into_leaves(text.as_py(), leaf_size)
            doc_keys = batch.select(["id", "digest"]).take([row_index] * len(leaves))
            leaf_keys = doc_keys.append_column(
                "leaf", pa.array(range(len(leaves)), pa.int32())
            )
            yield leaf_keys.append_column("text", pa.array(leaves, pa.string()))


def _merge_leaves(batches: Batches, tokenizer: Broadcast) -> Batches:
    """Merge each document's leaves. Input is sorted and has one copy of each leaf per source row."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for _, doc_rows in groupby(rows, key=lambda row: row[1].as_py()):
        leaves, row_count = [], 0
        for doc_id, _, leaf_index, text, ids in doc_rows:
            row_count += 1
            if leaf_index.as_py() == len(leaves):
                leaves.append(EncodedText(text.as_py(), ids.values.to_numpy()))
        merged = merge_encodings(leaves, codec_for(tokenizer.value))
        result = {
            "id": pa.array([doc_id], pa.int64()),
            "ids": matrix_to_lists(merged.ids[None]),
        }
        yield from [pa.record_batch(result)] * (row_count // len(leaves))
