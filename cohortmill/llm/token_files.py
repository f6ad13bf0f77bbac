"""Write a corpus as compressed token ids and read it back.

A token folder is a Parquet dataset with one row per block of whole documents:

===============  =========================================================================
``part``         range partition index; partitions are ordered by document id
``first_token``  token offset of the block within its partition
``n_tokens``     number of tokens in the block
``doc_ids``      document ids in the block, ascending
``lengths``      token count of each document, including the end token
``code``         token ids, range coded and checksummed (:mod:`cohortmill.llm.range_coder`)
===============  =========================================================================

Parquet is only the container. It lets Spark commit the files safely on any storage, split them
at block boundaries, and read the index columns without the compressed payload.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)

from cohortmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    byte_lengths,
    lengths_to_offsets,
    chunk_slices,
)
from cohortmill.llm.range_coder import CorruptBlockError, compress, decompress
from cohortmill.llm.shipping import Batches, map_batches
from cohortmill.llm.tokenizer import BATCH_BYTES, Codec, codec_for, broadcast_tokenizer

BLOCK_SCHEMA = (
    "part int, first_token long, n_tokens long, doc_ids array<long>, lengths array<int>, "
    "code binary"
)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_tokens: int = 2_000_000,
) -> None:
    """Tokenize each document in full, append ``end_id``, and write in document id order.

    ``path`` must not exist yet. A block is flushed once it reaches ``block_tokens`` tokens. Null
    text is treated as empty and yields only ``end_id``. Null ids sort last. Rows with the same id,
    including duplicates, are all written, ordered by a hash of their text. Other columns are
    ignored, and empty input produces a dataset with no blocks.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        col(text_column).alias("text"),
        xxhash64(text_column).alias("digest"),
    )
    sort_keys = [asc_nulls_last("id"), "digest"]
    partitioned = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = map_batches(
        partitioned.select(spark_partition_id().alias("part"), "id", "text"),
        _write_blocks,
        BLOCK_SCHEMA,
        tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        end_id=end_id,
        block_tokens=block_tokens,
    )
    # Rows are megabytes long and already compressed.
    parquet_options = {
        "parquet.block.size": 32 << 20,
        "parquet.page.size.row.check.min": 1,
    }
    blocks.write.options(**parquet_options).parquet(path, compression="none")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned
    32-bit integers, ready for ``numpy.frombuffer``. A corrupt block fails the read.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per shuffle partition of the writing job, regardless of corpus size.
    partition_sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    with_offsets = blocks.join(
        broadcast(partition_sizes.select("part", partition_offset.alias("before"))),
        "part",
    )
    start = (col("before") + col("first_token")).alias("start")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        with_offsets.select(start, "doc_ids", "lengths", "code"), _read_blocks, schema
    )


def _write_blocks(
    batches: Batches, tokenizer: Broadcast, end_id: int, block_tokens: int
) -> Batches:
    codec = codec_for(tokenizer.value)
    tokens_written = 0
    for docs in _encode_in_blocks(batches, codec, block_tokens):
        offsets = docs["ids"].offsets.to_numpy()
        ids = np.insert(
            docs["ids"].flatten().to_numpy(), offsets[1:] - offsets[0], end_id
        )
        single_list_offsets = np.array([0, docs.num_rows])
        yield pa.record_batch(
            {
                "part": docs["part"][:1],
                "first_token": [tokens_written],
                "n_tokens": [len(ids)],
                "doc_ids": to_list_array(docs["id"], single_list_offsets),
                "lengths": to_list_array(np.diff(offsets) + 1, single_list_offsets),
                "code": [compress(ids, max(codec.vocabulary_size, end_id + 1))],
            }
        )
        tokens_written += len(ids)


def _encode_in_blocks(batches: Batches, codec: Codec, block_tokens: int) -> Batches:
    """Tokenize documents and yield one record batch per block."""
    buffered, remaining_tokens = [], block_tokens
    for batch in batches:
        for chunk in chunk_slices(byte_lengths(batch["text"]), BATCH_BYTES):
            rows = batch[chunk]
            docs = rows.drop_columns("text").append_column(
                "ids", codec.encode(rows["text"])
            )
            while docs.num_rows:
                cumulative_tokens = np.cumsum(
                    np.diff(docs["ids"].offsets.to_numpy()) + 1
                )
                num_docs = min(
                    np.searchsorted(cumulative_tokens, remaining_tokens) + 1,
                    docs.num_rows,
                )
                buffered.append(docs[:num_docs])
                docs = docs[num_docs:]
                remaining_tokens = remaining_tokens - cumulative_tokens[num_docs - 1]
                if remaining_tokens <= 0:
                    yield pa.concat_batches(buffered)
                    buffered, remaining_tokens = [], block_tokens
    if buffered:
        yield pa.concat_batches(buffered)


def _read_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for start, doc_ids, lengths, payload in zip(*batch.columns):
            ids = decompress(payload.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "the documents' lengths do not add up to the block's"
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )
