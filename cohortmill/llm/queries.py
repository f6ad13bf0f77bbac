"""Queries that run each operator on a full corpus table with its production settings.

The corpus folder contains ``documents``, ``labels``, ``embeddings`` and ``conversations`` as
Parquet. Large operator outputs are reported as digests, which can be compared across runs.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from cohortmill.llm.bpe import encode_documents
from cohortmill.llm.chat import format_conversations
from cohortmill.llm.embedding_dedup import StableHashing, near_duplicate_vectors
from cohortmill.llm.mixing import Mix, mix_sources, cyclic_weights
from cohortmill.llm.neighbours import build_index
from cohortmill.llm.pii import DISCOVERED_KIND, detect_pii
from cohortmill.llm.pii_rules import KINDS
from cohortmill.llm.quality import (
    QualityModel,
    fit_quality_model,
    compute_document_statistics,
)
from cohortmill.llm.simhash import near_duplicate_documents
from cohortmill.llm.substring_dedup import remove_repeated_passages
from cohortmill.llm.token_files import read_tokens, write_tokens
from cohortmill.sources.tables import ParquetFolder
from cohortmill.storage import new_scratch_path

MIN_QUALITY = 0.3
SIMHASH_PARAMS = {"shingle_words": 4, "max_distance": 4}
EOS_TOKEN_ID = 2
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(ParquetFolder(folder).location(name))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> Path:
    """Return the production tokenizer path; the directory defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the deterministic 20% evaluation split. False for null ids."""
    return (crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def fit_production_classifier(doc_stats: DataFrame, folder: str) -> QualityModel:
    """Fit the quality classifier on the corpus labels, excluding the held-out split."""
    labels = read_corpus_table(doc_stats.sparkSession, folder, "labels")
    return fit_quality_model(doc_stats, labels.where(~is_held_out(col("doc_id"))))


def build_production_mix(docs: DataFrame) -> Mix:
    """Build a mix of 1.5x the corpus, cycling source weights 5, 2, 1, each source capped at 2x."""
    return mix_sources(docs, cyclic_weights([5, 2, 1]), volume=1.5, max_repeats=2)


def round_trip_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``n_tokens``, digests of its ids and decoded text, and its ``ids``."""
    return encode_documents(docs, get_tokenizer_path(), with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's same-label links and duplicate group at a cosine threshold of 0.98."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return near_duplicate_vectors(embeddings, StableHashing(threshold=0.98))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the roles in each conversation and format it as ChatML."""
    return format_conversations(read_corpus_table(spark, folder, "conversations"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document removal of passages of 50+ bytes that also occur under a smaller id."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents"), min_length=50
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return round_trip_documents(read_corpus_table(spark, folder, "documents")).drop(
        "ids"
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming distance <= 4."""
    return near_duplicate_documents(
        read_corpus_table(spark, folder, "documents"), **SIMHASH_PARAMS
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the production mix uses from each document."""
    return build_production_mix(read_corpus_table(spark, folder, "documents")).usage()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    doc_stats = compute_document_statistics(
        read_corpus_table(spark, folder, "documents")
    )
    scored = fit_production_classifier(doc_stats, folder).score_statistics(doc_stats)
    return scored.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, counts by kind, and a digest of the rule-based spans."""

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    rule_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    pii_result = detect_pii(read_corpus_table(spark, folder, "documents"))
    return pii_result.spans().select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in KINDS],
        sha2(array_join(transform(rule_spans, format_span), ","), 256).alias(
            "base_sha256"
        ),
        array_join(transform("spans", format_span), ",").alias("spans"),
        count_spans(DISCOVERED_KIND).alias("n_discovered"),
    )


def token_file_index(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    target = target or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, folder, "documents")
    write_tokens(docs, target, get_tokenizer_path(), EOS_TOKEN_ID)
    tokens = read_tokens(spark, target)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_ID_MODULUS == 0)
    return build_index(embeddings).search(queries, NUM_NEIGHBOURS)
