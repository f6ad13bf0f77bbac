"""Prepare raw documents for training: filter, deduplicate, redact, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All but the
last preserve the input columns. See the underlying operators for edge-case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cohortmill.llm import queries
from cohortmill.llm.pii import detect_pii
from cohortmill.llm.quality import compute_document_statistics
from cohortmill.llm.simhash import drop_near_duplicates
from cohortmill.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the classifier and drop low-quality documents. Keep all rows if there are no labels."""
    model = queries.fit_production_classifier(compute_document_statistics(docs), sf_dir)
    return model.keep(docs, queries.MIN_QUALITY)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each SimHash cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs, **queries.SIMHASH_PARAMS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped."""
    return detect_pii(docs).redacted(n_chars=length)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents by source weight, at most twice each. Blank ones are dropped."""
    return queries.build_production_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids`` with digests of the IDs and decoded text. Treat null text as empty."""
    return queries.round_trip_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
