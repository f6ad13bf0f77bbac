"""Ingest analysts' CSV listing exports, whose schemas vary between files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_position,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    every,
    first,
    get,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
)

from cohortmill.operators.joins import skew_join
from cohortmill.schemas import BIGINT, BOOLEAN, MONEY, TEXT, build_schema
from cohortmill.sinks.versions import VersionedTable
from cohortmill.sources.arrivals import list_files
from cohortmill.sources.csv import read_records, split_records
from cohortmill.sources.tables import Source, read_table
from cohortmill.storage import cached, new_scratch_path

COLUMNS = dict(
    token_id=BIGINT,
    region=TEXT,
    asin=TEXT,
    title=TEXT,
    product_cost=MONEY,
    shipping_cost=MONEY,
    is_active=BOOLEAN,
)
ACCEPTED_SCHEMA = build_schema(file_name=TEXT, **COLUMNS)
REJECTED_SCHEMA = build_schema(
    file_name=TEXT, record_no=BIGINT, record=TEXT, reason=TEXT
)
# ``stamp`` identifies a file without reading it; ``digest`` is a checksum of its records.
LEDGER_SCHEMA = build_schema(
    file_name=TEXT, stamp=TEXT, digest=BIGINT, is_loaded=BOOLEAN
)

# Formats accepted on load. A plain cast would also accept "1e3", " 7" or "yes".
VALIDATION_PATTERNS = {
    BIGINT: r"-?[0-9]+",
    MONEY: r"-?[0-9]+(\.[0-9]{1,2})?",
    BOOLEAN: r"(?i)true|false",
}

# Candidate types for schema inference, narrowest first.
INFERENCE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "boolean": r"(?i)true|false",
}


class ExportTable:
    """Typed records from all loaded exports, with a quarantine table for rejected records.

    A load is committed by its final step, the write to the file ledger. A restart overwrites any
    uncommitted load, so no file is loaded twice or partially. A file with the same name as a
    previously loaded one is skipped if its records also match. Otherwise the entire file,
    including its header, is quarantined with the reason ``name_reused``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._accepted = VersionedTable(spark, f"{folder}/accepted", ACCEPTED_SCHEMA)
        self._rejected = VersionedTable(spark, f"{folder}/rejected", REJECTED_SCHEMA)
        self._ledger = VersionedTable(spark, f"{folder}/ledger", LEDGER_SCHEMA)

    def load(self, files: DataFrame) -> None:
        """Load new files from a DataFrame with ``file_name`` and ``csv_text`` columns."""
        file_key = concat_ws(":", "file_name", xxhash64("csv_text")).alias("stamp")
        self._load(
            split_records(self._unseen(files.select("file_name", file_key, "csv_text")))
        )

    def load_folder(self, folder: str) -> None:
        """Load new ``.csv`` files from a folder. There is no file size limit."""
        file_key = concat_ws(":", "path", "length", "modified").alias("stamp")
        all_files = list_files(self._spark, folder, "*.[cC][sS][vV]")
        new_files = self._unseen(
            all_files.select(col("path").alias("origin"), file_key)
        )
        if paths := [row.origin for row in new_files.collect()]:
            self._load(skew_join(read_records(self._spark, paths), new_files, "origin"))

    def _unseen(self, files: DataFrame) -> DataFrame:
        return files.join(
            self._ledger.read(*self._ledger.versions()), "stamp", "left_anti"
        )

    def _load(self, raw_records: DataFrame) -> None:
        versions = self._ledger.versions()
        next_version = max(versions, default=0) + 1
        loaded = self._ledger.read(*versions).where("is_loaded")
        prior_digests = loaded.groupBy("file_name").agg(
            collect_set("digest").alias("earlier")
        )
        digest = xxhash64(col("record_no").cast("bigint"), "record")
        hashed = skew_join(raw_records, prior_digests, "file_name", "left").withColumn(
            "digest", digest
        )
        is_new = col("earlier").isNull()
        is_data = col("record_no") > 0
        is_valid = col("reason") == ""
        validated = (
            _validate_records(hashed)
            .withColumn("reason", when(is_new, col("reason")).otherwise("name_reused"))
            .withColumn("record", when(~is_valid, col("record")))
        )
        with cached(validated) as records:
            files = records.groupBy("file_name", "stamp", "earlier").agg(
                bit_xor("digest").alias("digest"), is_new.alias("is_loaded")
            )
            rejected = records.where(is_new & is_data & ~is_valid)
            if versions:
                conflicts = files.where(~array_contains("earlier", col("digest")))
                rejected = rejected.unionByName(
                    skew_join(records, conflicts, "stamp", "left_semi")
                )
            self._accepted.replace(next_version, records.where(is_data & is_valid))
            self._rejected.replace(next_version, rejected)
            self._ledger.write(next_version, files)

    def accepted(self) -> DataFrame:
        return self._accepted.read(*self._ledger.versions())

    def rejected(self) -> DataFrame:
        return self._rejected.read(*self._ledger.versions())


def csv_export_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the ``listing_export`` files into one typed table, quarantining invalid records."""
    table = ExportTable(spark, target or new_scratch_path(spark, "exports"))
    table.load(read_table(spark, source, "listing_export"))
    return table.accepted()


def csv_type_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the column types of each export to detect schema drift before loading."""
    return infer_types(split_records(read_table(spark, source, "listing_export")))


def infer_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column from ``split_records`` or ``read_records``."""
    is_data = col("record_no") > 0
    value = col("value")
    has_value = is_data & (value != "")
    inferred_type = coalesce(
        *[
            when(every(~has_value | _matches_pattern(value, pattern)), type_name)
            for type_name, pattern in INFERENCE_PATTERNS.items()
        ],
        lit("string"),
    )
    return (
        records.where(size("fields") == size("header"))
        .select(
            "file_name", "record_no", posexplode("fields").alias("position", "value")
        )
        .groupBy("file_name", (col("position") + 1).alias("column_no"))
        .agg(
            first(when(~is_data, value), ignorenulls=True).alias("column_name"),
            when(bool_or(has_value), inferred_type).alias("inferred_type"),
            count_if(has_value).alias("filled_values"),
            count_if(is_data & (value == "")).alias("empty_values"),
        )
    )


def _validate_records(records: DataFrame) -> DataFrame:
    """Cast fields to their declared types and add a rejection ``reason`` (empty if valid)."""
    typed_columns = {name: _cast_field(col(name), name) for name in COLUMNS}
    errors = [
        when(col(name).isNotNull() & value.isNull(), f"bad_{name}")
        for name, value in typed_columns.items()
    ]
    reason = when(size("fields") != size("header"), "field_count").otherwise(
        concat_ws(",", *errors)
    )
    return (
        records.withColumns({name: _get_field(name) for name in COLUMNS})
        .withColumns({**typed_columns, "reason": reason})
        .drop("header", "fields")
    )


def _get_field(name: str) -> Column:
    """Look up a field by its name in the record's header; null if missing or empty."""
    value = get("fields", array_position("header", name).cast("int") - 1)
    return when(value != "", value)


def _cast_field(value: Column, name: str) -> Column:
    dtype = COLUMNS[name]
    if dtype not in VALIDATION_PATTERNS:
        return value
    return when(
        _matches_pattern(value, VALIDATION_PATTERNS[dtype]), value.try_cast(dtype)
    )


def _matches_pattern(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A(?:{pattern})\z")
