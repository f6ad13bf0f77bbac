"""CSV files with headers. Quoted fields may contain commas, line breaks and doubled quotes."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    explode,
    get,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import IntegerType, StructType

from cohortmill.functions.numbers import indicator, zero_if_null
from cohortmill.operators.joins import skew_join
from cohortmill.operators.ordered import partition_by_order
from cohortmill.storage import escape_glob, marked_writer, materialize

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_CLOSED_FIELD_PATTERN = r'(?:"[^"]*+")*+(?!")[^,]*+'
_BALANCED_QUOTES_PATTERN = rf"\A{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"


def write_csv(df: DataFrame, folder: str) -> str | None:
    """Write CSV with a header, encoding nulls as empty fields and quoting empty strings.

    With a single column, an empty field would be a blank line. In that case nulls are written as a
    random marker, which is returned for use with :func:`read_csv`.
    """
    null_marker = _generate_null_marker() if len(df.columns) == 1 else None
    marked_writer(df).options(
        **_CSV_OPTIONS, **TIMESTAMP_FORMAT_OPTIONS, nullValue=null_marker or ""
    ).csv(folder)
    return null_marker


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null: str | None = None,
) -> DataFrame:
    """Read CSV files with the same columns, inferring types from all values if no schema is given.

    Only unquoted empty fields and the ``null`` marker are read as null (``NA`` is a region code).
    Inferred integers are widened to bigint so that column types stay stable between runs.
    """
    # Setting a null marker also stops Spark from reading a quoted empty field as null.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=null or _generate_null_marker()
    )
    if schema is not None:
        return reader.csv(path, schema=schema)
    df = reader.csv(path, inferSchema=True)
    int_columns = [field.name for field in df.schema if field.dataType == IntegerType()]
    return df.withColumns(
        {name: col(f"`{name}`").cast("bigint") for name in int_columns}
    )


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Parse files of any size like :func:`split_records`, with the file path in ``origin``.

    Files are read line by line, with large files split across tasks. A line starts a record only
    if it begins outside a quoted field. Each line preserves, toggles or resets the quote state, so
    the state at any line follows from the last reset and the number of toggles since.
    """
    text_df = spark.read.text([escape_glob(path) for path in paths], lineSep="\n")
    line_position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("number")
    )
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    opens_quote, keeps_quote_open = (
        indicator(
            ~concat(lit(prefix), ltrim("value", lit("\ufeff"))).rlike(
                _BALANCED_QUOTES_PATTERN
            )
        )
        for prefix in ("", '"')
    )
    lines = text_df.select(path, line_position, "value", opens_quote, keeps_quote_open)
    lines = materialize(
        lines.toDF("origin", "place", "line", "opens", "stays_open"), "lines"
    )

    opens_quote = col("opens")
    keeps_quote_open = col("stays_open")
    toggle_count = col("flips")
    toggle = indicator(opens_quote > keeps_quote_open)
    reset_state = when(
        opens_quote == keeps_quote_open,
        struct("place", (opens_quote - toggle_count).alias("base")),
    )
    is_record_start = (zero_if_null("fixed.base") + toggle_count - toggle) % 2 == 0
    records = materialize(
        partition_by_order(lines, "origin", "place")
        .running_sum("flips", toggle)
        .running_max("fixed", reset_state, inclusive=False)
        .where(~(is_record_start & col("line").isin("", "\r", "\ufeff", "\ufeff\r")))
        .running_sum("starts", indicator(is_record_start))
        .rows.groupBy("origin", (col("starts") - 1).alias("record_no"))
        .agg(sort_array(collect_list(struct("place", "line")))["line"].alias("lines"))
        .withColumn("record", regexp_replace(array_join("lines", "\n"), r"\r\z", ""))
        .drop("lines"),
        "records",
    )
    header = _split_fields(ltrim("record", lit("\ufeff"))).alias("header")
    headers = records.where(col("record_no") == 0).select("origin", header)
    records_with_file_name = records.withColumn(
        "file_name", substring_index("origin", "/", -1)
    )
    return _with_fields(skew_join(records_with_file_name, headers, "origin"))


def split_records(files: DataFrame) -> DataFrame:
    """Split CSV files with any columns into records, each with its own file's ``header``.

    Spark's CSV reader applies one header to all files, which misaligns columns when schemas differ.
    In place of ``csv_text``, each output row has ``record_no`` (0 is the header), the raw
    ``record`` and its unquoted ``fields``. Blank lines are skipped.
    """
    text = ltrim("csv_text", lit("\ufeff"))
    records = array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN)), "")
    passthrough_cols = files.drop("csv_text").columns
    return _with_fields(
        # Parsing the text costs far more than shuffling it, so rebalance the files first.
        files.hint("rebalance")
        .select(*passthrough_cols, records.alias("records"))
        .withColumn("header", _split_fields(get("records", 0)))
        .select(
            *passthrough_cols,
            "header",
            posexplode_outer("records").alias("record_no", "record"),
        )
        .dropna(subset="record")
    )


def _with_fields(records: DataFrame) -> DataFrame:
    """Add ``fields`` through a generator so that downstream filters do not repeat the parsing."""
    return records.select(
        "*", explode(array(_split_fields(col("record")))).alias("fields")
    )


def _generate_null_marker() -> str:
    return f"null-{uuid4().hex}"


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
