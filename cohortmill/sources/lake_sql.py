"""Ad hoc SQL queries over the tables of a catalog database."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from threading import Lock
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    base64,
    col,
    from_json,
    lit,
    struct,
    to_json,
    transform,
    transform_keys,
    transform_values,
    unbase64,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cohortmill.sources.csv import TIMESTAMP_FORMAT_OPTIONS, read_csv, write_csv
from cohortmill.storage import is_complete

# The current database is session-wide state, so changes to it are guarded by a lock.
_CURRENT_DATABASE_LOCK = Lock()

_INFERABLE_TYPES = (IntegralType, BooleanType, DateType)
_FLAT_TYPES = (
    *_INFERABLE_TYPES,
    NumericType,
    StringType,
    TimestampType,
    TimestampNTZType,
)
_NESTED_TYPES = (ArrayType, MapType, StructType)
_JSON_OPTIONS = {**TIMESTAMP_FORMAT_OPTIONS, "ignoreNullFields": "false"}


class LakeQueryError(RuntimeError):
    """Raised when a query fails or its staged result is incomplete."""


def run_sql(
    spark: SparkSession,
    sql: str,
    database: str,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run Spark SQL, resolving unqualified tables in ``database`` and ``:name`` from ``args``."""
    with _use_database(spark, database):
        return spark.sql(sql, args=dict(args or {}))


def stage_query(
    spark: SparkSession,
    sql: str,
    database: str,
    staging_path: str,
    *,
    infer_types: bool = True,
) -> DataFrame:
    """Run a query, stage its result as CSV with a header under ``staging_path`` and read it back.

    Each run writes to its own folder, which is read only once complete. Arrays, structs and maps
    are staged as JSON, and binary values as Base64. Duplicate column names are suffixed with
    ``_2``, ``_3`` and so on. All values are preserved. With ``infer_types``, integer, boolean and
    date types are inferred from the CSV; other columns keep the query's types, because inference
    could lose precision or zeros.
    """
    folder = f"{staging_path.rstrip('/')}/query-{uuid4().hex}"
    try:
        result = run_sql(spark, sql, database)
        names, data_types = _deduplicate_column_names(result.columns), [
            field.dataType for field in result.schema
        ]
        null_marker = write_csv(
            _convert_columns(result, _serialize_for_csv, data_types, names), folder
        )
    except (PySparkException, Py4JJavaError) as error:
        raise LakeQueryError(
            f"the query failed in database {database}: {error}"
        ) from error
    if not is_complete(spark, folder):
        raise LakeQueryError(f"the result in {folder} is incomplete")
    if infer_types:
        inferred_types = [
            field.dataType for field in read_csv(spark, folder, null=null_marker).schema
        ]
        data_types = list(map(_resolve_result_type, inferred_types, data_types))
    staged_types = [
        t if isinstance(t, _FLAT_TYPES) else StringType() for t in data_types
    ]
    schema = StructType(list(map(StructField, names, staged_types)))
    return _convert_columns(
        read_csv(spark, folder, schema, null_marker),
        _deserialize_from_csv,
        data_types,
        names,
    )


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Add numeric suffixes to duplicate names, comparing case-insensitively as Spark does."""
    reserved = {name.lower() for name in names}
    unique_names = {}
    for name in names:
        if name.lower() in unique_names:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                c for c in candidates if c.lower() not in reserved | unique_names.keys()
            )
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _convert_columns(
    df: DataFrame,
    convert: Callable,
    data_types: Sequence[DataType],
    names: Sequence[str],
) -> DataFrame:
    renamed_df = df.toDF(*[f"column_{index}" for index in range(len(names))])
    return renamed_df.select(
        *map(convert, map(col, renamed_df.columns), data_types)
    ).toDF(*names)


def _serialize_for_csv(value: Column, kind: DataType) -> Column:
    if isinstance(kind, _NESTED_TYPES):
        return to_json(value.cast(_with_string_map_keys(kind)), _JSON_OPTIONS)
    if isinstance(kind, BinaryType):
        return base64(value)
    return value if isinstance(kind, _FLAT_TYPES) else value.cast("string")


def _deserialize_from_csv(value: Column, kind: DataType) -> Column:
    if isinstance(kind, _NESTED_TYPES):
        return _restore_map_key_types(
            from_json(value, _with_string_map_keys(kind), _JSON_OPTIONS), kind
        )
    if isinstance(kind, BinaryType):
        return unbase64(value)
    return lit(None) if isinstance(kind, NullType) else value.cast(kind)


def _with_string_map_keys(kind: DataType) -> DataType:
    """Recursively replace map key types with strings, as JSON requires."""
    if isinstance(kind, ArrayType):
        return ArrayType(_with_string_map_keys(kind.elementType))
    if isinstance(kind, MapType):
        return MapType(StringType(), _with_string_map_keys(kind.valueType))
    if isinstance(kind, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_map_keys(field.dataType))
                for field in kind
            ]
        )
    return kind


def _restore_map_key_types(value: Column, kind: DataType) -> Column:
    if kind.simpleString() == _with_string_map_keys(kind).simpleString():
        return value
    if isinstance(kind, ArrayType):
        return transform(
            value, lambda element: _restore_map_key_types(element, kind.elementType)
        )
    if isinstance(kind, MapType):
        with_typed_keys = transform_keys(value, lambda key, _: key.cast(kind.keyType))
        return transform_values(
            with_typed_keys,
            lambda _, entry: _restore_map_key_types(entry, kind.valueType),
        )
    fields = [
        _restore_map_key_types(value[field.name], field.dataType).alias(field.name)
        for field in kind
    ]
    return when(value.isNotNull(), struct(*fields))


def _resolve_result_type(inferred: DataType, queried: DataType) -> DataType:
    both_inferable = all(isinstance(t, _INFERABLE_TYPES) for t in (inferred, queried))
    return inferred if both_inferable else queried


@contextmanager
def _use_database(spark: SparkSession, database: str) -> Iterator[None]:
    with _CURRENT_DATABASE_LOCK:
        previous = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(database)
        try:
            yield
        finally:
            spark.catalog.setCurrentDatabase(previous)
