"""Helpers for building small input tables in tests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmill.schemas import SCHEMAS


def create_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, null-padding short rows and casting dates, timestamps and decimals."""
    arrow_schema = to_arrow_schema(schema)
    records = [
        {
            field.name: _cast_value(value, field.type)
            for field, value in zip_longest(arrow_schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame using a declared table's schema or a DDL string such as ``"a int"``."""
    schema = SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def append_rows(
    source_dir: str | Path, table_name: str, rows: Iterable[Sequence] | pa.Table
) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(source_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows
        if isinstance(rows, pa.Table)
        else create_arrow_table(SCHEMAS[table_name], rows)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    )


def write_tables(
    source_dir: str | Path, **tables: Iterable[Sequence] | pa.Table
) -> str:
    """Write the tables to ``source_dir`` and return its path; other declared tables are empty."""
    for table_name in {*SCHEMAS, *tables}:
        append_rows(source_dir, table_name, tables.get(table_name, []))
    return str(source_dir)


def _cast_value(value: object, dtype: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(dtype):
        return Decimal(str(value)).quantize(Decimal(10) ** -dtype.scale)
    if isinstance(value, str) and pa.types.is_date(dtype):
        return dt.date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(dtype):
        return dt.datetime.fromisoformat(value)
    return value
