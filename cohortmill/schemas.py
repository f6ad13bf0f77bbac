"""Declared input table schemas. All columns are nullable, and rows or keys may be duplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
UTC_TIME = TimestampNTZType()


class SchemaMismatchError(ValueError):
    """Raised when a table is incompatible with its declared schema."""


class MissingInputError(SchemaMismatchError):
    """Raised when the source lacks the tables or ``table.column`` names listed in ``missing``."""

    def __init__(self, missing: Sequence[str]) -> None:
        super().__init__("; ".join(f"{name} is missing" for name in missing))
        self.missing = list(missing)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TOKEN_FIELDS = dict(
    token_id=BIGINT, client_id=BIGINT, token=TEXT, region=TEXT, status=BOOLEAN
)
_LISTING_FIELDS = dict(
    listing_id=BIGINT,
    token_id=BIGINT,
    asin=TEXT,
    product_cost=MONEY,
    shipping_cost=MONEY,
    is_active=BOOLEAN,
)


def _change_feed_schema(fields: dict[str, DataType]) -> StructType:
    return build_schema(
        change_id=BIGINT, op=TEXT, **fields, changed_at=UTC_TIME, received_at=UTC_TIME
    )


SCHEMAS = {
    "client_account": build_schema(
        client_id=BIGINT, profits_started=BOOLEAN, signed_up_at=UTC_TIME
    ),
    "plan_subscription": build_schema(
        client_id=BIGINT, plan_id=TEXT, started_at=UTC_TIME, ended_at=UTC_TIME
    ),
    "auth_token": build_schema(**_TOKEN_FIELDS, created_at=UTC_TIME),
    "report_settings": build_schema(
        client_id=BIGINT, daily=INT, weekly=INT, monthly=INT
    ),
    "monthly_sales": build_schema(
        client_id=BIGINT, purchase_month=DATE, gross_sales=MONEY, loaded_at=UTC_TIME
    ),
    "listing": build_schema(**_LISTING_FIELDS, updated_at=UTC_TIME),
    "tracked_product": build_schema(
        product_id=BIGINT, client_id=BIGINT, asin=TEXT, created_at=UTC_TIME
    ),
    "tracked_keyword": build_schema(
        product_id=BIGINT, phrase_id=BIGINT, added_at=UTC_TIME
    ),
    "search_phrase": build_schema(phrase_id=BIGINT, phrase=TEXT),
    "token_change": _change_feed_schema(_TOKEN_FIELDS),
    "listing_change": _change_feed_schema(_LISTING_FIELDS),
    "listing_export": build_schema(file_name=TEXT, exported_at=UTC_TIME, csv_text=TEXT),
    "events": build_schema(
        event_id=BIGINT,
        ts=UTC_TIME,
        user_id=BIGINT,
        event_type=TEXT,
        value=DOUBLE,
        props=TEXT,
    ),
}
# A second full extract of these tables, taken at the end of the change feeds.
SCHEMAS |= {f"{table}_later": SCHEMAS[table] for table in ("auth_token", "listing")}

# Source database of each of the eight tables used by the daily snapshots.
DATABASE_BY_TABLE = {
    "client_account": "core",
    "plan_subscription": "core",
    "auth_token": "core",
    "report_settings": "core",
    "tracked_product": "core",
    "tracked_keyword": "core",
    "monthly_sales": "sales",
    "listing": "listings",
}


def enforce_declared_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of ``table``, dropping any extra columns.

    Integer and decimal types are interchangeable, but a lossy cast fails when the value is read.
    Missing columns and all other type mismatches raise immediately.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    if missing := [
        f"{table}.{name}" for name in SCHEMAS[table].names if name not in actual_types
    ]:
        raise MissingInputError(missing)
    return df.select(
        *[
            _cast_to_declared_type(table, field, actual_types[field.name])
            for field in SCHEMAS[table]
        ]
    )


def find_type_mismatches(df: DataFrame, table: str) -> list[str]:
    """Return the names of columns whose type in ``df`` differs from the declared type."""
    return [
        field.name
        for field in SCHEMAS[table]
        if df.schema[field.name].dataType != field.dataType
    ]


def is_lossy_cast(name: str, actual_type: DataType, declared_type: DataType) -> Column:
    """Check whether a numeric value changes in a round trip through its declared type."""
    return (
        ~col(name).try_cast(declared_type).try_cast(actual_type).eqNullSafe(col(name))
    )


def _cast_to_declared_type(
    table: str, field: StructField, actual_type: DataType
) -> Column | str:
    name, declared_type = field.name, field.dataType
    if actual_type == declared_type:
        return name
    if not all(
        isinstance(t, (IntegralType, DecimalType)) for t in (actual_type, declared_type)
    ):
        raise SchemaMismatchError(
            f"{table}.{name} is {actual_type.simpleString()}, but is declared {declared_type.simpleString()}"
        )
    cast_error = raise_error(
        f"{table}.{name} has a value that {declared_type.simpleString()} cannot hold"
    )
    value = when(is_lossy_cast(name, actual_type, declared_type), cast_error).otherwise(
        col(name).try_cast(declared_type)
    )
    return value.alias(name)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match ``schema``."""
    return df.select(*[col(field.name).cast(field.dataType) for field in schema])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).where(lit(False))
