"""Monthly HyperLogLog (HLL) sketches for estimating distinct sellers over any range of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import hll_sketch_estimate, hll_union_agg
from pyspark.sql.types import BinaryType

from cohortmill.functions.business import is_sale
from cohortmill.operators.calendars import build_monthly_calendar
from cohortmill.plans import cohorts
from cohortmill.plans.estimates import distinct_sketch
from cohortmill.schemas import DATE, build_schema
from cohortmill.sinks.datasets import write_dataset
from cohortmill.sources.tables import Source, Tables
from cohortmill.storage import new_scratch_path

SKETCH_SCHEMA = build_schema(sellers=BinaryType(), purchase_month=DATE)

# Output column -> window frame start, in months relative to the current row.
ROLLING_WINDOWS = {
    "sellers_1m": 0,
    "sellers_3m": -2,
    "sellers_12m": -11,
    "sellers_ever": Window.unboundedPreceding,
}


def store_seller_sketches(spark: SparkSession, source: Source, folder: str) -> None:
    """Write a sketch for each month in ``source``, preserving the partitions of other months."""
    sales = cohorts.valid_monthly_sales(Tables(spark, source)).where(is_sale())
    sketches = sales.groupBy("purchase_month").agg(
        distinct_sketch("client_id").alias("sellers")
    )
    write_dataset(sketches, folder, SKETCH_SCHEMA, partition_by=["purchase_month"])


def rolling_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct sellers over rolling windows using only the stored monthly sketches."""
    sketches = spark.read.schema(SKETCH_SCHEMA).parquet(folder)
    months = build_monthly_calendar(sketches, "purchase_month").join(
        sketches, "purchase_month", "left"
    )
    window = Window.orderBy("purchase_month")
    estimates = {
        name: hll_sketch_estimate(
            hll_union_agg("sellers").over(window.rowsBetween(start, 0))
        )
        for name, start in ROLLING_WINDOWS.items()
    }
    return months.withColumns(estimates).drop("sellers")


def approx_rolling_sellers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Refresh the monthly sketches and estimate distinct sellers over 1, 3, 12 and all months."""
    target = target or new_scratch_path(spark, "seller-sketches")
    store_seller_sketches(spark, source, target)
    return rolling_sellers(spark, target)
