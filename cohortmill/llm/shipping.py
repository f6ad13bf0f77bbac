"""Running the library's Python code on executors that do not have it installed."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import cohortmill
from cohortmill.storage import new_scratch_path, write_file

Batches = Iterator[pa.RecordBatch]

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def map_batches(
    rows: DataFrame, step: Callable[..., Batches], schema: str, **settings
) -> DataFrame:
    """Pass each partition through ``step(batches, **settings)``."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(partial(step, **settings), schema)


def make_batch_udf(
    spark: SparkSession, step: Callable[..., pa.Array], result_type: str, **settings
) -> Callable[..., Column]:
    """A column function that computes ``step(*arrays, **settings)`` batch by batch."""
    ship_library(spark)

    def apply(*arrays: pa.Array) -> pa.Array:
        return step(*arrays, **settings)

    apply.__name__ = step.__name__
    return arrow_udf(apply, result_type)


def ship_library(spark: SparkSession) -> None:
    """Make ``cohortmill`` importable on present and future executors, once per application."""
    package = Path(cohortmill.__file__).parent
    # A package that was itself imported from an archive came through --py-files.
    if spark.sparkContext in _SHIPPED_CONTEXTS or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    write_file(spark, path, content.getvalue())
    spark.sparkContext.addPyFile(path)
    _SHIPPED_CONTEXTS.add(spark.sparkContext)
