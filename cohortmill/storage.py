"""Shared storage utilities: scratch folders, lineage truncation and success markers.

Intermediate results are written under ``spark.checkpoint.dir`` so they survive executor loss.
The library never deletes them; configure a retention policy for that folder.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage. The folder is created on first write."""
    return f"{_shared_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, prefix: str = "step") -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    This truncates lineage like ``checkpoint()``, and also lets downstream steps prune columns and
    choose join strategies based on the actual data size.
    """
    folder = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across writes in the block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def marked_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that forces a full overwrite and a success marker, ignoring session config."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a success marker to ``folder``."""
    write_file(spark, f"{folder}/{_SUCCESS_MARKER}", b"")


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to any Hadoop-compatible filesystem."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a success marker."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the immediate subfolders of ``folder`` that have a success marker."""
    fs, pattern = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/*/{_SUCCESS_MARKER}"
    )
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_stats(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return the size and modification time of an existing file, or None for a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (status.getLen(), status.getModificationTime()) if status.isFile() else None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI with a scheme, so equivalent paths can be compared."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    # Local mode runs in a single process, so all tasks share Spark's spill directory.
    spill_dirs = spark.conf.get(
        "spark.local.dir", spark._jvm.System.getProperty("java.io.tmpdir")
    )
    return f"file://{Path(spill_dirs.split(',')[0]).absolute()}/cohortmill-{sc.applicationId}"
