"""Scratch storage for intermediate results that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skyledger import folders
from skyledger.session import temporary_settings


def _checkpoint_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@cache
def _app_scratch_folder(spark: SparkSession) -> str:
    return folders.TemporaryFolder(spark, _checkpoint_root(spark), "skyledger").path


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. What is written there lasts as long as the application."""
    return f"{_app_scratch_folder(spark)}/{prefix}-{uuid4().hex}"


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each query in a ``with`` block finishes, instead of waiting for garbage collection."""
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    with eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics for choosing a join strategy.
    """
    return _materialize_to_parquet(rows, scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for a ``with`` block, then delete the files so long-running streams don't leak storage."""
    staging_dir = folders.TemporaryFolder(
        rows.sparkSession, _checkpoint_root(rows.sparkSession), "skyledger-staged"
    )
    try:
        yield _materialize_to_parquet(rows, f"{staging_dir.path}/rows")
    finally:
        staging_dir.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in a ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
