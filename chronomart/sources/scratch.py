"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chronomart.session import is_local
from chronomart.sources.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Write options that skip the _SUCCESS marker, for folders that are only read after the writer signals completion.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_scratch_scope: ContextVar[list[tuple[HadoopFileSystem, str]] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary subfolder of the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/chronomart-{label}-{uuid4().hex}"
    HadoopFileSystem(spark, folder).make_temporary_folder(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back, truncating lineage and giving Spark accurate size statistics."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    if (tracked_folders := _scratch_scope.get()) is not None:
        tracked_folders.append((HadoopFileSystem(spark, folder), folder))
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so long-running jobs do not accumulate scratch data."""
    tracked_folders: list[tuple[HadoopFileSystem, str]] = []
    token = _scratch_scope.set(tracked_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for fs, folder in tracked_folders:
            fs.remove(folder)


@cache
def _get_local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="chronomart-")).as_uri()
