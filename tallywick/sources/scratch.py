"""Working folders on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallywick.sources.folder import Folder
from tallywick.sources.volume import PARQUET_OPTIONS

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        folder := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or context.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallywick-"))
    return context.getCheckpointDir()


def resolve_working_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return the job's working folder: ``folder`` if given, otherwise a new path under the shared folder."""
    return (
        folder.rstrip("/")
        if folder
        else f"{_get_shared_folder(spark)}/job-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the shared folder and delete it on exit."""
    shared_folder = _get_shared_folder(spark)
    name = f"step-{uuid.uuid4().hex}"
    try:
        yield f"{shared_folder}/{name}"
    finally:
        Folder(spark, shared_folder).remove(name)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` (default: the shared folder) and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics.
    """
    path = f"{folder or _get_shared_folder(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
