"""Working space in the folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from pitlake.files import HadoopFileSystem, allocate_run_folder

_FOLDERS_IN_SCOPE: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is shared by all executors and survives executor loss.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitlake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Allocate a new path in the shared folder for a checkpoint or a single run's tables."""
    folder = allocate_run_folder(shared_folder(spark), "pitlake_")
    if (scoped_folders := _FOLDERS_IN_SCOPE.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    DataFrames are lazy, so any action that reads these folders must also run inside the block.
    Scratch folders created outside a scope are not cleaned up.
    """
    scoped_folders: list[str] = []
    token = _FOLDERS_IN_SCOPE.set(scoped_folders)
    try:
        yield
    finally:
        _FOLDERS_IN_SCOPE.reset(token)
        for folder in scoped_folders:
            HadoopFileSystem(spark, folder).discard(folder)


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete any of its scratch folders that its result does not read."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        scoped_folders: list[str] = []
        token = _FOLDERS_IN_SCOPE.set(scoped_folders)
        try:
            result = job(*args, **kwargs)
        finally:
            _FOLDERS_IN_SCOPE.reset(token)
            if (outer_scope_folders := _FOLDERS_IN_SCOPE.get()) is not None:
                outer_scope_folders += scoped_folders
        input_path_parts = {
            part for path in result.inputFiles() for part in path.split("/")
        }
        for folder in scoped_folders:
            if folder.rpartition("/")[2] not in input_path_parts:
                HadoopFileSystem(result.sparkSession, folder).discard(folder)
        return result

    return wrapper
