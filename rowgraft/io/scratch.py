"""Working space in the folder that the cluster names in ``spark.checkpoint.dir``.

Everything kept here is on shared storage, so it outlives the loss of any executor.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rowgraft.errors import ConfigurationError
from rowgraft.io.location import Location, OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
_retained_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "remembered", default=None
)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the cluster's shared folder. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder is None and context.master.partition("[")[0] != "local":
        raise ConfigurationError(
            f"Set {SHARED_FOLDER_SETTING} to a folder all executors share"
        )
    return Location(spark, folder or _get_local_temp_folder())


def create_job_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create an empty, uniquely named folder for one job."""
    return OwnedFolder(
        get_shared_folder(spark) / f"rowgraft-{purpose}-{uuid.uuid4().hex}"
    ).make_folder()


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create a folder deleted when the enclosing :func:`scratch_scope` or the application exits."""
    if (scoped_folders := _scoped_folders.get()) is None:
        return create_session_folder(spark)
    scoped_folders.append(folder := create_job_folder(spark, "scratch"))
    return folder


def create_session_folder(spark: SparkSession) -> OwnedFolder:
    """Create a folder deleted at application exit or when its :class:`RetainedTables` is released."""
    folder = create_job_folder(spark, "scratch")
    folder.remove_at_exit()
    if (retained_folders := _retained_folders.get()) is not None:
        retained_folders.append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    Besides truncating the lineage, this gives Spark accurate size statistics for deciding
    whether to broadcast it. The table is deleted when the enclosing :func:`scratch_scope`
    exits, or otherwise at application exit.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession))


def materialize_for_session(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for a retained table that must outlive any scratch scope."""
    return _write_and_reload(rows, create_session_folder(rows.sparkSession))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in the block on exit, so streams do not accumulate them."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


class RetainedTables:
    """Tracks session tables tied to a resource that a long run outlives, such as an edition."""

    def __init__(self) -> None:
        self._folders: list[OwnedFolder] = []

    @contextmanager
    def gathering(self) -> Iterator[None]:
        """Track the session tables created inside the block."""
        token = _retained_folders.set(self._folders)
        try:
            yield
        finally:
            _retained_folders.reset(token)

    def release(self) -> None:
        """Delete all tables tracked so far."""
        while self._folders:
            self._folders.pop().remove()


class IterationCheckpoints:
    """Checkpoints of an iterative job, each derived from the previous. Only the latest is kept."""

    def __init__(self) -> None:
        self._newest: OwnedFolder | None = None

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write the next checkpoint, then delete the previous one."""
        folder = create_scratch_folder(rows.sparkSession)
        checkpoint_df = _write_and_reload(rows, folder)
        if self._newest is not None:
            self._newest.remove()
        self._newest = folder
        return checkpoint_df


def _write_and_reload(rows: DataFrame, folder: OwnedFolder) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.literal)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="rowgraft-")
