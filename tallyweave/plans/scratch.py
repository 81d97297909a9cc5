"""Intermediate tables stored in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, allows column pruning in later steps, and
gives Spark accurate size statistics for join planning. Scratch data is retained until the application
ends or the ``scratch_scope`` that created it exits.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallyweave.session import temporary_setting
from tallyweave.sources.filesystem import TempPath, Location

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], TempPath] = {}
_scoped_temp_paths: ContextVar[list[TempPath]] = ContextVar("scoped_drafts")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new scratch path that doesn't exist yet."""
    return str(_new_temp_path(spark, prefix))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so later steps can reuse it without recomputation."""
    return _write_and_read(df, _new_temp_path(df.sparkSession, "table"))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data created in this scope on exit. DataFrames that read it must not be used afterwards."""
    temp_paths: list[TempPath] = []
    token = _scoped_temp_paths.set(temp_paths)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        for temp_path in temp_paths:
            temp_path.discard()


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and delete all its other scratch data.

    The job's first argument must be a DataFrame.
    """

    @wraps(job)
    def wrapper(df: DataFrame, /, *args, **kwargs) -> DataFrame:
        result_path = _new_temp_path(df.sparkSession, "table")
        with scratch_scope():
            return _write_and_read(job(df, *args, **kwargs), result_path)

    return wrapper


class LoopState:
    """Materialized state of an iterative job, replaced on each iteration. Only the latest version is retained."""

    def __init__(self, initial: DataFrame):
        self._folder = _new_temp_path(initial.sparkSession, "state")
        self.table = _write_and_read(initial, self._folder)

    def advance(self, next_df: DataFrame) -> DataFrame:
        """Write the next version, which may depend on the current one, then delete the current one."""
        next_path = _new_temp_path(next_df.sparkSession, "state")
        self.table = _write_and_read(next_df, next_path)
        self._folder.discard()
        self._folder = next_path
        return self.table

    def discard(self) -> None:
        """Delete the current version, which must not be read afterwards."""
        self._folder.discard()


def _write_and_read(df: DataFrame, path: Location) -> DataFrame:
    # Shuffle files aren't needed after the write, but would otherwise remain until garbage collection.
    with temporary_setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def _new_temp_path(spark: SparkSession, prefix: str) -> TempPath:
    checkpoint_dir = _get_checkpoint_dir(spark)
    app_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if app_key not in _application_folders:
        app_dir = TempPath(Location(spark, checkpoint_dir), "tallyweave-")
        app_dir.make_folder()
        app_dir.discard_at_exit()
        _application_folders[app_key] = app_dir
    temp_path = TempPath(_application_folders[app_key], f"{prefix}-")
    _scoped_temp_paths.get([]).append(temp_path)
    return temp_path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyweave-"))
    return sc.getCheckpointDir()
