"""Scratch space in the cluster's shared folder, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.storage import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tillbook-{purpose}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, purpose: str, scoped: bool = True) -> str:
    """Create a folder that is deleted on Spark shutdown or, if `scoped`, on `scratch_scope` exit."""
    folder = new_scratch_path(spark, purpose)
    remove = Storage(spark).make_new_folder(folder, temporary=True)
    if scoped and (scope := _scope.get()):
        scope.callback(remove)
    return folder


def materialize(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Write a DataFrame to a temporary folder and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and gives the planner an accurate size for
    choosing between a broadcast and a shuffle. With `free_shuffles`, the step's shuffle files are
    deleted immediately instead of at Spark's next periodic cleanup.
    """
    spark = df.sparkSession
    folder = create_temp_folder(spark, "step")
    cleanup = session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")
    with cleanup if free_shuffles else nullcontext():
        df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


class IterationCheckpointer:
    """Checkpoints each step of an iterative computation, keeping only the latest checkpoint."""

    def __init__(self) -> None:
        self._last = ExitStack()
        if scope := _scope.get():
            scope.callback(lambda: self._last.close())

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`. The DataFrame returned by the previous call becomes unreadable."""
        with scratch_scope() as scope:
            checkpointed_df = materialize(df)
            previous_scope, self._last = self._last, scope.pop_all()
        previous_scope.close()
        return checkpointed_df


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def scratch_scope() -> Iterator[ExitStack]:
    """Delete the data materialized inside the block on exit. Required for long-running jobs."""
    with ExitStack() as scope:
        token = _scope.set(scope)
        try:
            yield scope
        finally:
            _scope.reset(token)
