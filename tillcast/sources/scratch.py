"""Scratch directories that are shared by all executors and survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.files import Folder
from tillcast.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``, where Spark checkpoints too.

    A session on a single machine falls back to a temporary folder. A cluster has to name one,
    because its executors could not read each other's local files.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillcast-"))
    parent_dir = configured_dir or sc.getCheckpointDir()
    return f"{parent_dir.rstrip('/')}/tillcast-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it when the context exits."""
    folder = Folder(spark, new_scratch_path(spark, purpose))
    try:
        yield folder.path
    finally:
        folder.remove()


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` as a scratch table to truncate lineage and give Spark a known size.

    Only this table is deleted during cleanup, which runs when the enclosing ``scratch_scope``
    exits or, if there is none, when the application ends.
    """
    return _stage(rows, purpose, _scope.get())


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables staged by this thread within the context when it exits.

    Yields a variant of ``stage`` bound to the outer scope, for results that must outlive this one.
    """
    outer_scope = _scope.get()
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield partial(_stage, scope=outer_scope)


def _stage(rows: DataFrame, purpose: str, scope: ExitStack | None) -> DataFrame:
    folder = Folder(rows.sparkSession, new_scratch_path(rows.sparkSession, purpose))
    if scope is not None:
        scope.callback(folder.remove)
    staged_df = write_table(rows, folder.path)
    if scope is None:
        folder.remove_on_exit()
    return staged_df
