"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of iterative jobs, and gives the optimizer
true sizes for the joins that follow.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import Folder

# Cleanup callbacks for this process's tables, and the tables in the innermost temporary scope.
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)
_temporary_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary_tables", default=None
)


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_root()


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{scratch_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    folder = Folder(spark, scratch_root(spark))
    table_dir = folder.reserve("intermediate")
    try:
        rows.write.parquet(folder.url(table_dir))
    except Exception:
        folder.remove(table_dir)
        raise
    materialized_df = spark.read.schema(rows.schema).parquet(folder.url(table_dir))
    _cleanup_callbacks[materialized_df] = partial(folder.remove, table_dir)
    _track_temporary_tables([materialized_df])
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables created by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if cleanup := _cleanup_callbacks.pop(df, None):
            cleanup()


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as the next iteration's result, then release ``previous_df``."""
    next_df = materialize(rows)
    release(previous_df)
    return next_df


@contextmanager
def temporary_tables() -> Iterator[list[DataFrame]]:
    """Delete the tables materialized within this scope on exit.

    Tables added to the yielded list are retained and transferred to the enclosing scope, if any.
    """
    created_dfs, retained_dfs = [], []
    token = _temporary_tables.set(created_dfs)
    try:
        yield retained_dfs
    finally:
        _temporary_tables.reset(token)
        release(*set(created_dfs).difference(retained_dfs))
        _track_temporary_tables(retained_dfs)


def _track_temporary_tables(dfs: list[DataFrame]) -> None:
    if (tracked_dfs := _temporary_tables.get()) is not None:
        tracked_dfs.extend(dfs)


@cache
def _local_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()
