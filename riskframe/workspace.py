"""Storage for intermediate results.

Results reused across Spark actions are either cached with their lineage intact or written to the
cluster's shared directory, so losing an executor never loses data.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.files import Files

# Paths of the temp tables that the innermost active ``scratch_scope`` will delete. Tracked per thread.
_scope_tables: ContextVar[list[str] | None] = ContextVar("scope_tables", default=None)


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count. Under dynamic allocation, the current core count alone is unreliable."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local_session(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a local session without one is given one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_session(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return posixpath.join(
        get_shared_folder(spark), f"riskframe-{app_id}", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a temp table in the shared directory and read it back, truncating the lineage.

    Unlike a cache, the table can back a lazy result, and later reads benefit from column and
    partition pruning.
    """
    return _write_temp_table(rows, partition_by, _scope_tables.get())


def _write_temp_table(
    rows: DataFrame, partition_by: Sequence[str], cleanup_paths: list[str] | None
) -> DataFrame:
    spark = rows.sparkSession
    path = new_temp_path(spark, "scratch")
    if cleanup_paths is not None:
        cleanup_paths.append(path)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the temp tables that ``materialize`` created inside the block.

    A lazy result may still depend on them, so save or collect it inside the block, or pass it to the
    yielded function, which materializes it in the enclosing scope. Scopes in different threads are
    isolated from each other.
    """
    parent_paths = _scope_tables.get()
    scope_paths = []
    token = _scope_tables.set(scope_paths)
    try:
        yield lambda rows: _write_temp_table(rows, (), parent_paths)
    finally:
        _scope_tables.reset(token)
        for path in scope_paths:
            Files(spark, path).remove(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in executor memory or on disk, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
