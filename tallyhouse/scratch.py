"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

A table written there outlives any executor, cuts the lineage of iterative jobs, and tells the planner
its true size.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _get_local_root() -> str:
    root = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return _get_local_root()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused directory path on shared storage."""
    return files.join(
        _scope.get() or _get_shared_root(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``df`` to Parquet and return a scan of the result, using its own session by default."""
    spark = spark or df.sparkSession
    path = scratch_folder(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(files.escape_glob(path))


def materialize_compactly(df: DataFrame) -> DataFrame:
    """Materialize ``df``, capping the file count at the larger of its input splits and twice the default parallelism.

    Otherwise, a multi-step job would write one file per shuffle partition for each of its small tables.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    num_splits = (
        input_bytes
        // spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        + leaves.size()
    )
    return materialize(
        df.coalesce(
            min(max(num_splits, 2 * spark.sparkContext.defaultParallelism), 2**31 - 1)
        )
    )


def materialize_counting(
    df: DataFrame, **count_exprs: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` and compute counts from the result, scanning only the columns they need.

    An ``Observation`` would avoid the extra job, but in Spark 4.1 it leaves the session unable to apply MLlib models.
    """
    stored_df = materialize(df)
    return (
        stored_df,
        stored_df.agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .first()
        .asDict(),
    )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden, uniquely named directory under ``parent`` and delete it on exit."""
    temp_dir = files.join(parent, f"_work-{uuid.uuid4().hex}")
    fs, hadoop_path = files.resolve_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized in this context on exit. Intended for jobs that write out their results."""
    with temporary_folder(spark, _get_shared_root(spark)) as temp_dir:
        token = _scope.set(temp_dir)
        try:
            yield
        finally:
            _scope.reset(token)
