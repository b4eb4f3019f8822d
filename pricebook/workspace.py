"""Utilities for temporary tables on shared storage, repartitioning and concurrent actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pricebook.sources import files

_SMALLEST_SPLIT_BYTES = 4 << 20
_MOST_WAVES = 32

# Writes a DataFrame to a path named after its purpose and reads it back.
Store = Callable[[DataFrame, str], DataFrame]


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with no separate executor processes."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: the session's ``spark.checkpoint.dir``.

    Only a single-machine session that names no such folder falls back to a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricebook-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/pricebook/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to a temporary table that is deleted when the application exits.

    This truncates the lineage and is resilient to executor loss. Downstream steps benefit from
    column pruning, and the planner has accurate size statistics when choosing a join strategy.
    """
    return _materialize(rows, new_folder(rows.sparkSession, purpose))


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    temp_dir = new_folder(spark, "short-lived")
    try:
        yield lambda rows, purpose: _materialize(
            rows, f"{temp_dir}/{purpose}-{uuid.uuid4().hex}"
        )
    finally:
        files.delete_now(spark, temp_dir)


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    rows.write.parquet(path)
    files.delete_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(files.escape_glob(path))


def _bytes_per_core(rows: DataFrame) -> float:
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes / rows.sparkSession.sparkContext.defaultParallelism


def underutilizes_cores(df: DataFrame) -> bool:
    """Return whether a scan is too small for Spark to split across all cores, regardless of per-row cost."""
    return _bytes_per_core(df) < _SMALLEST_SPLIT_BYTES


def repartition_evenly(df: DataFrame, key: str, bytes_per_task: int) -> DataFrame:
    """Repartition by a unique ``key``, for rows that cost far more to process than to shuffle.

    Smaller inputs get a multiple of the core count, so no cores sit idle during a partial final wave of tasks.
    With many waves that effect is negligible, so adaptive query execution sizes the partitions.
    """
    num_waves = max(math.ceil(_bytes_per_core(df) / bytes_per_task), 1)
    if num_waves > _MOST_WAVES:
        return df.hint("rebalance", key)
    return df.repartition(
        num_waves * df.sparkSession.sparkContext.defaultParallelism, key
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results, raising any failure after all finish."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
