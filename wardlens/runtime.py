"""Spark runtime helpers for shared storage, checkpointing, caching and concurrent actions."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors must be able to access.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="wardlens-"))
    return shared_dir or sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir or f"{get_shared_dir(spark)}/wardlens/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint `table` to shared storage so that it survives executor loss."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache `table` until the outermost `cached` block exits. Lost partitions are recomputed."""
    if table.is_cached:
        yield table
        return
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def broadcast_if_small(table: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Add a broadcast hint to a lookup table if it has at most `max_rows` rows."""
    return table.hint("broadcast") if table.offset(max_rows).isEmpty() else table


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` so that expensive parsing runs on all cores.

    Skips the shuffle if there are already enough partitions, as with any large input.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_local_relation(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
