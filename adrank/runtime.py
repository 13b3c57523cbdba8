"""Helpers for fault-tolerant materialization, config overrides and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from itertools import cycle
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.sources import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_settings_lock = RLock()
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return storage.create_temp_dir(
        spark, base_dir, f"adrank-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they survive executor loss.

    This truncates the lineage and gives Spark accurate size statistics for join planning. The
    files are kept until the enclosing ``scratch_scope`` exits, or otherwise the application ends.
    """
    return _materialize_to_parquet(rows, _scope_dir.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up all data materialized within this context on exit.

    Yields a function that materializes a result in the parent scope, so it outlives this one.
    Steps in the scope exchange data through storage, so shuffle files are removed after each step.
    """
    parent_scope_dir = _scope_dir.get()
    scope_dir = create_scratch_dir(spark, "scope")
    token = _scope_dir.set(scope_dir)
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() != "true"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield lambda rows: _materialize_to_parquet(rows, parent_scope_dir)
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
        _scope_dir.reset(token)
        storage.remove_temp_dir(spark, scope_dir)


def iterate_with_checkpoints(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Yield ``rows``, then the result of each successive application of ``step``.

    Each result is checkpointed, overwriting the checkpoint from two iterations earlier.
    """
    spark = rows.sparkSession
    checkpoint_dir = _generate_scratch_path(spark, _scope_dir.get())
    for path in cycle((f"{checkpoint_dir}/even", f"{checkpoint_dir}/odd")):
        rows.write.mode("overwrite").parquet(path)
        checkpoint_df = spark.read.schema(rows.schema).parquet(path)
        yield checkpoint_df
        rows = step(checkpoint_df)


def _generate_scratch_path(spark: SparkSession, base_dir: str | None) -> str:
    return f"{base_dir or create_scratch_dir(spark, 'rows')}/{uuid.uuid4().hex}"


def _materialize_to_parquet(rows: DataFrame, base_dir: str | None) -> DataFrame:
    spark = rows.sparkSession
    path = _generate_scratch_path(spark, base_dir)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a unique ``row_id``, materialized to keep it stable across task retries."""
    return materialize(rows.withColumn("row_id", F.monotonically_increasing_id()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Holds a lock throughout, so keep the block short."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                spark.conf.set(key, value)


@contextmanager
def tuned(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a setting without blocking other threads.

    Use only for settings that do not affect results. When contexts overlap, the one that changed
    the setting restores it.
    """
    with _settings_lock:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            with _settings_lock:
                spark.conf.set(key, previous_value)


def use_small_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the scan partition size so that each task can sort in memory.

    Events and counts expand to over ten times their Parquet size, so default-sized partitions
    would spill to disk.
    """
    return tuned(spark, "spark.sql.files.maxPartitionBytes", "16m")


def use_zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write Parquet with zstd, which also compresses random IDs.

    These files hold more rows per input split, so read them with ``use_small_scan_partitions``.
    """
    return tuned(spark, "spark.sql.parquet.compression.codec", "zstd")


def allow_subset_key_copartitioning(
    spark: SparkSession,
) -> AbstractContextManager[None]:
    """Temporarily let joins skip the shuffle if co-partitioned on a subset of the join keys."""
    return tuned(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently. Waits for all, then raises the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
