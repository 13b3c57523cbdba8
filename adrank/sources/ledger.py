"""Completion markers and a write-ahead journal that make job reruns idempotent."""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adrank.sources import storage

logger = logging.getLogger(__name__)


def validate_path_segment(name: str) -> str:
    """Return ``name`` if it is a safe path segment; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(f"{name!r} may hold only letters, digits, '_', '.' and '-'")
    return name


@dataclass(frozen=True)
class Ledger:
    """A set of names persisted as empty marker files. Adding a name is atomic."""

    spark: SparkSession
    path: str

    def names(self) -> list[str]:
        """Return all recorded names in sorted order."""
        return storage.list_dir(self.spark, self.path)

    def add(self, name: str) -> None:
        """Record a name."""
        storage.touch(self.spark, f"{self.path}/{validate_path_segment(name)}")

    def __contains__(self, name: str) -> bool:
        return storage.exists(self.spark, f"{self.path}/{validate_path_segment(name)}")


def run_once(
    spark: SparkSession,
    journal_dir: str,
    name: str,
    plan: Callable[[], DataFrame],
    apply: Callable[[str, DataFrame], None],
) -> DataFrame:
    """Apply a named change to a table exactly once, recovering from interrupted attempts.

    The rows that ``plan`` derives from the table are written to ``journal_dir`` before ``apply``
    modifies it. Interrupted changes are replayed from their saved plans before any new change
    starts, and are never replanned from the partially updated table. ``apply`` must therefore be
    idempotent. Returns the rows of the saved plan.
    """
    planned = Ledger(spark, f"{journal_dir}/planned")
    applied = Ledger(spark, f"{journal_dir}/applied")

    def read_plan(change_name: str) -> DataFrame:
        return spark.read.parquet(f"{journal_dir}/plans/{change_name}")

    def apply_and_commit(change_name: str) -> DataFrame:
        plan_df = read_plan(change_name)
        apply(change_name, plan_df)
        applied.add(change_name)
        return plan_df

    for pending_change in sorted(set(planned.names()) - set(applied.names())):
        logger.warning(
            "Finishing %s, which an earlier run left incomplete", pending_change
        )
        apply_and_commit(pending_change)
    if name in applied:
        logger.info("%s is already applied", name)
        return read_plan(name)
    plan().write.mode("overwrite").parquet(f"{journal_dir}/plans/{name}")
    planned.add(name)
    return apply_and_commit(name)
