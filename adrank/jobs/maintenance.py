"""Archive rows from the serving tables without data loss or duplication."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.models import HISTORY_DAYS, LIST_LENGTH
from adrank.operators.events import BAD_DATE, with_listed_flag
from adrank.operators.rankings import filter_valid_rankings
from adrank.operators.skew import top_k
from adrank.runtime import with_row_ids
from adrank.schemas import MODEL_DAILY_PRODUCT_KEYS, MODEL_LIST_KEYS
from adrank.sources.ledger import run_once
from adrank.sources.parquet import read_or_empty
from adrank.sources.serving import (
    FileServingTables,
    collect_dates_by_model,
    filter_by_model_dates,
)

KEPT = "kept"

_ARCHIVE_SCHEMA = (
    "model string, date date, raw_date string, advertiser_id string, product_id string, "
    "ctr double, views bigint, outcome string, run string"
)


@dataclass(frozen=True)
class RankingArchive:
    """Archive of rows removed from the serving tables, tagged with ``outcome`` and ``run``."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return the archived rows from all runs."""
        return read_or_empty(self.spark, f"{self.path}/rows", _ARCHIVE_SCHEMA)

    def take(
        self,
        tables: FileServingTables,
        run_id: str,
        classify: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Move rows to the archive if ``classify`` assigns an ``outcome`` other than ``kept``.

        ``classify`` may omit entire dates that have no rows to remove. Rows are archived before
        they are deleted, and only the affected date partitions are rewritten. The next call resumes
        an interrupted run; a completed ``run_id`` is not repeated.
        """

        def move_to_archive(batch_id: str, classified_df: DataFrame) -> None:
            removed_df = classified_df.filter(f"outcome != '{KEPT}'")
            removed_df.write.mode("overwrite").parquet(
                f"{self.path}/rows/run={batch_id}"
            )
            tables.replace(
                classified_df.filter(f"outcome = '{KEPT}'"),
                collect_dates_by_model(removed_df),
            )

        run_once(
            self.spark,
            f"{self.path}/journal",
            run_id,
            lambda: classify(tables.read()),
            move_to_archive,
        )


def purge(
    tables: FileServingTables,
    advertisers_df: DataFrame,
    archive: RankingArchive,
    as_of: date,
    retention_days: int = HISTORY_DAYS,
) -> None:
    """Archive rows that have no valid date, are past retention or belong to inactive advertisers.

    Runs once per ``as_of`` date.
    """
    outcome = (
        F.when(F.col("date").isNull(), BAD_DATE)
        .when(F.col("date") < as_of - timedelta(days=retention_days), "expired")
        .when(~F.col("listed"), "inactive")
        .otherwise(KEPT)
    )

    def classify(rankings_df: DataFrame) -> DataFrame:
        classified_df = (
            with_listed_flag(rankings_df, advertisers_df)
            .withColumn("outcome", outcome)
            .drop("listed")
        )
        return filter_by_model_dates(
            classified_df,
            collect_dates_by_model(classified_df.filter(f"outcome != '{KEPT}'")),
        )

    archive.take(tables, f"purge-{as_of}", classify)


def repair(
    tables: FileServingTables,
    archive: RankingArchive,
    run_id: str,
    k: int = LIST_LENGTH,
) -> None:
    """Undo repeated appends by deduplicating each ranked list and keeping its top ``k`` products.

    The tables do not record load order, so the duplicate with the highest metric is kept. Rows
    without an id, a finite metric or a valid date are also archived.
    """

    def classify(rankings_df: DataFrame) -> DataFrame:
        # Join the retained rows back on row id so that heavily duplicated keys do not cause skew.
        indexed_df = with_row_ids(rankings_df)
        # Each list populates only one of the two metrics, so the struct sorts by that metric.
        max_metric_row = F.expr(
            "max(struct(struct(ctr, views) AS metric, row_id)) AS best"
        )
        deduplicated_df = (
            filter_valid_rankings(indexed_df)
            .groupBy(*MODEL_DAILY_PRODUCT_KEYS)
            .agg(max_metric_row)
            .select("*", "best.*")
        )
        top_k_df = top_k(deduplicated_df, MODEL_LIST_KEYS, "metric", k).selectExpr(
            "row_id", f"'{KEPT}' AS outcome"
        )
        return (
            indexed_df.join(top_k_df, "row_id", "left")
            .fillna({"outcome": "removed"})
            .drop("row_id")
        )

    archive.take(tables, run_id, classify)
