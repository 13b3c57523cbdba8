"""Incremental updates to counts and rankings for late-arriving events."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions.dates import get_data_date
from adrank.models import LIST_LENGTH, MODELS, Model
from adrank.operators.changes import apply_changes, diff
from adrank.operators.counts import (
    TRAFFIC_COLUMNS,
    count_traffic,
    merge_daily_counts,
    sum_columns,
)
from adrank.operators.events import EventLogs, filter_date_range, dated
from adrank.operators.rankings import (
    deduplicate_rankings,
    filter_by_model,
    rank_logs,
    union_all,
)
from adrank.runtime import materialize, use_small_scan_partitions, tuned
from adrank.schemas import DAILY_PRODUCT_KEYS, MODEL_DAILY_PRODUCT_KEYS
from adrank.sources.ledger import run_once
from adrank.sources.parquet import DatePartitionedTable, collect_distinct_dates
from adrank.sources.serving import (
    FileServingTables,
    collect_dates_by_model,
    filter_by_model_dates,
)

_COUNTS_SCHEMA = (
    "advertiser_id string, product_id string, impressions bigint, clicks bigint, views bigint, "
    "first_load int, last_load int, date date"
)


@dataclass(frozen=True)
class DailyCounts:
    """Incrementally loaded impression, click and view counts per advertiser, product and date."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return the counts with the lowest and highest load id that contributed to each row."""
        return self._table.read().select(
            *DAILY_PRODUCT_KEYS, *TRAFFIC_COLUMNS, "first_load", "last_load"
        )

    def merge(self, load_id: int, logs: EventLogs) -> None:
        """Merge event counts once per ``load_id``, rewriting only the affected date partitions."""

        def compute_merged_counts() -> DataFrame:
            load_columns = {"first_load": F.lit(load_id), "last_load": F.lit(load_id)}
            incoming_df = materialize(count_traffic(logs)).withColumns(load_columns)
            return merge_daily_counts(
                self._table.read(collect_distinct_dates(incoming_df)),
                incoming_df,
                *sum_columns(*TRAFFIC_COLUMNS),
                F.expr("min(first_load) AS first_load"),
                F.expr("max(last_load) AS last_load"),
            )

        def overwrite_partitions(_: str, merged_df: DataFrame) -> None:
            with use_small_scan_partitions(self.spark):
                self._table.overwrite(merged_df)

        run_once(
            self.spark,
            f"{self.path}/journal",
            f"load-{load_id}",
            compute_merged_counts,
            overwrite_partitions,
        )

    @property
    def _table(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.path}/counts", _COUNTS_SCHEMA, rebalance=False
        )


def arrived_by_midnight(events: DataFrame) -> DataFrame:
    """Return events logged by the end of their event date, or with a null ``logged_at``."""
    return dated(events).filter("logged_at IS NULL OR CAST(logged_at AS DATE) <= date")


def restate(
    logs: EventLogs,
    tables: FileServingTables,
    journal_path: str,
    run_id: str,
    first_run: date | None = None,
    last_run: date | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Recompute rankings for a range of run dates (default: all) and merge only the changes.

    Unchanged date partitions are not rewritten. Returns the inserts, updates and deletes, with
    the ``old`` and ``new`` metrics. Changes are applied once per ``run_id``.
    """
    start_date = get_data_date(first_run) if first_run else date.min
    end_date = get_data_date(last_run) if last_run else date.max

    # The journal stores the affected partitions in full, as rows with a null ``change``, so a retry
    # never depends on partitions that an interrupted attempt left partially written.
    def plan_changes() -> DataFrame:
        existing_df = filter_date_range(tables.read(), start_date, end_date)
        recomputed_df = rank_logs(logs.between(start_date, end_date), k)
        # The same task ranks the products and joins them on the daily product key, so use smaller
        # partitions than usual.
        with (
            tuned(
                tables.spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
            ),
            tuned(
                tables.spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m"
            ),
        ):
            changes_df = materialize(
                union_all(
                    _changes(model, existing_df, recomputed_df) for model in MODELS
                )
            )
        updated_df = apply_changes(
            filter_by_model_dates(existing_df, collect_dates_by_model(changes_df)),
            changes_df,
            MODEL_DAILY_PRODUCT_KEYS,
        )
        return union_all([changes_df, updated_df])

    def overwrite_partitions(_: str, planned_df: DataFrame) -> None:
        with use_small_scan_partitions(tables.spark):
            tables.replace(
                planned_df.filter("change IS NULL"), collect_dates_by_model(planned_df)
            )

    changes_df = run_once(
        tables.spark, journal_path, run_id, plan_changes, overwrite_partitions
    ).filter("change IS NOT NULL")
    return changes_df.select(*MODEL_DAILY_PRODUCT_KEYS, "old", "new", "change")


def _changes(
    model: Model, existing_df: DataFrame, recomputed_df: DataFrame
) -> DataFrame:
    """Diff one model's rankings, co-partitioning the existing rows with the recomputed ones."""
    copartitioned_df = filter_by_model(existing_df, model).repartition(
        "advertiser_id", "date"
    )
    return diff(
        deduplicate_rankings(copartitioned_df),
        filter_by_model(recomputed_df, model),
        MODEL_DAILY_PRODUCT_KEYS,
        ["ctr", "views"],
    )
