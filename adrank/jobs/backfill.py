"""Compute and publish rankings for multiple dates with a single scan of each log."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions.dates import get_data_date, date_array, date_range
from adrank.models import LIST_LENGTH, MODELS, Model
from adrank.operators.events import EventLogs, filter_date_range, filter_by_dates
from adrank.operators.rankings import rank_events, union_rankings
from adrank.runtime import run_concurrently
from adrank.sources.parquet import read_or_empty
from adrank.sources.serving import RankingStore, collect_dates_by_model

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillCheckpoint:
    """Tracks which attempt completed each model and date, including dates with no rankings."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return one row per completed model and date."""
        return read_or_empty(
            self.spark, self.path, "model string, date date, attempt int"
        )

    def next_attempt(self) -> int:
        """Return the highest recorded attempt number plus one, or 1 if none is recorded."""
        return (self.read().agg(F.max("attempt")).first()[0] or 0) + 1

    def record(self, model: Model, dates: Collection[date], attempt: int) -> None:
        """Mark ``dates`` as completed for ``model``."""
        completed_df = self.spark.range(1, numPartitions=1).select(
            F.explode(date_array(dates)).alias("date"), F.lit(attempt).alias("attempt")
        )
        completed_df.write.mode("append").parquet(f"{self.path}/model={model.name}")


def backfill(
    logs: EventLogs,
    tables: RankingStore,
    first_run: date,
    last_run: date,
    k: int = LIST_LENGTH,
) -> None:
    """Recompute and overwrite the rankings for run dates ``first_run`` through ``last_run``."""
    dates = _get_data_dates(first_run, last_run)
    tables.create()
    _publish(logs, tables, dict.fromkeys(MODELS, dates), k)


def catch_up(
    logs: EventLogs,
    tables: RankingStore,
    first_run: date,
    last_run: date,
    k: int = LIST_LENGTH,
) -> dict[Model, set[date]]:
    """Backfill only the dates missing from each model's table, and return those dates."""
    dates = _get_data_dates(first_run, last_run)
    tables.create()
    existing_dates = collect_dates_by_model(
        filter_date_range(tables.read(), dates[0], dates[-1])
    )
    missing_dates = {model: set(dates) - existing_dates[model] for model in MODELS}
    _publish(
        logs, tables, {model: days for model, days in missing_dates.items() if days}, k
    )
    return missing_dates


def resume_backfill(
    logs: EventLogs,
    tables: RankingStore,
    checkpoint: BackfillCheckpoint,
    first_run: date,
    last_run: date,
    stop_after: Mapping[Model, date] | None = None,
    days_per_step: int = 31,
    k: int = LIST_LENGTH,
) -> None:
    """Run a checkpointed backfill, skipping dates completed by earlier attempts.

    Each batch of dates is checkpointed only after it is published, so a retry overwrites any
    partial output. ``stop_after`` sets the last data date to process per model in this attempt.
    """
    attempt = checkpoint.next_attempt()
    completed_dates = collect_dates_by_model(checkpoint.read())
    dates = _get_data_dates(first_run, last_run)
    tables.create()

    def backfill_model(model: Model) -> None:
        cutoff = (stop_after or {}).get(model, date.max)
        pending_dates = [
            day for day in dates if day <= cutoff and day not in completed_dates[model]
        ]
        for offset in range(0, len(pending_dates), days_per_step):
            batch_dates = pending_dates[offset : offset + days_per_step]
            _publish(logs, tables, {model: batch_dates}, k)
            checkpoint.record(model, batch_dates, attempt)

    run_concurrently(tables.spark, backfill_model, MODELS)


def _get_data_dates(first_run: date, last_run: date) -> list[date]:
    return date_range(get_data_date(first_run), get_data_date(last_run))


def _publish(
    logs: EventLogs,
    tables: RankingStore,
    dates_by_model: Mapping[Model, Collection[date]],
    k: int,
) -> None:
    rankings_by_model = {}
    for model, dates in dates_by_model.items():
        start, end = min(dates), max(dates)
        logger.info(
            "Publishing %d days of %s from %s to %s", len(dates), model.name, start, end
        )
        events_df = filter_by_dates(logs.log(model.log), dates)
        rankings_by_model[model] = rank_events(model, events_df, logs.advertisers, k)
    if rankings_by_model:
        tables.replace(union_rankings(rankings_by_model), dates_by_model)
