"""Daily pipeline: stage one day of raw logs, export rankings and load the serving tables."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions.dates import get_data_date
from adrank.models import LIST_LENGTH, MODELS, Model
from adrank.operators.events import prepare_events
from adrank.operators.rankings import rank_events, union_rankings
from adrank.runtime import run_concurrently
from adrank.schemas import DAILY_PRODUCT_KEYS, LIST_KEYS, PRODUCT_KEYS
from adrank.sources.csv_files import DatePartitionedCsv
from adrank.sources.inputs import InputSources
from adrank.sources.serving import RankingStore

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyFiles:
    """Date-partitioned CSV output of daily runs. A rerun overwrites only its own date."""

    spark: SparkSession
    path: str

    def stage(
        self,
        log_name: str,
        events_df: DataFrame,
        advertisers_df: DataFrame,
        run_date: date,
    ) -> None:
        """Stage active advertisers' events for the day before ``run_date``, keeping all columns."""
        self._staged(log_name).write(
            prepare_events(events_df, advertisers_df, run_date), get_data_date(run_date)
        )

    def staged(self, log_name: str, data_date: date) -> DataFrame:
        """Read the staged events for one date. All columns except ``date`` are strings."""
        return self._staged(log_name).read(data_date)

    def rank(self, model: Model, data_date: date, k: int = LIST_LENGTH) -> None:
        """Compute and export the rankings for a staged date, even if the result is empty."""
        rankings_df = rank_events(model, self.staged(model.log, data_date), k=k)
        self._exported(model).write(
            _sort_for_output(model, rankings_df).drop("date"), data_date
        )

    def export(
        self, model: Model, rankings_df: DataFrame, dates: Iterable[date] | None = None
    ) -> None:
        """Export rankings for ``dates`` (default: all), clearing requested dates with no rows."""
        self._exported(model).write_days(_sort_for_output(model, rankings_df), dates)

    def ranking(self, model: Model, data_date: date | None = None) -> DataFrame:
        """Read the exported rankings for one date (default: all), with a ``date`` column."""
        dataset = self._exported(model)
        raw_df = (
            dataset.read(data_date)
            if data_date
            else dataset.read_days([*PRODUCT_KEYS, model.metric_header])
        )
        metric_col = (
            F.col(model.metric_header).cast(model.metric_type).alias(model.metric)
        )
        return raw_df.select("date", *PRODUCT_KEYS, metric_col)

    def _staged(self, log_name: str) -> DatePartitionedCsv:
        return DatePartitionedCsv(self.spark, f"{self.path}/staged/{log_name}")

    def _exported(self, model: Model) -> DatePartitionedCsv:
        return DatePartitionedCsv(self.spark, f"{self.path}/rankings/{model.table}")


def run_daily(
    inputs: InputSources,
    files: DailyFiles,
    tables: RankingStore,
    run_date: date,
    k: int = LIST_LENGTH,
    append: bool = False,
) -> None:
    """Compute and publish both models' rankings for the day before ``run_date``.

    Nothing is written if an input is missing a required column, and nothing is published until
    both rankings are complete. By default the date is overwritten, so reruns are idempotent. With
    ``append``, the rankings are added to the existing rows instead.
    """
    logs = inputs.read(tables.spark)
    data_date = get_data_date(run_date)

    def stage_and_rank(model: Model) -> DataFrame:
        files.stage(model.log, logs.log(model.log), logs.advertisers, run_date)
        files.rank(model, data_date, k)
        return files.ranking(model, data_date)

    rankings_df = union_rankings(
        dict(zip(MODELS, run_concurrently(tables.spark, stage_and_rank, MODELS)))
    )
    tables.create()
    if append:
        tables.append(rankings_df)
    else:
        tables.replace(rankings_df, dict.fromkeys(MODELS, [data_date]))
    logger.info("Published both rankings of %s", data_date)


def _sort_for_output(model: Model, rankings_df: DataFrame) -> DataFrame:
    """Repartition and sort so that each ranked list is written to one file in rank order."""
    sorted_df = rankings_df.repartition("advertiser_id", "date").sortWithinPartitions(
        *LIST_KEYS, "list_rank"
    )
    return sorted_df.select(
        *DAILY_PRODUCT_KEYS, F.col(model.metric).alias(model.metric_header)
    )
