"""Daily and backfill pipelines that turn event logs into published rankings."""

from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions.dates import get_data_date
from adrank.functions.values import metric
from adrank.jobs import backfill as backfills
from adrank.jobs import daily
from adrank.models import LIST_LENGTH, TOP_CTR, TOP_VIEWS, Model
from adrank.operators.counts import with_ctr
from adrank.operators.events import previous_day, restore_dates, union_logs
from adrank.operators.skew import top_k
from adrank.plans.dataset import FIRST_RUN, LAST_RUN, RUN_DATE, Dataset
from adrank.runtime import (
    use_zstd_compression,
    run_concurrently,
    use_small_scan_partitions,
)
from adrank.schemas import ADVERTISERS, LOGS, PRODUCT_KEYS, RANKING_COLUMNS
from adrank.sources.inputs import InputSources
from adrank.sources.serving import filter_by_model_dates


def daily_ctr_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impressions, clicks and click-through rate (CTR) per advertised product and day.

    These are the ``topctr`` metrics before the top-20 cutoff, and explain why a product was or was
    not ranked. Only active advertisers' products with at least one impression are included.
    """
    return with_ctr(Dataset(spark, data_dir).ad_counts())


def daily_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per active advertiser, product and day.

    These are the ``topviews`` metrics before the top-20 cutoff. Views are counted by event
    ``date``, regardless of how late they arrive.
    """
    return Dataset(spark, data_dir).view_counts()


def stage_daily_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Stage one day of both logs as dated CSV, for active advertisers, and read it back.

    This is the first step of a run, so later steps avoid scanning the full logs. All columns and
    duplicate events are preserved; the CSV round trip converts empty strings to null.
    """
    data = Dataset(spark, data_dir, output)
    files = daily.DailyFiles(spark, data.path("daily"))
    logs = data.logs

    def stage_log(log_name: str) -> DataFrame:
        files.stage(log_name, logs.log(log_name), logs.advertisers, run_date)
        return files.staged(log_name, get_data_date(run_date))

    logged_at = F.col("logged_at").cast("timestamp_ntz")
    staged_events = union_logs(*run_concurrently(spark, stage_log, LOGS))
    return staged_events.select(
        "log", *PRODUCT_KEYS, "type", "date", logged_at, "referrer"
    )


def daily_top_ctr(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Export one day's CTR rankings as CSV and read them back.

    Rankings are computed from the staged events. Exported rows are grouped by advertiser and sorted
    by descending CTR; ``list_rank`` is the position within each group.
    """
    return _export_and_read_ranking(Dataset(spark, data_dir, output), TOP_CTR, run_date)


def daily_top_views(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Export one day's view rankings as CSV and read them back.

    Rankings are computed from the staged events. Exported rows are grouped by advertiser and sorted
    by descending views; ``list_rank`` is the position within each group.
    """
    return _export_and_read_ranking(
        Dataset(spark, data_dir, output), TOP_VIEWS, run_date
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the daily pipeline from raw CSV to the serving tables, overwriting the day's rows.

    Inputs are copied to CSV, their delivery format, and the serving tables are seeded with the
    published rankings. Both tables are updated in one atomic commit. Returns the day's committed
    rows.
    """
    return _run_from_csv(Dataset(spark, data_dir, output), run_date, append=False)


def run_daily(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the daily pipeline from raw CSV to the serving tables in append mode.

    Use this for tables shared with other writers. Returns the day's existing and appended rows.
    """
    return _run_from_csv(Dataset(spark, data_dir, output), run_date, append=True)


def backfill_rankings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run: date = FIRST_RUN,
    last_run: date = LAST_RUN,
) -> DataFrame:
    """Backfill new serving tables with both rankings for a range of run dates.

    Equivalent to one run per day, but scans each log only once. Returns the rows of both tables.
    """
    data = Dataset(spark, data_dir, output)
    tables = data.serving_tables()
    backfills.backfill(data.logs, tables, first_run, last_run)
    return tables.read().select(*RANKING_COLUMNS)


def backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run: date = FIRST_RUN,
    last_run: date = LAST_RUN,
) -> DataFrame:
    """Overwrite a range of run dates in populated serving tables, preserving all other rows."""
    data = Dataset(spark, data_dir, output)
    tables = data.serving_copy()
    backfills.backfill(data.logs, tables, first_run, last_run)
    return restore_dates(tables.read()).select(*RANKING_COLUMNS)


def catch_up_missing_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run: date = FIRST_RUN,
    last_run: date = LAST_RUN,
) -> DataFrame:
    """Backfill the dates missing from each serving table and return the added rows.

    This recovers from outages without needing their dates. A date with at least one stored row is
    treated as present and skipped.
    """
    data = Dataset(spark, data_dir, output)
    tables = data.serving_copy()
    added_dates = backfills.catch_up(data.logs, tables, first_run, last_run)
    return filter_by_model_dates(tables.read(), added_dates).select(*RANKING_COLUMNS)


def resume_stopped_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop a backfill halfway, resume it, and report which attempt completed each day.

    This exercises recovery: the second attempt relies only on the checkpoint. Returns one row per
    model and day, with the published row count, advertiser count and metric sum.
    """
    data = Dataset(spark, data_dir, output)
    tables = data.serving_tables()
    checkpoint = backfills.BackfillCheckpoint(spark, data.path("progress"))
    cutoffs = {TOP_CTR: date(2024, 5, 11), TOP_VIEWS: date(2024, 5, 10)}
    backfills.resume_backfill(
        data.logs, tables, checkpoint, FIRST_RUN, LAST_RUN, stop_after=cutoffs
    )
    backfills.resume_backfill(data.logs, tables, checkpoint, FIRST_RUN, LAST_RUN)
    aggregations = [
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT advertiser_id) AS advertiser_count"),
        F.sum(metric()).alias("metric_sum"),
    ]
    published_stats = tables.read().groupBy("model", "date").agg(*aggregations)
    return checkpoint.read().join(published_stats, ["model", "date"], "left").fillna(0)


def _export_and_read_ranking(data: Dataset, model: Model, run_date: date) -> DataFrame:
    files = daily.DailyFiles(data.spark, data.path("daily"))
    data_date = get_data_date(run_date)
    files.stage(model.log, data.table(model.log), data.advertisers, run_date)
    files.rank(model, data_date)
    exported_ranking = files.ranking(model, data_date).drop("date")
    return top_k(exported_ranking, ["advertiser_id"], model.metric, LIST_LENGTH)


def _run_from_csv(data: Dataset, run_date: date, append: bool) -> DataFrame:
    copy_tasks = [partial(data.csv_copy, name) for name in (*LOGS, ADVERTISERS)]
    # Skip the rebalance: each task writes the partition it read, small enough to sort in memory.
    seed_task = partial(data.seeded, data.published, atomic=True, rebalance=False)
    files = daily.DailyFiles(data.spark, data.path("daily"))
    with use_small_scan_partitions(data.spark), use_zstd_compression(data.spark):
        tables, *paths = run_concurrently(data.spark, call, [seed_task, *copy_tasks])
        daily.run_daily(
            InputSources(*paths, multiline=True), files, tables, run_date, append=append
        )
    return previous_day(tables.read(), run_date).select(*RANKING_COLUMNS)
