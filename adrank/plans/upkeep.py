"""Data quality checks, corrections and retention for event logs and serving tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adrank.analytics import quality
from adrank.functions.dates import get_data_date
from adrank.jobs import maintenance
from adrank.jobs.incremental import arrived_by_midnight, restate
from adrank.operators.events import filter_date_range, restore_dates, union_logs
from adrank.operators.rankings import deduplicate_rankings, rank_logs, union_all
from adrank.plans.dataset import AS_OF, FIRST_RUN, Dataset
from adrank.schemas import LOGS, MODEL_DAILY_PRODUCT_KEYS, RANKING_COLUMNS


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each date's events by arrival delay in days.

    Use this to decide how long to wait before reprocessing a date. Returns one row per log, date
    and delay, with the cumulative share of that date's events received.
    """
    logs = Dataset(spark, data_dir).logs
    return union_logs(
        *(
            quality.compute_arrival_delays(logs.log(log_name), logs.advertisers)
            for log_name in LOGS
        )
    )


def advertiser_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each advertiser ID appears in the active list, the logs and the rankings.

    This reveals traffic dropped due to a misspelled ID, active advertisers without traffic, and
    advertisers that never had a ranking published.
    """
    dataset = Dataset(spark, data_dir)
    return quality.compute_advertiser_coverage(dataset.logs, dataset.published)


def excess_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products and days with more clicks than impressions.

    They point to lost impressions or invalid clicks, and either head their list or, without any
    impression, drop out of it unnoticed.
    """
    return quality.find_excess_clicks(Dataset(spark, data_dir).ad_counts())


def audit_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule violations in the published rankings.

    The tables have no primary key, so a duplicate run or bad file would otherwise go undetected.
    Returns one row per ranking and ``finding``; valid rankings produce no rows.
    """
    dataset = Dataset(spark, data_dir)
    return quality.audit_rankings(dataset.published, dataset.advertisers)


def publication_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which an active advertiser had no published ranking.

    Requests for those dates failed. Returns one row per model, advertiser and gap, bounded by the
    earliest and latest published dates overall.
    """
    dataset = Dataset(spark, data_dir)
    return quality.find_publication_gaps(dataset.published, dataset.advertisers)


def service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests per endpoint, broken down by success and failure reason.

    This separates client errors from missing rankings and reports the ``availability`` that the
    publishing pipeline is responsible for.
    """
    dataset = Dataset(spark, data_dir)
    return quality.compute_service_levels(
        dataset.requests, dataset.published, dataset.advertisers
    )


def reconcile_published_rankings(
    spark: SparkSession,
    data_dir: str,
    first_run: date = FIRST_RUN,
    last_run: date = AS_OF,
) -> DataFrame:
    """Recompute rankings for a range of run dates and reconcile them with the published rows.

    This verifies that the serving tables are consistent with the logs. Each product on either side
    is labeled ``match``, ``differs``, ``missing`` (recomputed only) or ``extra`` (published only).
    """
    dataset = Dataset(spark, data_dir)
    start_date = get_data_date(first_run)
    end_date = get_data_date(last_run)
    expected_df = rank_logs(dataset.logs.between(start_date, end_date))
    return quality.reconcile(
        expected_df, filter_date_range(dataset.published, start_date, end_date)
    )


def restate_late_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each date's rankings as of midnight, then merge changes from late-arriving events.

    Only changed partitions are rewritten. Returns the inserts, updates and deletes with their old
    and new metrics. Rank-only changes are excluded.
    """
    dataset = Dataset(spark, data_dir, output)
    tables = dataset.seeded(
        rank_logs(dataset.logs.map(arrived_by_midnight)), rebalance=False
    )
    return restate(
        dataset.logs, tables, dataset.path("journal"), "late-events"
    ).selectExpr(
        *MODEL_DAILY_PRODUCT_KEYS,
        "change",
        "coalesce(old.ctr, double(old.views)) AS old_metric",
        "coalesce(new.ctr, double(new.views)) AS new_metric",
    )


def dedupe_serving_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the serving tables after repeated runs and count the copies merged per row.

    Each ranking retains its top 20 distinct products, each with its highest metric value. All
    other rows are archived.
    """
    dataset = Dataset(spark, data_dir, output)
    tables = dataset.serving_copy()
    archive = maintenance.RankingArchive(spark, dataset.path("archive"))
    maintenance.repair(tables, archive, "repair")
    duplicate_counts_df = deduplicate_rankings(archive.read()).select(
        *MODEL_DAILY_PRODUCT_KEYS, "copies"
    )
    retained_df = tables.read().join(
        duplicate_counts_df, MODEL_DAILY_PRODUCT_KEYS, "left"
    )
    return retained_df.selectExpr(*RANKING_COLUMNS, "1 + coalesce(copies, 0) AS copies")


def purge_serving_tables(
    spark: SparkSession, data_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Archive the rows that can no longer be served, and return every row with its outcome.

    A row is ``kept`` unless it has a ``bad_date``, has ``expired`` from the history window or
    belongs to an ``inactive`` advertiser. This keeps the serving tables small.
    """
    dataset = Dataset(spark, data_dir, output)
    tables = dataset.serving_copy()
    archive = maintenance.RankingArchive(spark, dataset.path("archive"))
    maintenance.purge(tables, dataset.advertisers, archive, as_of)
    retained_df = tables.read().selectExpr("*", f"'{maintenance.KEPT}' AS outcome")
    return restore_dates(union_all([retained_df, archive.read()])).select(
        *RANKING_COLUMNS, "outcome"
    )
