"""Ingestion of raw logs and source files into typed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.analytics.quality import profile_daily_events, count_by_validation_status
from adrank.jobs import ingest
from adrank.jobs.incremental import DailyCounts
from adrank.operators.events import (
    EventLogs,
    filter_active_advertisers,
    parse_dates,
    previous_day,
    union_logs,
)
from adrank.plans.dataset import RUN_DATE, Dataset
from adrank.runtime import run_concurrently, materialize, use_small_scan_partitions
from adrank.schemas import ADS_VIEWS, ADVERTISERS, LOGS, PRODUCT_KEYS, PRODUCT_VIEWS
from adrank.sources.csv_files import read_csv
from adrank.sources.event_store import EventStore

_INITIAL_LOAD_ID = "initial"
_WEEKLY_LOAD_FILTERS = {
    1: "logged_at IS NULL OR logged_at < '2024-05-08'",
    2: "logged_at >= '2024-05-08' AND logged_at < '2024-05-15'",
    3: "logged_at >= '2024-05-15'",
}


def scan_ads_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the full ad log from CSV, parsing dates and timestamps."""
    return _read_log_from_csv(Dataset(spark, data_dir, output), ADS_VIEWS)


def scan_product_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the full product-view log from CSV, parsing dates and timestamps."""
    return _read_log_from_csv(Dataset(spark, data_dir, output), PRODUCT_VIEWS)


def scan_advertisers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the active advertisers from CSV, dropping the null IDs produced by blank lines."""
    path = Dataset(spark, data_dir, output).csv_copy(ADVERTISERS)
    return read_csv(spark, path, multiline=True).filter("advertiser_id IS NOT NULL")


def ingest_ads_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the ad-event source files and return every line with its validation status.

    Column order and data quality vary by producer, so each file is parsed using its own header.
    Lines marked ``ok`` are written to a date-partitioned table; those marked ``bad_header``,
    ``bad_date`` or ``malformed`` are quarantined.
    """
    data = Dataset(spark, data_dir, output)
    store = EventStore(spark, data.path(ADS_VIEWS))
    ingest.ingest_files(ADS_VIEWS, data.delivery(ADS_VIEWS), store, _INITIAL_LOAD_ID)
    return store.read().selectExpr(
        "file_name", "verdict AS status", *PRODUCT_KEYS, "type", "date"
    )


def ingest_product_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the product-view source files twice and return each accepted line once.

    Ingestion is idempotent because a scheduler may retry a load at any time. The job tracks
    processed files, so the second load is a no-op.
    """
    data = Dataset(spark, data_dir, output)
    files = data.delivery(PRODUCT_VIEWS)
    store = EventStore(spark, data.path(PRODUCT_VIEWS))
    for _ in range(2):
        ingest.ingest_new_files(PRODUCT_VIEWS, files, store, data.path("journal"))
    return store.accepted().select("file_name", *PRODUCT_KEYS, "date")


def refresh_advertiser_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the active advertisers from the feed and report added, removed and retained IDs.

    The list determines whose traffic is ranked, so its changes explain why rankings appear or
    disappear. Returns one row per ID in either the old or the new list.
    """
    data = Dataset(spark, data_dir, output)
    advertiser_list = ingest.AdvertiserList(spark, data.path(ADVERTISERS))
    advertiser_list.create(data.advertisers)
    return advertiser_list.refresh(data.delivery("advertiser_ids"))


def validate_event_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split both logs into valid and quarantined rows, and count them by status and arrival date.

    Rankings silently drop invalid rows; this shows how many there are and when a producer started
    sending them. ``repeated_rows`` counts exact duplicates, excluding the first occurrence.
    """
    data = Dataset(spark, data_dir, output)
    logs = data.logs
    validated_dir = data.path("validated")

    def validate(log_name: str) -> DataFrame:
        store = EventStore(spark, f"{validated_dir}/{log_name}", rebalance=False)
        ingest.validate_log(
            log_name, logs.log(log_name), logs.advertisers, store, _INITIAL_LOAD_ID
        )
        return materialize(count_by_validation_status(store.read()))

    with use_small_scan_partitions(spark):
        return union_logs(*run_concurrently(spark, validate, LOGS))


def archive_event_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive both logs as date-partitioned Parquet and profile each partition.

    A run over the archive reads one partition instead of the full log. Quarantined rows have a null
    date. No rows are dropped, so each log's ``row_count`` values sum to its total row count.
    """
    data = Dataset(spark, data_dir, output)
    return union_logs(
        *(
            profile_daily_events(store.read())
            for store in _archive_logs(data, data.logs)
        )
    )


def write_daily_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all events of active advertisers, partitioned by date, and read them back."""
    data = Dataset(spark, data_dir, output)
    active_logs = data.logs.map(
        lambda events: filter_active_advertisers(events, data.advertisers)
    )
    return union_logs(*(store.accepted() for store in _archive_logs(data, active_logs)))


def read_daily_partition(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write both logs partitioned by date, then read one run's data using partition pruning."""
    data = Dataset(spark, data_dir, output)
    stores = _archive_logs(data, data.logs)
    return union_logs(*(previous_day(store.accepted(), run_date) for store in stores))


def merge_daily_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge three weekly loads into a table of daily counts, replaying the second load.

    Late-arriving events update earlier dates without a rescan of the logs, and the replayed load is
    applied only once. ``first_load`` and ``last_load`` identify the loads that updated a row.
    """
    data = Dataset(spark, data_dir, output)
    counts = DailyCounts(spark, data.path("daily_counts"))

    def get_events_for_load(load_id: int) -> EventLogs:
        return data.logs.map(
            lambda events: events.filter(_WEEKLY_LOAD_FILTERS[load_id])
        )

    for load_id in (1, 2, 2, 3):
        counts.merge(load_id, get_events_for_load(load_id))
    return counts.read()


def _read_log_from_csv(data: Dataset, log_name: str) -> DataFrame:
    events = parse_dates(read_csv(data.spark, data.csv_copy(log_name), multiline=True))
    return events.withColumn("logged_at", F.col("logged_at").cast("timestamp_ntz"))


def _archive_logs(data: Dataset, logs: EventLogs) -> list[EventStore]:
    stores = {
        name: EventStore(data.spark, data.path(f"archive/{name}")) for name in LOGS
    }

    def archive(log_name: str) -> EventStore:
        ingest.archive_log(
            log_name, logs.log(log_name), stores[log_name], _INITIAL_LOAD_ID
        )
        return stores[log_name]

    return run_concurrently(data.spark, archive, LOGS)
