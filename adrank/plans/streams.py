"""Streaming jobs driven by replaying stored tables, with a restart after each replay batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.models import TOP_CTR, TOP_VIEWS
from adrank.operators.events import union_logs
from adrank.plans.dataset import Dataset
from adrank.runtime import run_concurrently
from adrank.schemas import ADS_VIEWS, LIST_KEYS, LOGS, PRODUCT_VIEWS
from adrank.sources.event_store import EventStore
from adrank.streaming.closing import DailyTotalsJob
from adrank.streaming.landings import ClickLandingJob
from adrank.streaming.rankings import StreamingRankingJob
from adrank.streaming.replay import replay
from adrank.streaming.requests import RequestResponder
from adrank.streaming.staging import stage_stream
from adrank.streaming.windows import ClickBurstJob, SlidingCtrJob


def stream_stage_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream both logs into date-partitioned staging tables and count rows per advertiser.

    A run can then read its date partition instead of scanning the logs. Each event is staged
    exactly once, however late it arrives. Events without a valid date are quarantined.
    """
    dataset = Dataset(spark, data_dir, output)
    logs = dataset.logs
    staging_dir = dataset.path("staged")

    def stage_log(log_name: str) -> DataFrame:
        store = EventStore(spark, f"{staging_dir}/{log_name}")

        def consume(events: DataFrame) -> None:
            stage_stream(
                events, logs.advertisers, store, f"{staging_dir}/checkpoints/{log_name}"
            )

        replay([logs.log(log_name)], consume, dataset.path(f"replay/{log_name}"))
        return store.accepted()

    grouped = union_logs(*run_concurrently(spark, stage_log, LOGS)).groupBy(
        "log", *LIST_KEYS
    )
    return grouped.agg(
        F.expr("count(*) AS row_count"), F.expr("max(logged_at) AS last_logged")
    )


def stream_top_ctr(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the daily CTR rankings as ad events arrive.

    Rankings are ready at midnight and are still corrected by late events. Returns the serving
    table at the end of the stream.
    """
    dataset = Dataset(spark, data_dir, output)
    job = StreamingRankingJob(TOP_CTR, dataset.advertisers, dataset.path(TOP_CTR.table))
    replay(
        [dataset.table(ADS_VIEWS)],
        job.consume,
        dataset.path("replay"),
        compression="zstd",
    )
    return job.lists().drop("list_rank")


def stream_top_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the daily view count rankings and write a change log.

    A cache can consume the change log instead of reloading full rankings. Returns the serving
    table at the end of the stream.
    """
    dataset = Dataset(spark, data_dir, output)
    job = StreamingRankingJob(
        TOP_VIEWS, dataset.advertisers, dataset.path(TOP_VIEWS.table), log_changes=True
    )
    replay(
        [dataset.table(PRODUCT_VIEWS)],
        job.consume,
        dataset.path("replay"),
        compression="zstd",
    )
    return job.lists()


def stream_close_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Finalize daily ad totals at 02:00 and route later arrivals to a separate output.

    Finalized totals are immutable, so they are safe for reporting and billing. ``late_rows``
    indicates whether a rerun is worthwhile for each date and advertiser.
    """
    dataset = Dataset(spark, data_dir, output)
    job = DailyTotalsJob(dataset.advertisers, dataset.path("days"))
    replay([dataset.table(ADS_VIEWS)], job.consume, dataset.path("replay"))
    job.finish()
    return job.summary()


def stream_sliding_ctr(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Compute CTR per advertiser over a 24-hour window that slides every six hours.

    A drop in CTR is visible within hours rather than the next day. Windows use ``logged_at`` as
    event time, and those still open at the end of the stream are included.
    """
    dataset = Dataset(spark, data_dir, output)
    job = SlidingCtrJob(dataset.advertisers, dataset.path("windows"), state_partitions)
    replay([dataset.table(ADS_VIEWS)], job.consume, dataset.path("replay"))
    return job.snapshot()


def stream_click_bursts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Emit one alert per burst of clicks on a product.

    Bursts can dominate a ranking. A burst is a session of at least ten clicks, each within a minute
    of the previous one. Sessions still open at the end of the stream are included.
    """
    dataset = Dataset(spark, data_dir, output)
    job = ClickBurstJob(dataset.advertisers, dataset.path("alerts"), state_partitions)
    replay([dataset.table(ADS_VIEWS)], job.consume, dataset.path("replay"))
    return job.snapshot()


def stream_click_landings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the daily share of clicks followed by a view of the product within five minutes.

    Clicks without a matching view suggest broken links or bots. Returns one row per advertiser
    and ``logged_at`` date.
    """
    dataset = Dataset(spark, data_dir, output)
    job = ClickLandingJob(dataset.advertisers, dataset.path("landings"))
    replay(
        [dataset.table(log_name) for log_name in LOGS],
        job.consume,
        dataset.path("replay"),
    )
    job.finish()
    return job.summary()


def stream_answer_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve recommendation requests as they arrive and summarize each response.

    Responses are written exactly once, even across restarts. Returns the status, row count and
    top-ranked product of each response.
    """
    dataset = Dataset(spark, data_dir, output)
    job = RequestResponder(dataset.published, dataset.path("answers"))
    replay([dataset.requests], job.consume, dataset.path("replay"), "requested_at")
    return job.summary()
