from itertools import count

import pytest

from adrank import TOP_CTR, TOP_VIEWS
from adrank.sources.event_store import EventStore
from adrank.sources.ledger import Ledger
from adrank.sources.parquet import DatePartitionedTable
from adrank.streaming.closing import DailyTotalsJob
from adrank.streaming.landings import ClickLandingJob
from adrank.streaming.rankings import StreamingRankingJob
from adrank.streaming.replay import replay
from adrank.streaming.requests import RequestResponder
from adrank.streaming.runner import run_foreach_batch, read_parquet_stream
from adrank.streaming.staging import stage_stream
from adrank.streaming.windows import ClickBurstJob, SlidingCtrJob
from tests.rows import (
    ADS_SCHEMA,
    RANKINGS_SCHEMA,
    advertisers,
    at,
    row_multiset,
    failing,
    may,
    recorded_writes,
    stopping_half_way,
    table,
    viewed,
)

EVENTS_SCHEMA = f"{ADS_SCHEMA}, logged_at timestamp_ntz"


class FileStreamSource:
    """A Parquet streaming source backed by a directory that tests write rows to."""

    def __init__(self, spark, folder, schema=EVENTS_SCHEMA):
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.numbers = count()
        self.stream = read_parquet_stream(spark, str(folder), schema)

    def deliver(self, *rows):
        path = str(self.folder / str(next(self.numbers)))
        table(self.spark, self.schema, list(rows)).coalesce(1).write.parquet(path)
        return self.stream


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def active(spark):
    return advertisers(spark, "A", "A")


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "job")


def make_event(event_type, product="p", logged_at=None, day="2024-05-01"):
    return "A", product, event_type, day, logged_at


def test_replay_delivers_rows_exactly_once_in_timestamp_order(spark, path, tmp_path):
    timestamps = [None, *(at(day, "12:00") for day in (1, 1, 2, 3, 4, 7))]
    batches = []

    def consume(stream_df):
        run_foreach_batch(
            stream_df,
            lambda batch_df, _: batches.append(
                row_multiset(batch_df, "day(logged_at)")
            ),
            path,
        )

    events_df = table(
        spark,
        EVENTS_SCHEMA,
        [make_event("click", "p", timestamp) for timestamp in timestamps],
    )
    with failing(Ledger, "add"):
        replay([events_df], consume, str(tmp_path / "replay"))
    for _ in range(2):
        replay([events_df], consume, str(tmp_path / "replay"))
    assert batches == [{(None,): 1, (1,): 2, (2,): 1}, {(3,): 1, (4,): 1}, {(7,): 1}]


def test_staging_is_idempotent_for_replayed_batch(spark, inbox, active, path):
    store = EventStore(spark, f"{path}/events")
    checkpoint_dir = f"{path}/checkpoint"
    with failing(EventStore, "write", after_call=True):
        stream_df = inbox.deliver(make_event("click"), make_event("click", day="n/a"))
        stage_stream(stream_df, active, store, checkpoint_dir)
    stage_stream(inbox.deliver(make_event("click")), active, store, checkpoint_dir)
    assert row_multiset(store.accepted()) == {("A", "p", "click", None, may(1)): 2}
    assert row_multiset(store.quarantined(), "raw_date") == {("n/a",): 1}


def test_product_can_leave_and_reenter_streaming_top_k(inbox, active, path):
    job = StreamingRankingJob(TOP_CTR, active, path, k=1)
    job.consume(
        inbox.deliver(
            *[make_event("impression")] * 2,
            make_event("click"),
            make_event("click", "q"),
        )
    )
    assert row_multiset(job.lists(), "product_id", "ctr") == {("p", 0.5): 1}
    with failing(DatePartitionedTable, "overwrite", after_call=True):
        job.consume(
            inbox.deliver(make_event("impression", "q"), make_event("impression"))
        )
    assert row_multiset(job.lists(), "product_id", "ctr") == {("q", 1.0): 1}
    job.consume(inbox.deliver(*[make_event("impression", "q")] * 3))
    assert row_multiset(job.lists(), "product_id", "impressions", "clicks") == {
        ("p", 3, 1): 1
    }


@pytest.mark.parametrize("after_call", [False, True])
def test_change_log_records_changes_exactly_once_after_batch_failure(
    inbox, active, path, after_call
):
    job = StreamingRankingJob(TOP_VIEWS, active, path, log_changes=True, k=2)
    job.consume(inbox.deliver(*(make_event(None, product) for product in "ppq")))
    with failing(DatePartitionedTable, "overwrite", after_call):
        job.consume(inbox.deliver(*(make_event(None, product) for product in "rrr")))
    job.consume(inbox.stream)
    assert row_multiset(job.lists(), "product_id", "views", "list_rank") == {
        ("r", 3, 1): 1,
        ("p", 2, 2): 1,
    }
    assert row_multiset(
        job.changes(), "batch", "change", "product_id", "new.list_rank"
    ) == {
        (0, "insert", "p", 1): 1,
        (0, "insert", "q", 2): 1,
        (1, "insert", "r", 1): 1,
        (1, "update", "p", 2): 1,
        (1, "delete", "q", None): 1,
    }


def test_streaming_ranking_recovers_from_partial_partition_overwrite(
    spark, active, path
):
    job = StreamingRankingJob(TOP_VIEWS, active, path)
    job.update(
        table(
            spark, EVENTS_SCHEMA, [make_event(None, product) for product in "abcdef"]
        ),
        0,
    )
    late_df = table(spark, EVENTS_SCHEMA, [make_event(None, "a")])
    with stopping_half_way():
        job.update(late_df, 1)
    job.update(late_df, 1)
    assert row_multiset(job.lists(), "views") == {(2,): 1, (1,): 5}


def test_input_file_count_stays_bounded_across_batches(spark, active, path):
    job = StreamingRankingJob(TOP_VIEWS, active, path)
    file_counts = []
    for batch_id in range(20):
        with recorded_writes() as written_dfs:
            job.update(
                table(
                    spark,
                    EVENTS_SCHEMA,
                    [make_event(None), make_event(None, f"q{batch_id % 4}")],
                ),
                batch_id,
            )
        file_counts.append(
            len({file for df in written_dfs for file in df.inputFiles()})
        )
    assert 0 < max(file_counts) == file_counts[1]
    assert row_multiset(job.lists(), "views") == {(20,): 1, (5,): 4}


def test_daily_totals_are_finalized_once_when_watermark_reaches_2am(
    inbox, active, path
):
    job = DailyTotalsJob(active, path)
    job.consume(inbox.deliver(make_event("impression", logged_at=at(2, "01:59:59"))))
    assert job.closed_days().isEmpty()
    late_event = make_event("click", "late", at(2, "02:00"))
    with failing(DailyTotalsJob, "update", after_call=True):
        job.consume(
            inbox.deliver(
                late_event, make_event("click", "p", at(2, "02:00"), "2024-05-02")
            )
        )
    job.consume(inbox.deliver(make_event("click", "out of order", at(1, "12:00"))))
    assert row_multiset(job.closed_days()) == {(may(1), "A", 1, 0, 1): 1}
    assert row_multiset(job.late_events(), "product_id") == {
        ("late",): 1,
        ("out of order",): 1,
    }
    job.finish()
    job.finish()
    assert row_multiset(job.summary()) == {
        (may(1), "A", 1, 0, 2): 1,
        (may(2), "A", 0, 1, 0): 1,
    }
    with pytest.raises(RuntimeError, match="has been finished"):
        job.consume(inbox.stream)


def test_clicks_are_buffered_while_view_stream_lags(
    spark, inbox, active, path, tmp_path
):
    job = ClickLandingJob(active, path)
    view_source = FileStreamSource(spark, tmp_path / "views")
    clicks = [
        make_event("click", "p", at(1, time_str))
        for time_str in ("10:00", "10:00", "11:00", "12:00")
    ]
    job.consume(inbox.deliver(*clicks), view_source.stream)
    assert job.summary().isEmpty()
    views = [
        make_event(None, "p", at(1, time_str))
        for time_str in ("10:04", "10:05", "11:05:01")
    ]
    with failing(ClickLandingJob, "update", after_call=True):
        job.consume(inbox.stream, view_source.deliver(*views))
    assert row_multiset(job.summary(), "clicks", "landed") == {(3, 2): 1}
    job.consume(
        inbox.stream, view_source.deliver(make_event(None, "p", at(1, "12:05")))
    )
    job.finish()
    assert row_multiset(job.summary()) == {(may(1), "A", 4, 3, 0.75): 1}


def test_click_burst_spanning_restart_emits_one_alert(inbox, active, path):
    job = ClickBurstJob(active, path, min_clicks=3)
    first_ts = at(1, "23:58:30")
    second_ts = at(1, "23:59:30")
    third_ts = at(2, "00:00:30")
    job.consume(
        inbox.deliver(
            make_event("click", "p", first_ts), make_event("click", "p", second_ts)
        )
    )
    job.consume(inbox.deliver(make_event("click", "p", third_ts)))
    assert job.finished().isEmpty()
    assert row_multiset(job.snapshot()) == {("A", "p", first_ts, third_ts, 3): 1}
    job.consume(inbox.deliver(make_event("click", "p", at(2, "01:00"))))
    assert (
        row_multiset(job.finished())
        == row_multiset(job.snapshot())
        == {("A", "p", first_ts, third_ts, 3): 1}
    )


def test_sliding_windows_are_emitted_when_watermark_passes_window_end(
    inbox, active, path
):
    job = SlidingCtrJob(active, path)
    job.consume(inbox.deliver(*[make_event("impression", "p", at(2, "06:00"))] * 2))
    job.consume(inbox.deliver(make_event("click", "p", at(3, "00:30"))))
    window_starts = [at(1, "12:00"), at(1, "18:00"), at(2, "00:00")]
    assert row_multiset(job.finished()) == {
        (start, "A", 2, 0, 0.0): 1 for start in window_starts
    }
    assert row_multiset(job.snapshot(), "impressions", "clicks") == {
        (2, 0): 3,
        (2, 1): 1,
        (0, 1): 3,
    }


def test_rows_older_than_watermark_are_routed_to_late_events(inbox, active, path):
    job = SlidingCtrJob(active, path, length="1 hour", slide="1 hour")
    job.consume(inbox.deliver(make_event("click", "first", at(2, "06:10"))))
    event_times = {
        "on the watermark": at(2, "06:00"),
        "behind": at(2, "05:59"),
        "old": at(1, "06:00"),
    }
    job.consume(
        inbox.deliver(*(make_event("click", *item) for item in event_times.items()))
    )
    assert row_multiset(job.snapshot(), "window_start", "clicks") == {
        (at(2, "06:00"), 2): 1
    }
    assert row_multiset(job.late_events(), "product_id", "batch") == {
        ("behind", 1): 1,
        ("old", 1): 1,
    }


def test_each_request_gets_exactly_one_response_with_matching_rows(
    spark, path, tmp_path
):
    schema = "request_id bigint, requested_at timestamp_ntz, endpoint string, "
    request_source = FileStreamSource(
        spark, tmp_path / "requests", schema + "advertiser_id string, model string"
    )
    job = RequestResponder(
        table(spark, RANKINGS_SCHEMA, [viewed(1, "A", "p", 1), viewed(1, "A", "q", 2)]),
        path,
    )
    for request_id, model in enumerate(["TopViews", "topctr", "best"]):
        job.consume(
            request_source.deliver(
                (request_id, at(2, "09:00"), "recommendations", "A", model)
            )
        )
    assert row_multiset(
        job.responses(), "request_id", "status", "model", "product_id"
    ) == {
        (0, 200, "TopViews", "p"): 1,
        (0, 200, "TopViews", "q"): 1,
        (1, 404, "topctr", None): 1,
        (2, 400, "best", None): 1,
    }
