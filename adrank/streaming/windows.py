"""Sliding and session window aggregations over the ad log, using ``logged_at`` as event time."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.dates import from_event_time, to_event_time
from adrank.functions.scores import click_through_rate
from adrank.functions.values import has_ids
from adrank.operators.counts import ad_count_aggregates
from adrank.operators.events import (
    CLICK,
    is_impression_or_click,
    filter_active_advertisers,
    filter_by_event_type,
)
from adrank.schemas import PRODUCT_KEYS
from adrank.sources import storage
from adrank.sources.parquet import read_or_empty, overwrite_and_read
from adrank.streaming.runner import (
    BatchPartitionedTable,
    run_foreach_batch,
    write_stream_to_parquet,
    read_parquet_stream,
)

_EVENTS_SCHEMA = (
    "advertiser_id string, product_id string, type string, logged_at timestamp_ntz"
)
# Also merge sessions before the shuffle, so a hot product's clicks do not all land in one task.
_LOCAL_SESSION_MERGE_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


@dataclass(frozen=True)
class WindowedJob(ABC):
    """Base job that emits each window once, when the watermark passes it, and evicts its state.

    Events should arrive in ``logged_at`` order, within a tolerance of ``disorder``. A watermark
    would silently drop later rows, so each batch is split first to route them to ``late_events``.
    The active advertiser filter runs on the windows, so events are aggregated before any shuffle.
    ``state_partitions`` is fixed on the first run and defaults to the session's shuffle partitions.
    """

    advertisers: DataFrame
    path: str
    state_partitions: int | None = None
    disorder: str = "10 minutes"

    schema: ClassVar[str]

    def consume(self, ads_views: DataFrame) -> None:
        """Process the events that have arrived since the last call."""
        valid_events = ads_views.filter(has_ids() & F.col("logged_at").isNotNull())
        projected_events = valid_events.select(*PRODUCT_KEYS, "type", "logged_at")
        run_foreach_batch(
            projected_events, self._split, f"{self.path}/split_checkpoint"
        )
        spark = self.advertisers.sparkSession
        on_time_path = self._table("on_time").path
        storage.create_dir(spark, on_time_path)
        events = (
            read_parquet_stream(spark, on_time_path, _EVENTS_SCHEMA)
            .withColumn("instant", to_event_time("logged_at"))
            .withWatermark("instant", self.disorder)
        )
        results = self._present(
            filter_active_advertisers(self._aggregate(events), self.advertisers)
        )
        spark_conf = {_LOCAL_SESSION_MERGE_CONF: "true"}
        if self.state_partitions:
            spark_conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        write_stream_to_parquet(
            results, f"{self.path}/finished", f"{self.path}/checkpoint", spark_conf
        )

    def late_events(self) -> DataFrame:
        """Return the events that arrived too late to be counted, each with its ``batch`` ID."""
        return self._table("late").read()

    def finished(self) -> DataFrame:
        """Return the finalized windows."""
        return read_or_empty(
            self.advertisers.sparkSession, f"{self.path}/finished", self.schema
        )

    def snapshot(self) -> DataFrame:
        """Write the open windows from the state store to a table and return all windows.

        The checkpoint is not modified, so the stream can resume afterwards.
        """
        reader = self.advertisers.sparkSession.read.format("statestore")
        windows = self._from_state(reader.load(f"{self.path}/checkpoint"))
        open_windows = self._present(
            filter_active_advertisers(windows, self.advertisers)
        )
        return self.finished().unionByName(
            overwrite_and_read(open_windows, f"{self.path}/unfinished")
        )

    def _split(self, events: DataFrame, batch_id: int) -> None:
        """Split a batch into late and on-time events at the watermark implied by prior batches."""
        max_time_table = self._table("clock", "logged_at timestamp_ntz")
        previous_max = max_time_table.read(batch_id - 1)
        watermark = previous_max.selectExpr(
            f"string(max(logged_at) - INTERVAL '{self.disorder}')"
        ).first()[0]
        is_late = (
            F.col("logged_at") < F.lit(watermark).cast("timestamp_ntz")
        ).eqNullSafe(True)
        self._table("late").write(batch_id, events.filter(is_late))
        on_time_events = self._table("on_time").write(batch_id, events.filter(~is_late))
        event_times = previous_max.union(on_time_events.select("logged_at"))
        max_time_table.write(
            batch_id, event_times.selectExpr("max(logged_at) AS logged_at")
        )

    def _table(self, name: str, schema: str = _EVENTS_SCHEMA) -> BatchPartitionedTable:
        return BatchPartitionedTable(
            self.advertisers.sparkSession, f"{self.path}/{name}", schema
        )

    @abstractmethod
    def _aggregate(self, events: DataFrame) -> DataFrame:
        """Aggregate events by window."""

    @abstractmethod
    def _from_state(self, state: DataFrame) -> DataFrame:
        """Map the state store's ``key`` and ``value`` structs to the aggregate's columns."""

    @abstractmethod
    def _present(self, windows: DataFrame) -> DataFrame:
        """Convert aggregated windows to output rows matching ``schema``."""


@dataclass(frozen=True)
class SlidingCtrJob(WindowedJob):
    """Computes click-through rate per advertiser over windows of ``length``, every ``slide``."""

    length: str = "24 hours"
    slide: str = "6 hours"

    schema: ClassVar[str] = (
        "window_start timestamp_ntz, advertiser_id string, impressions bigint, clicks bigint, "
        "ctr double"
    )

    def _aggregate(self, events: DataFrame) -> DataFrame:
        window = F.window("instant", self.length, self.slide)
        return (
            events.filter(is_impression_or_click())
            .groupBy(window, "advertiser_id")
            .agg(*ad_count_aggregates())
        )

    def _from_state(self, state: DataFrame) -> DataFrame:
        totals = F.col("value").cast("struct<impressions bigint, clicks bigint>")
        return state.withColumn("value", totals).select("key.*", "value.*")

    def _present(self, windows: DataFrame) -> DataFrame:
        window_start = from_event_time("window.start").alias("window_start")
        ctr = click_through_rate().alias("ctr")
        return windows.select(
            window_start, "advertiser_id", "impressions", "clicks", ctr
        )


@dataclass(frozen=True)
class ClickBurstJob(WindowedJob):
    """Emits one alert per product session with at least ``min_clicks`` clicks.

    Consecutive clicks in a session are at most ``gap`` apart.
    """

    gap: str = "60 seconds"
    min_clicks: int = 10

    schema: ClassVar[str] = (
        "advertiser_id string, product_id string, first_click timestamp_ntz, "
        "last_click timestamp_ntz, clicks bigint"
    )

    def _aggregate(self, events: DataFrame) -> DataFrame:
        sessions = filter_by_event_type(events, CLICK).groupBy(
            *PRODUCT_KEYS, F.session_window("instant", self.gap)
        )
        return sessions.agg(
            F.expr("min(logged_at) AS first_click"),
            F.expr("max(logged_at) AS last_click"),
            F.expr("count(*) AS clicks"),
        )

    def _from_state(self, state: DataFrame) -> DataFrame:
        return state.select("value.*").toDF(
            *PRODUCT_KEYS, "run", "first_click", "last_click", "clicks"
        )

    def _present(self, windows: DataFrame) -> DataFrame:
        bursts = windows.filter(F.col("clicks") >= self.min_clicks)
        return bursts.select(*PRODUCT_KEYS, "first_click", "last_click", "clicks")
