"""Join the click and view streams to measure how many ad clicks reach the product page."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.functions.dates import time_slot
from adrank.operators.counts import sum_columns
from adrank.operators.events import (
    CLICK,
    filter_attributed_events,
    filter_by_event_type,
)
from adrank.runtime import cached
from adrank.schemas import PRODUCT_KEYS
from adrank.streaming.runner import BatchPartitionedTable
from adrank.streaming.settling import BufferedEventTimeJob

_EVENT_KEYS = [*PRODUCT_KEYS, "logged_at", "is_click"]
_PENDING_SCHEMA = (
    "advertiser_id string, product_id string, logged_at timestamp_ntz, is_click boolean, "
    "events bigint"
)
_FINALIZED_SCHEMA = "click_day date, advertiser_id string, clicks bigint, landed bigint"


@dataclass(frozen=True)
class ClickLandingJob(BufferedEventTimeJob):
    """Counts clicks followed by a view of the same product within ``within_seconds``.

    A stream-stream join would compare every click on a product with every view of it. Instead,
    events are bucketed into time slots of ``within_seconds``, and each click is compared with only
    two views: the last in its own slot and the first in the next.
    """

    within_seconds: int = 300

    def consume(self, ads_views: DataFrame, product_views: DataFrame) -> None:
        """Process the events that have arrived on either stream since the last call."""
        clicks = (
            filter_by_event_type(ads_views, CLICK)
            .withColumn("is_click", F.lit(True))
            .select(*_EVENT_KEYS)
        )
        views = product_views.withColumn("is_click", F.lit(False)).select(*_EVENT_KEYS)
        self._drain(clicks.union(views).filter("logged_at IS NOT NULL"))

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Finalize clicks whose window has expired in both streams, and buffer unexpired events."""
        new_events = filter_attributed_events(events, self.advertisers).withColumn(
            "events", F.lit(1)
        )
        with cached(
            self._waiting.read(batch_id - 1).unionByName(new_events)
        ) as all_events:
            is_due = self._has_run_out(all_events)
            self._settled.write(batch_id, self._tally(all_events, is_due))
            self._waiting.write(
                batch_id,
                all_events.filter(~is_due)
                .groupBy(*_EVENT_KEYS)
                .agg(*sum_columns("events")),
            )

    def summary(self) -> DataFrame:
        """Return finalized clicks, landed clicks and landing rate per date and advertiser."""
        return (
            self._settled.read()
            .groupBy("click_day", "advertiser_id")
            .agg(*sum_columns("clicks", "landed"))
            .withColumn("landing_rate", F.expr("landed / clicks"))
        )

    def _settle_rest(self, pending: DataFrame, batch_id: int) -> None:
        self._settled.write(batch_id, self._tally(pending, is_due=F.lit(True)))

    def _has_run_out(self, events: DataFrame) -> Column:
        """Return a predicate for rows whose window ends before both streams' latest event times."""
        max_click_time, max_view_time = events.selectExpr(
            "max(logged_at) FILTER (WHERE is_click)",
            "max(logged_at) FILTER (WHERE NOT is_click)",
        ).first()
        if max_click_time is None or max_view_time is None:
            return F.lit(False)
        return F.expr(
            f"{self._deadline} < TIMESTAMP_NTZ '{min(max_click_time, max_view_time)}'"
        )

    def _tally(self, events: DataFrame, is_due: Column) -> DataFrame:
        """Count total and landed clicks matching ``is_due``, per date and advertiser."""
        bucketed = events.withColumn(
            "slot", time_slot("logged_at", self.within_seconds)
        )
        clicks = bucketed.filter(F.col("is_click") & is_due).groupBy(
            *PRODUCT_KEYS, "slot", "logged_at"
        )
        views = (
            bucketed.filter("NOT is_click")
            .withColumn("slots_ahead", F.expr("explode(array(0, 1))"))
            .groupBy(*PRODUCT_KEYS, F.expr("slot - slots_ahead AS slot"))
            .agg(
                F.expr("max(logged_at) FILTER (WHERE slots_ahead = 0) AS last_view"),
                F.expr("min(logged_at) FILTER (WHERE slots_ahead = 1) AS next_view"),
            )
        )
        landed_condition = f"last_view >= logged_at OR next_view <= {self._deadline}"
        return (
            clicks.agg(F.expr("sum(events) AS clicks"))
            .join(views, [*PRODUCT_KEYS, "slot"], "left")
            .groupBy(F.expr("CAST(logged_at AS DATE) AS click_day"), "advertiser_id")
            .agg(
                *sum_columns("clicks"),
                F.expr(f"sum(IF({landed_condition}, clicks, 0)) AS landed"),
            )
        )

    @property
    def _deadline(self) -> str:
        return f"logged_at + INTERVAL {self.within_seconds} SECONDS"

    @property
    def _waiting(self) -> BatchPartitionedTable:
        return self._table("waiting", _PENDING_SCHEMA)

    @property
    def _settled(self) -> BatchPartitionedTable:
        return self._table("settled", _FINALIZED_SCHEMA)
