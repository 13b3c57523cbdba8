"""Finalize daily ad totals after a grace period for late events."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.functions.dates import date_literal
from adrank.operators.counts import ad_count_aggregates, sum_columns
from adrank.operators.events import filter_attributed_events, dated
from adrank.operators.rankings import union_all
from adrank.runtime import materialize
from adrank.schemas import LIST_KEYS
from adrank.streaming.runner import BatchPartitionedTable
from adrank.streaming.settling import BufferedEventTimeJob

_DAILY_TOTALS_SCHEMA = (
    "date date, advertiser_id string, impressions bigint, clicks bigint"
)
_AD_EVENTS_SCHEMA = "advertiser_id string, product_id string, type string, date date, logged_at timestamp_ntz"


@dataclass(frozen=True)
class DailyTotalsJob(BufferedEventTimeJob):
    """Writes daily ad totals once, ``grace_hours`` after midnight. Stores late events separately."""

    grace_hours: int = 2

    def consume(self, ads_views: DataFrame) -> None:
        """Process the events that have arrived since the last call."""
        self._drain(ads_views)

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Merge a batch into the running totals, store late events and finalize completed days."""
        pending = self._waiting.read(batch_id - 1)
        # ``open_from`` is the earliest date that was still open when the event was logged.
        dated_events = dated(
            filter_attributed_events(events, self.advertisers)
        ).withColumn(
            "open_from",
            F.expr(f"CAST(logged_at - INTERVAL {self.grace_hours} HOURS AS DATE)"),
        )
        was_open = F.col("date") >= _get_first_open_date(pending)
        is_on_time = F.expr("logged_at IS NOT NULL AND date >= open_from") & was_open
        self._late.write(batch_id, dated_events.filter(~is_on_time).drop("open_from"))
        watermark_agg = F.expr("max(open_from) AS open_from")
        batch_totals = (
            dated_events.filter(is_on_time)
            .groupBy(*LIST_KEYS)
            .agg(*ad_count_aggregates(), watermark_agg)
        )
        grouped = pending.unionByName(batch_totals).groupBy(*LIST_KEYS)
        totals = materialize(
            grouped.agg(*sum_columns("impressions", "clicks"), watermark_agg)
        )
        is_open = F.col("date") >= _get_first_open_date(totals)
        self._closed.write(batch_id, totals.filter(~is_open).drop("open_from"))
        self._waiting.write(batch_id, totals.filter(is_open))

    def closed_days(self) -> DataFrame:
        """Return the finalized daily totals, each with the ``batch`` that finalized it."""
        return self._closed.read()

    def late_events(self) -> DataFrame:
        """Return events that arrived after their date was finalized. Those dates need a backfill."""
        return self._late.read()

    def summary(self) -> DataFrame:
        """Return the finalized totals and late event count per date and advertiser."""
        late = self.late_events().selectExpr(*LIST_KEYS, "1L AS late_rows")
        count_cols = ["impressions", "clicks", "late_rows"]
        return (
            union_all([self.closed_days(), late])
            .groupBy(*LIST_KEYS)
            .agg(*sum_columns(*count_cols))
            .fillna(0)
        )

    def _settle_rest(self, pending: DataFrame, batch_id: int) -> None:
        self._closed.write(batch_id, pending.drop("open_from"))

    @property
    def _waiting(self) -> BatchPartitionedTable:
        return self._table("open", f"{_DAILY_TOTALS_SCHEMA}, open_from date")

    @property
    def _closed(self) -> BatchPartitionedTable:
        return self._table("closed", _DAILY_TOTALS_SCHEMA)

    @property
    def _late(self) -> BatchPartitionedTable:
        return self._table("late", _AD_EVENTS_SCHEMA)


def _get_first_open_date(totals: DataFrame) -> Column:
    return date_literal(totals.agg(F.max("open_from")).first()[0] or date.min)
