"""Last-touch attribution of clicks to impressions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.dates import time_slot
from adrank.functions.values import has_ids
from adrank.operators.events import (
    CLICK,
    IMPRESSION,
    dated,
    is_impression_or_click,
    filter_active_advertisers,
    filter_by_event_type,
)
from adrank.operators.skew import join_summary, estimate_num_partitions, window_by
from adrank.runtime import materialize
from adrank.schemas import DAILY_PRODUCT_KEYS, PRODUCT_KEYS

_PRODUCT_TIME_KEY = [*PRODUCT_KEYS, "logged_at"]
_SLOT_SECONDS = 3600
# Events are counted per product hash bucket to bound the shuffle and result size.
_NUM_BUCKETS = 65_536
# Skew threshold: products in a bucket with more events than this are partitioned by hour.
BUSY_EVENTS = 500_000


def attribute_clicks(ads_views: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Match each click to its product's latest impression logged at or before the click.

    The lookback is unbounded, and ties are broken by the latest ``date``. Rows without a timestamp
    are ignored. Most products' events are shuffled once and sorted by time. Skewed products are
    also partitioned by hour, which gives the same result.
    """
    events = dated(
        ads_views.filter(
            has_ids() & is_impression_or_click() & F.isnotnull("logged_at")
        )
    )
    bucket = F.pmod(F.xxhash64(*PRODUCT_KEYS), F.lit(_NUM_BUCKETS))
    bucket_counts = ads_views.filter(has_ids()).groupBy(bucket.alias("bucket")).count()
    skewed_buckets, num_unskewed_events = bucket_counts.selectExpr(
        f"collect_list(bucket) FILTER (WHERE count > {BUSY_EVENTS})",
        f"sum(count) FILTER (WHERE count <= {BUSY_EVENTS})",
    ).first()
    num_partitions = estimate_num_partitions(
        events.sparkSession, num_unskewed_events or 0
    )
    clicks = _asof_join_by_product(
        events.filter(~bucket.isin(skewed_buckets)), advertisers, num_partitions
    )
    if skewed_buckets:
        clicks = clicks.unionByName(
            _asof_join_by_hour(events.filter(bucket.isin(skewed_buckets)), advertisers)
        )
    return clicks.selectExpr(
        *DAILY_PRODUCT_KEYS,
        "logged_at AS clicked_at",
        "shown.shown_at",
        "shown.date AS impression_date",
        "bigint(logged_at - shown.shown_at) AS delay_seconds",
    )


def _asof_join_by_product(
    events: DataFrame, advertisers: DataFrame, num_partitions: int
) -> DataFrame:
    """Return clicks with their latest impression as ``shown``, using a single window per product."""
    product_window = window_by(*PRODUCT_KEYS).orderBy("logged_at", "clicked", "date")
    last_impression = F.expr(
        "last(IF(clicked, NULL, struct(logged_at AS shown_at, date)), true)"
    )
    clicks = (
        events.selectExpr(
            *DAILY_PRODUCT_KEYS, "logged_at", f"type = '{CLICK}' AS clicked"
        )
        .repartition(num_partitions, *PRODUCT_KEYS)
        .withColumn(
            "shown",
            last_impression.over(
                product_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter("clicked")
        .drop("clicked")
    )
    return filter_active_advertisers(clicks, advertisers)


def _asof_join_by_hour(events: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Return the same rows as :func:`_asof_join_by_product`, splitting each product across tasks.

    The as-of join runs over distinct timestamps, first within each hour and then across hours.
    """
    impression_sql = (
        f"IF(type = '{IMPRESSION}', struct(logged_at AS shown_at, date), NULL)"
    )
    agg_exprs = [
        F.expr(f"max({impression_sql}) AS shown"),
        F.expr(f"any(type = '{CLICK}') AS clicked"),
    ]
    event_times = materialize(
        filter_active_advertisers(
            events.groupBy(*_PRODUCT_TIME_KEY).agg(*agg_exprs), advertisers
        )
    )
    event_times = event_times.withColumn("slot", time_slot("logged_at", _SLOT_SECONDS))

    prior_slots_window = (
        window_by(*PRODUCT_KEYS)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_slot_impressions = (
        event_times.groupBy(*PRODUCT_KEYS, "slot")
        .agg(F.expr("max(shown) AS shown"), F.expr("any(clicked) AS clicked"))
        .withColumn("carried", F.max("shown").over(prior_slots_window))
        .filter("clicked")
        .drop("shown", "clicked")
    )
    slot_window = window_by("slot", *PRODUCT_KEYS).orderBy("logged_at")
    same_slot_impressions = event_times.withColumn(
        "shown", F.max("shown").over(slot_window)
    ).filter("clicked")
    latest_impressions = join_summary(
        same_slot_impressions, prior_slot_impressions, [*PRODUCT_KEYS, "slot"]
    ).selectExpr(*_PRODUCT_TIME_KEY, "coalesce(shown, carried) AS shown")
    clicks = filter_by_event_type(events, CLICK).select(
        *DAILY_PRODUCT_KEYS, "logged_at"
    )
    return join_summary(clicks, latest_impressions, _PRODUCT_TIME_KEY)
