"""Event count aggregations. Duplicate log rows count as separate events.

The default grain is date, advertiser and product; pass ``by`` for a coarser one.
Aggregating directly at the grain a report needs keeps its shuffle small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.functions.scores import click_through_rate
from adrank.functions.values import has_ids
from adrank.operators.events import (
    CLICK,
    IMPRESSION,
    EventLogs,
    dated,
    parse_grouped_dates,
    is_impression_or_click,
    filter_active_advertisers,
)
from adrank.operators.skew import repartition_by_range
from adrank.schemas import DAILY_PRODUCT_KEYS, PRODUCT_KEYS

TRAFFIC_COLUMNS = ("impressions", "clicks", "views")

# Grouping keys. They always include ``advertiser_id``.
Grain = Sequence[Column | str]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def ad_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count ``impressions`` and ``clicks`` in one pass."""
    return [
        F.expr(f"count_if(type = '{IMPRESSION}') AS impressions"),
        F.expr(f"count_if(type = '{CLICK}') AS clicks"),
    ]


def count_ads(
    ads_views: DataFrame,
    advertisers: DataFrame | None = None,
    by: Grain = DAILY_PRODUCT_KEYS,
) -> DataFrame:
    """Count ``impressions`` and ``clicks`` per group, omitting groups with neither."""
    return _count(
        ads_views.filter(is_impression_or_click()),
        by,
        ad_count_aggregates(),
        advertisers,
    )


def count_views(
    product_views: DataFrame, advertisers: DataFrame | None = None
) -> DataFrame:
    """Count ``views`` per date, advertiser and product, omitting groups with none."""
    return _count(
        product_views, DAILY_PRODUCT_KEYS, [F.expr("count(*) AS views")], advertisers
    )


def count_traffic(
    logs: EventLogs,
    by: Grain = DAILY_PRODUCT_KEYS,
    also: Sequence[Column] = (),
    any_type: bool = False,
) -> DataFrame:
    """Count ``impressions``, ``clicks`` and ``views`` per group in a single shuffle of both logs.

    ``also`` lists additional aggregate expressions. If ``any_type`` is set, groups that have only
    other ad event types are included with zero counts.
    """
    if (
        logs.ads_views.schema["date"].dataType
        != logs.product_views.schema["date"].dataType
    ):
        logs = logs.map(dated)
    ads = (
        logs.ads_views if any_type else logs.ads_views.filter(is_impression_or_click())
    )
    ad_events = ads.selectExpr(*DAILY_PRODUCT_KEYS, "type", "false AS is_view")
    view_events = logs.product_views.selectExpr(
        *DAILY_PRODUCT_KEYS, "NULL AS type", "true AS is_view"
    )
    agg_exprs = [*ad_count_aggregates(), F.expr("count_if(is_view) AS views"), *also]
    return _count(ad_events.unionByName(view_events), by, agg_exprs, logs.advertisers)


def join_counts(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Left join click counts onto impression counts. ``clicks`` is null for unmatched rows."""
    return impressions.join(
        clicks.select(*DAILY_PRODUCT_KEYS, "clicks"), DAILY_PRODUCT_KEYS, "left"
    )


def aggregate_reports(
    impressions: DataFrame, clicks: DataFrame, advertisers: DataFrame | None = None
) -> DataFrame:
    """Combine pre-aggregated impression and click counts for each key in ``impressions``.

    Either input may have several rows per key, so both are summed first to avoid join fan-out.
    """
    impression_counts = _count(
        impressions, DAILY_PRODUCT_KEYS, sum_columns("impressions"), advertisers
    )
    return join_counts(
        impression_counts,
        _count(clicks, DAILY_PRODUCT_KEYS, sum_columns("clicks"), None),
    ).fillna({"clicks": 0})


def build_catalogs(events: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Return each active advertiser's distinct products, from events with a valid date."""
    return filter_active_advertisers(
        dated(events.filter(has_ids())).select(*PRODUCT_KEYS).distinct(), advertisers
    )


def colocate_by_product(counts: DataFrame, fanout: int = 1) -> DataFrame:
    """Co-locate each product's stored counts before each row is exploded into ``fanout`` days.

    The exploded rows can then be aggregated within their partition, without a shuffle. An
    advertiser's products stay together as long as they fit in one task.
    """
    return repartition_by_range(counts, PRODUCT_KEYS, fanout).sortWithinPartitions(
        "product_id", "advertiser_id"
    )


def merge_daily_counts(
    existing: DataFrame, incoming: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Merge two stored count tables with ``agg_exprs``, sorted by date, advertiser and product.

    One shuffle serves both the aggregation and a later write partitioned by date. Sorting clusters
    equal ids, which keeps the output files and the next merge's shuffle small.
    """
    combined = repartition_by_range(existing.unionByName(incoming), DAILY_PRODUCT_KEYS)
    return (
        combined.groupBy(*DAILY_PRODUCT_KEYS)
        .agg(*agg_exprs)
        .sortWithinPartitions(*DAILY_PRODUCT_KEYS)
    )


def with_ctr(ad_counts: DataFrame) -> DataFrame:
    """Add ``ctr``, dropping rows without impressions because their rate is undefined."""
    return ad_counts.filter("impressions > 0").withColumn("ctr", click_through_rate())


def cap_clicks(counts: DataFrame) -> DataFrame:
    """Cap clicks at the impression count, for models that treat each impression as one trial."""
    return counts.withColumn("clicks", F.least("clicks", "impressions"))


def _count(
    events: DataFrame, by: Grain, agg_exprs: list[Column], advertisers: DataFrame | None
) -> DataFrame:
    """Aggregate valid events, keeping only active advertisers if ``advertisers`` is given.

    Advertisers are joined after aggregation, so raw events are never shuffled by advertiser.
    """
    valid_events = events.filter(has_ids())
    if "date" in [key for key in by if isinstance(key, str)]:
        counts = parse_grouped_dates(valid_events.groupBy(*by).agg(*agg_exprs))
    else:
        counts = dated(valid_events).groupBy(*by).agg(*agg_exprs)
    return (
        counts
        if advertisers is None
        else filter_active_advertisers(counts, advertisers)
    )
