"""Approximate aggregations using mergeable, bounded-size sketches.

Each task builds sketches from its own partition and only the sketches are shuffled, so the cost
of a large advertiser does not depend on its catalog size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.dates import week_start
from adrank.functions.values import has_ids
from adrank.models import LIST_LENGTH
from adrank.operators.events import (
    IMPRESSION,
    EventLogs,
    filter_attributed_events,
    dated,
    filter_active_advertisers,
    filter_by_event_type,
)
from adrank.operators.rankings import union_all
from adrank.operators.skew import top_k
from adrank.schemas import ADS_VIEWS, LIST_KEYS, PRODUCT_KEYS, PRODUCT_VIEWS

PERCENTILES = (50, 75, 90, 95, 99)
# 2^14 registers or hashes give a standard error of 0.8%. Smaller sets are counted exactly.
_LG_NOMINAL_ENTRIES = 14
# Enough counters to keep the frequent-items sketch's error below 0.05% of its row count.
_MAX_ITEMS_TRACKED = 6000


def catalog_sketches(product_views: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Compute exact ``views`` and a HyperLogLog ``sketch`` of products per day and advertiser."""
    sketch = F.hll_sketch_agg("product_id", _LG_NOMINAL_ENTRIES).alias("sketch")
    by_advertiser_day = dated(product_views.filter(has_ids())).groupBy(*LIST_KEYS)
    return filter_active_advertisers(
        by_advertiser_day.agg(F.expr("count(*) AS views"), sketch), advertisers
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and overall distinct products per advertiser from :func:`catalog_sketches`."""
    grouping_sets = [["advertiser_id", "week_start"], ["advertiser_id"]]
    return (
        sketches.withColumn("week_start", week_start("date"))
        .groupingSets(grouping_sets, "advertiser_id", "week_start")
        .agg(
            F.expr("IF(grouping(week_start) = 0, 'week', 'overall') AS grain"),
            F.expr("sum(views) AS views"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS product_estimate"),
        )
        .select("grain", "advertiser_id", "week_start", "views", "product_estimate")
    )


def product_set_sketches(logs: EventLogs) -> DataFrame:
    """Build a theta ``sketch`` of advertised or viewed advertiser-product pairs per log and day."""
    events_by_log = {
        ADS_VIEWS: filter_by_event_type(logs.ads_views, IMPRESSION),
        PRODUCT_VIEWS: logs.product_views,
    }
    events = union_all(
        dated(df).selectExpr(f"'{log_name}' AS log", "date", *PRODUCT_KEYS)
        for log_name, df in events_by_log.items()
    )
    sketch = F.theta_sketch_agg(F.xxhash64(*PRODUCT_KEYS), _LG_NOMINAL_ENTRIES).alias(
        "sketch"
    )
    return (
        filter_attributed_events(events, logs.advertisers)
        .groupBy("log", "date")
        .agg(sketch)
    )


def estimate_ad_view_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate daily counts of products advertised, viewed and both from :func:`product_set_sketches`."""
    cardinality_sql = "theta_sketch_estimate(sketch)"
    intersection_sql = "theta_sketch_estimate(theta_intersection_agg(sketch))"
    daily_estimates = sketches.groupBy("date").agg(
        F.expr(f"sum(IF(log = '{ADS_VIEWS}', {cardinality_sql}, 0)) AS advertised"),
        F.expr(f"sum(IF(log = '{PRODUCT_VIEWS}', {cardinality_sql}, 0)) AS viewed"),
        F.expr(f"{intersection_sql} AS in_both"),
    )
    return daily_estimates.withColumn(
        "in_both", F.least("in_both", "advertised", "viewed")
    )


def estimate_top_products(
    product_views: DataFrame, advertisers: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Estimate each advertiser's top ``k`` products by views, to within 0.1% of its total views.

    For a very large catalog with evenly distributed views, the sketch returns fewer than ``k``
    products. The rest are effectively tied, so the ranking is padded using one fallback product
    per hash bucket.
    """
    fallback_sql = ", ".join(
        f"min(IF(bucket = {bucket}, product_id, NULL))" for bucket in range(k)
    )
    summaries = (
        dated(product_views.filter(has_ids()))
        .withColumn("bucket", F.expr(f"pmod(xxhash64(product_id), {k})"))
        .groupBy("advertiser_id")
        .agg(
            F.expr("count(*) AS total_views"),
            F.expr(f"approx_top_k(product_id, {k}, {_MAX_ITEMS_TRACKED}) AS frequent"),
            F.expr(f"array_compact(array({fallback_sql})) AS spares"),
        )
    )
    candidates_sql = (
        "concat(frequent, transform(spares, item -> struct(item, 1L AS count)))"
    )
    estimates = (
        filter_active_advertisers(summaries, advertisers)
        .selectExpr(
            "advertiser_id",
            "total_views",
            f"inline({candidates_sql}) AS (product_id, views)",
        )
        .groupBy(*PRODUCT_KEYS, "total_views")
        .agg(F.expr("max(views) AS views_estimate"))
    )
    return top_k(estimates, ["advertiser_id"], "views_estimate", k).select(
        "advertiser_id", "list_rank", "product_id", "views_estimate", "total_views"
    )


def estimate_ctr_percentiles(
    scores: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate daily ``ctr`` percentiles, with a rank error of at most 0.01% of the day's rows."""
    quantiles = F.percentile_approx(
        "ctr", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        scores.groupBy("date")
        .agg(F.expr("count(*) AS score_count"), quantiles.alias("ctr_estimate"))
        .withColumn("pct", F.lit(list(percentiles)))
        .selectExpr("date", "score_count", "inline(arrays_zip(pct, ctr_estimate))")
        .select("date", "pct", "score_count", "ctr_estimate")
    )
