"""Traffic reports for active advertisers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.dates import trailing_days_window, week_start
from adrank.functions.scores import click_through_rate
from adrank.operators.counts import (
    TRAFFIC_COLUMNS,
    count_ads,
    count_traffic,
    sum_columns,
)
from adrank.operators.events import EventLogs
from adrank.operators.skew import with_group_totals
from adrank.runtime import materialize
from adrank.schemas import PRODUCT_KEYS

# Grain labels for the cube over advertiser and week, indexed by grouping id.
_GRAINS = ["advertiser_week", "advertiser", "week", "total"]


def compute_product_funnel(logs: EventLogs) -> DataFrame:
    """Compute each product's traffic totals and share of its advertiser's impressions and views.

    A large gap between impression share and view share indicates that a product is over- or
    under-advertised.
    """
    date_range_exprs = [
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
    ]
    product_traffic = materialize(
        count_traffic(logs, by=PRODUCT_KEYS, also=date_range_exprs)
    )
    total_exprs = [
        F.expr("sum(impressions) AS all_impressions"),
        F.expr("sum(views) AS all_views"),
    ]
    return with_group_totals(product_traffic, ["advertiser_id"], *total_exprs).select(
        *PRODUCT_KEYS,
        *TRAFFIC_COLUMNS,
        click_through_rate().alias("ctr"),
        F.expr("try_divide(impressions, all_impressions) AS impression_share"),
        F.expr("try_divide(views, all_views) AS view_share"),
        "first_date",
        "last_date",
    )


def rollup_traffic(logs: EventLogs) -> DataFrame:
    """Aggregate traffic and pooled CTR by advertiser and week, with subtotals and a grand total."""
    grain = F.lit(_GRAINS)[F.grouping_id().cast("int")].alias("grain")
    return (
        count_traffic(logs, by=[week_start("date").alias("week_start"), *PRODUCT_KEYS])
        .cube("advertiser_id", "week_start")
        .agg(
            grain,
            *sum_columns(*TRAFFIC_COLUMNS),
            F.expr("count(DISTINCT product_id) AS product_count"),
        )
        .select(
            "grain", "advertiser_id", "week_start", *TRAFFIC_COLUMNS, "product_count"
        )
        .withColumn("ctr", click_through_rate())
    )


def detect_ctr_anomalies(
    ads_views: DataFrame, advertisers: DataFrame, days: int = 7, threshold: float = 3.0
) -> DataFrame:
    """Find days when an advertiser's clicks deviate from the count predicted by its trailing CTR.

    The z-score treats clicks as a Poisson count. Days with less than one expected click are skipped.
    """
    trailing_window = trailing_days_window(Window.partitionBy("advertiser_id"), days)
    trailing_ctr = F.try_divide(
        F.sum("clicks").over(trailing_window),
        F.sum("impressions").over(trailing_window),
    )
    z_score = F.expr("try_divide(clicks - expected_clicks, sqrt(expected_clicks))")
    return (
        count_ads(ads_views, advertisers, by=["advertiser_id", "date"])
        .withColumn("expected_clicks", F.col("impressions") * trailing_ctr)
        .withColumn("z_score", z_score)
        .filter(
            f"round(expected_clicks, 9) >= 1 AND abs(round(z_score, 9)) > {threshold}"
        )
    )
