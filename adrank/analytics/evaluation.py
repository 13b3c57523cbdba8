"""Offline evaluation of the daily rankings against same-day and next-day traffic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.models import LIST_LENGTH, TOP_VIEWS
from adrank.operators.counts import TRAFFIC_COLUMNS, sum_columns
from adrank.operators.rankings import rank_traffic
from adrank.operators.skew import window_by
from adrank.runtime import materialize
from adrank.schemas import LIST_KEYS, MODEL_LIST_KEYS, PRODUCT_KEYS

DEPTHS = (1, 5, 10, 20, 50, 100)


def compute_next_day_outcomes(traffic: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return both models' rankings with each product's next-day counts as ``next_*`` columns.

    Each window partition has at most one row per day, regardless of the product's event volume.
    """
    product_window = window_by(*PRODUCT_KEYS).orderBy("date")
    has_next_day = F.lead("date").over(product_window) == F.date_add("date", 1)
    next_day_columns = {
        f"next_{name}": F.when(
            has_next_day, F.lead(name).over(product_window)
        ).otherwise(0)
        for name in TRAFFIC_COLUMNS
    }
    return rank_traffic(traffic.withColumns(next_day_columns), k)


def backtest(traffic: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Compute the recall of next-day clicks and views for each model and day."""
    traffic = materialize(traffic)
    hits = (
        compute_next_day_outcomes(traffic, k)
        .groupBy(*MODEL_LIST_KEYS)
        .agg(
            F.expr("sum(next_clicks) AS hit_clicks"),
            F.expr("sum(next_views) AS hit_views"),
        )
    )
    previous_date = F.date_sub("date", 1).alias("date")
    next_day_totals = traffic.groupBy(previous_date, "advertiser_id").agg(
        *sum_columns("clicks", "views")
    )
    return (
        hits.join(next_day_totals, LIST_KEYS, "left")
        .groupBy("model", "date")
        .agg(
            F.expr("count(*) AS list_count"),
            F.expr("coalesce(sum(clicks), 0) AS next_clicks"),
            F.expr("sum(hit_clicks) AS hit_clicks"),
            F.expr("coalesce(sum(views), 0) AS next_views"),
            F.expr("sum(hit_views) AS hit_views"),
        )
        .selectExpr(
            "*",
            "try_divide(hit_clicks, next_clicks) AS click_recall",
            "try_divide(hit_views, next_views) AS view_recall",
        )
    )


def ndcg(traffic: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Compute each ranking's normalised discounted cumulative gain, with next-day views as gains.

    The ideal DCG comes from the next day's ranking by views.
    """
    next_day_window = (
        Window.partitionBy("advertiser_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1, 1)
    )
    ideal_dcg = F.max(
        F.when(F.col("model") == TOP_VIEWS.name, F.col("same_day_dcg"))
    ).over(next_day_window)
    return (
        compute_next_day_outcomes(traffic, k)
        .groupBy(*MODEL_LIST_KEYS)
        .agg(
            F.expr("sum(next_views / log2(list_rank + 1)) AS dcg"),
            F.expr("sum(views / log2(list_rank + 1)) AS same_day_dcg"),
        )
        .select(
            *MODEL_LIST_KEYS,
            "dcg",
            F.coalesce(ideal_dcg, F.lit(0.0)).alias("ideal_dcg"),
        )
        .withColumn("ndcg", F.expr("try_divide(least(dcg, ideal_dcg), ideal_dcg)"))
    )


def compute_coverage_by_depth(
    view_counts: DataFrame, depths: Sequence[int] = DEPTHS
) -> DataFrame:
    """Compute the share of each day's views covered by the top-k rankings, for each k in ``depths``.

    Tied products are interchangeable here, so the window runs over an advertiser's distinct view
    counts. For n total views, there are fewer than sqrt(2n) distinct counts.
    """
    rank_window = window_by(*LIST_KEYS).orderBy(F.desc("views"))
    view_histogram = (
        view_counts.groupBy(*LIST_KEYS, "views")
        .agg(F.expr("count(*) AS products"))
        .withColumn("ahead", F.sum("products").over(rank_window) - F.col("products"))
        .withColumn("depth", F.explode(F.lit(list(depths))))
        .withColumn("kept", F.expr("least(products, greatest(depth - ahead, 0))"))
    )
    return view_histogram.groupBy("date", "depth").agg(
        F.expr("sum(kept) AS listed_rows"),
        F.expr("sum(kept * views) AS covered_views"),
        F.expr("sum(kept * views) / sum(products * views) AS coverage"),
        F.expr("count_if(ahead <= depth AND kept < products) AS cut_lists"),
    )
