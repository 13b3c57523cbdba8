"""Stability metrics for stored rankings, across models and over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.operators.concordance import count_pair_concordance
from adrank.operators.rankings import filter_valid_rankings
from adrank.operators.skew import window_by
from adrank.runtime import materialize
from adrank.schemas import (
    DAILY_PRODUCT_KEYS,
    LIST_KEYS,
    MODEL_DAILY_PRODUCT_KEYS,
    MODEL_LIST_KEYS,
    PRODUCT_KEYS,
)


def compute_model_agreement(rankings: DataFrame) -> DataFrame:
    """Compute the models' overlap and concordant and discordant pair counts per day and advertiser."""
    product_metrics = materialize(
        filter_valid_rankings(rankings)
        .groupBy(*DAILY_PRODUCT_KEYS)
        .agg(F.expr("max(ctr) AS ctr"), F.expr("max(views) AS views"))
        .drop("product_id")
    )
    overlap = product_metrics.groupBy(*LIST_KEYS).agg(
        F.expr("count(ctr) AS ctr_products"),
        F.expr("count(views) AS view_products"),
        F.expr("count(ctr, views) AS shared_products"),
        F.expr("count(ctr, views) / count(*) AS jaccard"),
    )
    pair_counts = count_pair_concordance(
        product_metrics.dropna(subset=["ctr", "views"]), LIST_KEYS, "ctr", "views"
    )
    return overlap.join(pair_counts, LIST_KEYS, "left").fillna(
        0, ["concordant", "discordant"]
    )


def turnover(rankings: DataFrame) -> DataFrame:
    """Count the products that entered, exited or stayed since the advertiser's previous ranking.

    A product stayed if its previous appearance was on the date of the previous ranking. Comparing
    these dates avoids a self-join.
    """
    product_window = window_by("model", *PRODUCT_KEYS).orderBy("date")
    ranking_stats = (
        _deduplicate_rankings(rankings)
        .withColumn("last_listed", F.lag("date").over(product_window))
        .groupBy(*MODEL_LIST_KEYS, "last_listed")
        .agg(F.expr("count(*) AS products"))
        .groupBy(*MODEL_LIST_KEYS)
        .agg(
            F.expr("sum(products) AS length"),
            F.expr("max(last_listed) AS latest"),
            F.expr("max_by(products, last_listed) AS from_latest"),
        )
    )
    advertiser_window = window_by("model", "advertiser_id").orderBy("date")
    lag_columns = {
        f"previous_{name}": F.lag(name).over(advertiser_window)
        for name in ("date", "length")
    }
    return (
        ranking_stats.withColumns(lag_columns)
        .filter("previous_date IS NOT NULL")
        .withColumn("stayed", F.expr("IF(latest = previous_date, from_latest, 0)"))
        .selectExpr(
            "model",
            "advertiser_id",
            "date",
            "previous_date",
            "length - stayed AS entered",
            "previous_length - stayed AS exited",
            "stayed",
        )
        .withColumn(
            "turnover", F.expr("(entered + exited) / (entered + exited + stayed)")
        )
    )


def compute_ranking_streaks(rankings: DataFrame) -> DataFrame:
    """Count each product's streaks of consecutive ranked days and find the longest (earliest if tied)."""
    row_number = F.row_number().over(window_by("model", *PRODUCT_KEYS).orderBy("date"))
    return (
        _deduplicate_rankings(rankings)
        .withColumn("streak", F.date_sub("date", row_number))
        .groupBy("model", *PRODUCT_KEYS, "streak")
        .agg(
            F.expr("count(*) AS days"),
            F.expr("min(date) AS start"),
            F.expr("max(date) AS stop"),
        )
        .groupBy("model", *PRODUCT_KEYS)
        .agg(
            F.expr("sum(days) AS days_listed"),
            F.expr("count(*) AS streak_count"),
            F.expr("max(days) AS longest_days"),
            F.expr("min_by(start, struct(-days, start)) AS longest_start"),
            F.expr("max(stop) AS last_date"),
        )
    )


def _deduplicate_rankings(rankings: DataFrame) -> DataFrame:
    """Deduplicate valid rankings to one row per model, date, advertiser and product."""
    return filter_valid_rankings(rankings).select(*MODEL_DAILY_PRODUCT_KEYS).distinct()
