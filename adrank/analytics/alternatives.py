"""Alternatives to ranking products by daily click-through rate (CTR) or views."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.dates import get_data_date, trailing_days_window
from adrank.functions.scores import decay_weight, round_score, wilson_lower_bound
from adrank.models import LIST_LENGTH, MODELS
from adrank.operators.counts import with_ctr, colocate_by_product, sum_columns
from adrank.operators.skew import top_k, window_by
from adrank.runtime import materialize
from adrank.schemas import DAILY_PRODUCT_KEYS, LIST_KEYS, PRODUCT_KEYS


def rank_by_trailing_ctr(
    ad_counts: DataFrame, days: int = 7, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank products by CTR over the last ``days`` days, for each day the advertiser had impressions."""
    counts = materialize(ad_counts)
    trailing_counts = (
        colocate_by_product(counts, days)
        .withColumn("offset", F.expr(f"explode(sequence(0, {days - 1}))"))
        .groupBy(F.expr("date + offset AS date"), *PRODUCT_KEYS)
        .agg(*sum_columns("impressions", "clicks"))
    )
    days_with_impressions = (
        counts.filter("impressions > 0").select(*LIST_KEYS).distinct()
    )
    rankings = top_k(with_ctr(trailing_counts), LIST_KEYS, "ctr", k)
    # Order the join keys to match the ranking's sort order and avoid a second sort.
    return rankings.join(days_with_impressions, LIST_KEYS[::-1]).select(
        *rankings.columns
    )


def rank_by_decayed_views(
    view_counts: DataFrame,
    run_date: date,
    half_life_days: float = 7.0,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Rank products by all views before ``run_date``, weighted with exponential time decay."""
    age_days = F.datediff(F.lit(get_data_date(run_date)), "date")
    score = F.sum(F.col("views") * decay_weight(age_days, half_life_days)).alias(
        "score"
    )
    by_product = view_counts.filter(F.col("date") < run_date).groupBy(*PRODUCT_KEYS)
    return top_k(
        by_product.agg(*sum_columns("views"), score),
        ["advertiser_id"],
        F.round("score", 9),
        k,
    )


def rank_by_ctr_lower_bound(
    ad_counts: DataFrame, z: float = 1.96, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank products by the Wilson lower bound of daily CTR, which penalises small samples."""
    lower_bound = wilson_lower_bound(
        F.least("clicks", "impressions"), F.col("impressions"), z
    )
    scores = ad_counts.filter("impressions > 0").withColumn("score", lower_bound)
    return top_k(scores, LIST_KEYS, round_score(F.col("score"), 12), k)


def reciprocal_rank_fusion(
    rankings: DataFrame, damping: int = 60, k: int = LIST_LENGTH
) -> DataFrame:
    """Combine both models' rankings, scoring each product by the sum of 1 / (damping + rank)."""
    model_ranks = [
        F.expr(
            f"max(IF(model = '{model.name}', list_rank, NULL)) AS {model.metric}_rank"
        )
        for model in MODELS
    ]
    fused = rankings.groupBy(*DAILY_PRODUCT_KEYS).agg(
        *model_ranks, F.expr(f"sum(1 / ({damping} + list_rank)) AS score")
    )
    return top_k(fused, LIST_KEYS, round_score(F.col("score"), 12), k)


def rank_trending_products(
    view_counts: DataFrame, days: int = 7, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank products whose views exceed their daily mean over the previous ``days`` days.

    Add-one smoothing of the daily views keeps the growth ratio finite for new products.
    """
    trailing_window = trailing_days_window(window_by(*PRODUCT_KEYS), days)
    trending = (
        view_counts.withColumn(
            "prior_views", F.coalesce(F.sum("views").over(trailing_window), F.lit(0))
        )
        .withColumn("growth", F.expr(f"{days} * (views + 1) / (prior_views + {days})"))
        .filter("growth > 1")
    )
    return top_k(trending, LIST_KEYS, "growth", k)


def rank_products_globally(view_counts: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Rank products by daily views across advertisers, including each product's top advertiser."""
    product_totals = view_counts.groupBy("product_id", "date").agg(
        *sum_columns("views"),
        F.expr("count(*) AS advertiser_count"),
        F.expr("min(struct(-views AS negated_views, advertiser_id)) AS leader"),
    )
    return top_k(product_totals, ["date"], "views", k).selectExpr(
        "date",
        "product_id",
        "views",
        "advertiser_count",
        "leader.advertiser_id AS lead_advertiser_id",
        "-leader.negated_views / views AS lead_share",
        "list_rank",
    )
