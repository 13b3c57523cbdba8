"""Model training and scoring. Saved models and evaluation reports go to the output directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from adrank.functions.dates import get_data_date, date_range
from adrank.learning import (
    ctr_prediction,
    day_effects,
    exploration,
    fraud,
    lift,
    prior,
    ranker,
    segments,
    strength,
    suggestions,
    view_forecast,
)
from adrank.models import TOP_VIEWS
from adrank.operators.rankings import label
from adrank.plans.dataset import Dataset
from adrank.schemas import PRODUCT_KEYS
from adrank.sources.parquet import DatePartitionedTable

# Holdout week for the predictive models, which are trained only on earlier dates.
FIRST_SCORING_DATE = date(2024, 5, 15)
LAST_SCORING_DATE = date(2024, 5, 21)


def smoothed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each product's click-through rate (CTR) towards a prior fitted to all products.

    This stabilises the CTR of products with few impressions. The prior is a beta distribution, and
    clicks are capped at impressions.
    """
    return prior.smoothed_ctr(Dataset(spark, data_dir).ad_counts(by=PRODUCT_KEYS))


def exploring_top_ctr(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Build daily CTR rankings using Thompson sampling.

    Exploration gives exposure to products that would otherwise never be ranked. Rankings are sorted
    by ``sampled_ctr``, a draw around ``posterior_ctr``, and are reproducible for a given ``seed``.
    """
    return exploration.rank_by_thompson_sampling(
        Dataset(spark, data_dir).ad_counts(), seed
    )


def day_adjusted_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's CTR, controlling for day effects.

    This makes a product shown only on a high-CTR weekend comparable with one shown all week.
    """
    return day_effects.fit_day_adjusted_ctr(Dataset(spark, data_dir).ad_counts())


def consensus_product_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a strength score per product from all of its advertiser's published view rankings.

    The rankings contain different products, so ranks cannot be averaged. Instead, each pair of
    products in a ranking is a pairwise comparison won by the product with more views.
    """
    rankings = label(Dataset(spark, data_dir).table("published_views"), TOP_VIEWS)
    return strength.fit_consensus_strength(rankings)


def model_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the next-day CTR lift between the models, with a 95% bootstrap confidence interval.

    Returns one row, where ``lift`` is the CTR of ``topctr`` minus that of ``topviews``. If the
    interval contains 0, the difference is not statistically significant.
    """
    return lift.bootstrap_lift_interval(Dataset(spark, data_dir).traffic())


def predict_next_day_ctr(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first: date = FIRST_SCORING_DATE,
    last: date = LAST_SCORING_DATE,
) -> DataFrame:
    """Predict the CTR of each product with impressions from the preceding days' traffic.

    The model is trained on dates before ``first`` and scores dates through ``last``, including new
    products. The evaluation report compares its log loss with a constant-CTR baseline.
    """
    data = Dataset(spark, data_dir, output)
    traffic = data.traffic(until=last)
    predictions = ctr_prediction.predict_ctr(traffic, first, last, data.path("models"))
    ctr_prediction.compute_log_losses(predictions).write.mode("overwrite").json(
        data.path("report")
    )
    return predictions.drop("base_rate")


def forecast_product_views(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first: date = FIRST_SCORING_DATE,
) -> DataFrame:
    """Forecast every known product's daily views for the week starting on ``first``.

    The forecast helps advertisers plan ahead and uses no views from that week. The evaluation
    report compares its error with zero and last-value baselines.
    """
    data = Dataset(spark, data_dir, output)
    origin = get_data_date(first)
    counts = data.view_counts(until=origin + timedelta(days=view_forecast.HORIZON_DAYS))
    forecasts = view_forecast.forecast_views(counts, origin, data.path("models"))
    view_forecast.compute_forecast_errors(forecasts).write.mode("overwrite").json(
        data.path("report")
    )
    return forecasts.drop("origin_views")


def learned_top_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first: date = FIRST_SCORING_DATE,
    last: date = LAST_SCORING_DATE,
) -> DataFrame:
    """Publish daily product rankings by predicted clicks.

    Unlike the two baseline models, the ranker uses two weeks of features from both logs. ``clicks``
    holds each ranked product's actual clicks, for evaluation.
    """
    data = Dataset(spark, data_dir, output)
    traffic = data.traffic(any_type=True, until=last)
    rankings = ranker.rank_by_predicted_clicks(
        traffic, first, last, data.path("models")
    )
    table = DatePartitionedTable(spark, data.path("learned_lists"), rankings.schema)
    table.replace(rankings, date_range(first, last))
    return table.read().select(*rankings.columns)


def segment_advertisers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster advertisers into five segments by traffic, catalog size and CTR.

    Advertisers in the same segment can share settings and be benchmarked against each other.
    Segment numbers are arbitrary labels.
    """
    data = Dataset(spark, data_dir, output)
    return segments.segment_advertisers(
        data.traffic(by=PRODUCT_KEYS), data.path("models")
    )


def suggest_new_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend products that are not yet in each advertiser's catalog.

    The model is trained on all advertisers' catalogs, views and clicks. ``basis`` identifies the
    strongest signal for a product: a latent factor, a similar advertiser or overall popularity.
    """
    data = Dataset(spark, data_dir, output)
    catalogs = data.traffic(by=PRODUCT_KEYS, any_type=True)
    return suggestions.suggest_products(catalogs, data.path("models"))


def detect_click_fraud(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute a click fraud score for every product and day with clicks.

    Legitimate clicks follow impressions and lead to views. ``fraud_score`` is the excess over
    expected clicks in standard deviations, and ``valid_clicks`` is the count to use for ranking.
    """
    data = Dataset(spark, data_dir, output)
    return fraud.score_click_fraud(data.traffic(), data.path("models")).filter(
        "clicks > 0"
    )


def screened_top_ctr(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build daily CTR rankings, excluding suspected fraudulent clicks.

    A burst of clicks could otherwise push a product to the top rank. ``ctr`` is ``valid_clicks``
    divided by impressions.
    """
    data = Dataset(spark, data_dir, output)
    return fraud.rank_by_fraud_filtered_ctr(data.traffic(), data.path("models"))
