"""Alternative rankings, their evaluation, and reports on traffic and advertisers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adrank.analytics import (
    alternatives,
    attribution,
    evaluation,
    network,
    stability,
    traffic,
)
from adrank.functions.dates import get_data_date
from adrank.operators.counts import build_catalogs
from adrank.operators.events import union_logs
from adrank.operators.rankings import rank_logs
from adrank.operators.similarity import find_nearest_peers
from adrank.plans.dataset import LAST_RUN, Dataset
from adrank.schemas import ADS_VIEWS, LOGS, PRODUCT_VIEWS


def trailing_week_top_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily rankings by click-through rate (CTR) over a trailing seven-day window.

    Most products have too few impressions in one day for a stable CTR. A ranking is produced for
    each day on which the advertiser had an impression.
    """
    return alternatives.rank_by_trailing_ctr(Dataset(spark, data_dir).ad_counts())


def decayed_top_views(
    spark: SparkSession, data_dir: str, run_date: date = LAST_RUN
) -> DataFrame:
    """Rank products by exponentially decayed views, with a half-life of one week.

    This rewards sustained popularity while still letting new products rank. Returns one ranking per
    advertiser, using all dates before ``run_date``.
    """
    counts = Dataset(spark, data_dir).view_counts(until=get_data_date(run_date))
    return alternatives.rank_by_decayed_views(counts, run_date)


def confident_top_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily rankings by the lower confidence bound of CTR.

    Rates based on few impressions are penalised to reduce the effect of noise. ``score`` is the
    lower bound of the 95% Wilson interval.
    """
    return alternatives.rank_by_ctr_lower_bound(Dataset(spark, data_dir).ad_counts())


def blended_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both models' daily rankings using reciprocal rank fusion.

    This favours products with both clicks and views, even though CTR and view counts have different
    scales. ``ctr_rank`` and ``views_rank`` are null where that model did not rank the product.
    """
    return alternatives.reciprocal_rank_fusion(rank_logs(Dataset(spark, data_dir).logs))


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily rankings by view growth relative to the previous week.

    This detects launches and spikes before they reach the most-viewed rankings. Only products with
    ``growth`` above 1 are included.
    """
    return alternatives.rank_trending_products(Dataset(spark, data_dir).view_counts())


def global_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's most viewed products across all active advertisers.

    Views are counted from the logs, since the published rankings omit a product that ranks 21st for
    every advertiser. The lead advertiser is the one with the most views of the product.
    """
    return alternatives.rank_products_globally(Dataset(spark, data_dir).view_counts())


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure product overlap and rank agreement between the two models' published rankings.

    Perfect agreement would make one model redundant. Returns the overlap and the concordant and
    discordant pairs of shared products, per day and advertiser.
    """
    return stability.compute_model_agreement(Dataset(spark, data_dir).published)


def ranking_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the turnover between each published ranking and the advertiser's previous one.

    High turnover indicates that a model is sensitive to noise. Turnover is 0 for the same products
    in any order and 1 when no products are retained.
    """
    return stability.turnover(Dataset(spark, data_dir).published)


def ranking_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's streaks of consecutive days in the published rankings.

    This separates consistently ranked products from short-lived ones. Returns one row per model,
    advertiser and product. A day with no ranking also ends a streak.
    """
    return stability.compute_ranking_streaks(Dataset(spark, data_dir).published)


def next_day_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of next-day clicks and views covered by each model's rankings.

    Rankings are served the day after their data date, so they are evaluated on that day. Returns
    one row per model and ranking date.
    """
    return evaluation.backtest(Dataset(spark, data_dir).traffic())


def next_day_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each ranking's order against next-day views.

    The metric is normalised discounted cumulative gain (NDCG): 1 for the ideal ranking, and null if
    the advertiser had no views that day.
    """
    return evaluation.ndcg(Dataset(spark, data_dir).traffic())


def list_depth_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of daily views covered at different ranking depths.

    This shows the coverage lost to the top-20 cutoff. Returns one row per day and ``depth``, where
    ``cut_lists`` counts the advertisers with more than ``depth`` products.
    """
    return evaluation.compute_coverage_by_depth(Dataset(spark, data_dir).view_counts())


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's impressions, clicks and views, and its shares of advertiser totals.

    A gap between the two shares indicates that a product is over- or under-advertised.
    """
    return traffic.compute_product_funnel(Dataset(spark, data_dir).logs)


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by advertiser and week, with subtotals and a grand total.

    ``grain`` identifies each row's aggregation level. Rates are pooled over the row's events, and
    product counts are deduplicated across advertisers.
    """
    return traffic.rollup_traffic(Dataset(spark, data_dir).logs)


def ctr_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which an advertiser's clicks deviate sharply from the previous week.

    Anomalies are an early sign of broken tracking or click fraud. A day is flagged if its click
    count is more than three standard deviations from the expected value.
    """
    data = Dataset(spark, data_dir)
    return traffic.detect_ctr_anomalies(data.table(ADS_VIEWS), data.advertisers)


def attribute_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to its product's latest prior impression, with the delay in seconds.

    This shows time to click, and which clicks cross midnight and count on a different day from
    their impression. The attribution columns are null for clicks with no prior impression.
    """
    data = Dataset(spark, data_dir)
    return attribution.attribute_clicks(data.table(ADS_VIEWS), data.advertisers)


def advertiser_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of advertisers linked by shared products.

    Statistics grouped by product ID mix these advertisers' metrics. Returns one row per advertiser;
    each group is identified by its smallest advertiser ID.
    """
    data = Dataset(spark, data_dir)
    events = union_logs(*(data.table(log_name) for log_name in LOGS))
    return network.group_advertisers_by_shared_products(
        build_catalogs(events, data.advertisers)
    )


def similar_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each advertiser's nearest peers by the overlap of their viewed products.

    Peers are used for benchmarking and product suggestions. Up to 20 are ranked by exact Jaccard
    similarity, among advertisers that share at least one product.
    """
    data = Dataset(spark, data_dir)
    return find_nearest_peers(
        build_catalogs(data.table(PRODUCT_VIEWS), data.advertisers)
    )
