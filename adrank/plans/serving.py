"""API responses and statistics built from the published rankings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.jobs.publish import export_responses, export_stats
from adrank.operators import lookups
from adrank.operators.events import previous_day
from adrank.operators.stats import (
    build_daily_series,
    compute_product_stats,
    compute_stat_entries,
    build_stats_document,
)
from adrank.plans.dataset import AS_OF, Dataset
from adrank.runtime import materialize


def serve_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the previous day's published ranking for each recommendation request.

    Returns one row per request and ranking row. ``model`` preserves the caller's spelling. Requests
    for an unknown model or a missing ranking return no rows.
    """
    data = Dataset(spark, data_dir)
    return lookups.lookup_recommendations(data.requests, data.published)


def serve_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the advertiser's recent rankings from both models for each history request.

    Returns one row per request and ranking row dated no earlier than eight days before the request.
    A product ranked by both models appears twice.
    """
    data = Dataset(spark, data_dir)
    return lookups.lookup_history(data.requests, data.published)


def serve_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the four summary statistics as one JSON document and return its entries.

    The statistics are the product with the highest single view count, the product with the highest
    average click-through rate (CTR), the day with the most views, and the average CTR per day. Ties
    are broken by the smallest key.
    """
    data = Dataset(spark, data_dir, output)
    entries = materialize(compute_stat_entries(data.published))
    export_stats(entries, data.path("exports"))
    return entries


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP status and response row count for each request.

    The responses themselves are not built. The status is 400 for an unknown model, 404 for an
    unknown endpoint or an empty result, and 200 otherwise.
    """
    data = Dataset(spark, data_dir)
    outcomes = lookups.with_request_outcomes(data.requests, data.published)
    return outcomes.select("request_id", "status", "row_count")


def recommendations_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest ranking dated before each recommendation request's date.

    Serving a stale ranking is preferable to an empty response. Returns one row per request and
    product, where ``age_days`` is 1 for the previous day's ranking.
    """
    data = Dataset(spark, data_dir)
    return lookups.lookup_with_fallback(data.requests, data.published)


def served_product_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each published product was served as a recommendation.

    A ranked product only gets exposure when its ranking is requested. Returns one row per model,
    advertiser and product served at least once.
    """
    data = Dataset(spark, data_dir)
    return lookups.compute_product_exposure(data.requests, data.published)


def export_recommendations_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the published rankings as precomputed JSON responses and read them back.

    A file server or cache can serve these directly. Each ``body`` is an array of products in rank
    order, with null fields included.
    """
    data = Dataset(spark, data_dir, output)
    return export_responses(data.published, data.path("exports"))


def published_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each published product's maximum view count and average CTR.

    Metrics are aggregated across all advertisers and days. The summary statistics select their two
    top products from this table.
    """
    return compute_product_stats(Dataset(spark, data_dir).published)


def published_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each published day's total views and average CTR, newest first.

    Rows are not deduplicated, so a day that was loaded twice shows doubled views.
    """
    return build_daily_series(Dataset(spark, data_dir).published)


def recommendations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return both models' recommendations for every advertiser, as served on ``as_of``."""
    rankings = previous_day(Dataset(spark, data_dir).published, as_of)
    return rankings.filter("advertiser_id IS NOT NULL").select(
        *lookups.RECOMMENDATION_COLUMNS
    )


def history(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return every advertiser's ranking history, as served on ``as_of``."""
    recent_rankings = lookups.recent(Dataset(spark, data_dir).published, as_of)
    return recent_rankings.filter("advertiser_id IS NOT NULL")


def stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of the four summary statistics without exporting them."""
    return compute_stat_entries(Dataset(spark, data_dir).published)


def stats_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the statistics document's four maps into one row per entry, with its position."""
    document = build_stats_document(
        compute_stat_entries(Dataset(spark, data_dir).published)
    )
    maps = document.select(
        *(F.col(name).cast("map<string, double>") for name in document.columns)
    )
    unpivoted = maps.unpivot([], document.columns, "stat", "entries")
    return unpivoted.selectExpr(
        "stat", "posexplode(entries) AS (place, entry_key, entry_value)"
    )
