"""Intermediate ranking and serving results, exposed for tracing row lineage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions import values
from adrank.functions.dates import days_before, format_day, parse_day
from adrank.functions.scores import click_through_rate
from adrank.models import HISTORY_DAYS, TOP_CTR, TOP_VIEWS
from adrank.operators import counts, events, lookups, rankings, stats
from adrank.operators.responses import record_to_json
from adrank.operators.skew import join_summary
from adrank.plans.dataset import RUN_DATE, Dataset
from adrank.schemas import (
    ADS_VIEWS,
    DAILY_PRODUCT_KEYS,
    MODEL_LIST_KEYS,
    PRODUCT_KEYS,
    PRODUCT_VIEWS,
    RANKING_COLUMNS,
)
from adrank.sources import deliveries


def filter_previous_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Filter both event logs to the day before ``run_date``."""
    return events.previous_day(_both_logs(Dataset(spark, data_dir)), run_date)


def keep_active_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter both event logs to active advertisers."""
    dataset = Dataset(spark, data_dir)
    return events.filter_active_advertisers(_both_logs(dataset), dataset.advertisers)


def prepare_events(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the input events for one run from both logs."""
    dataset = Dataset(spark, data_dir)
    return events.prepare_events(_both_logs(dataset), dataset.advertisers, run_date)


def filter_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ad events to impressions and clicks."""
    return (
        Dataset(spark, data_dir)
        .table(ADS_VIEWS)
        .filter(events.is_impression_or_click())
    )


def count_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions by date, advertiser and product, including inactive advertisers."""
    impressions_df = events.filter_by_event_type(
        Dataset(spark, data_dir).table(ADS_VIEWS), events.IMPRESSION
    )
    return counts.count_ads(impressions_df).drop("clicks")


def count_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks by date, advertiser and product, including inactive advertisers."""
    clicks_df = events.filter_by_event_type(
        Dataset(spark, data_dir).table(ADS_VIEWS), events.CLICK
    )
    return counts.count_ads(clicks_df).drop("impressions")


def count_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views by date, advertiser and product, including inactive advertisers."""
    return counts.count_views(Dataset(spark, data_dir).table(PRODUCT_VIEWS))


def join_impressions_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join impression counts to click counts. Unmatched rows have null clicks."""
    return counts.join_counts(
        count_impressions(spark, data_dir), count_clicks(spark, data_dir)
    )


def fill_missing_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null clicks with 0 for products with impressions, including inactive advertisers."""
    return join_impressions_clicks(spark, data_dir).fillna({"clicks": 0})


def ctr_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR for each product with impressions or clicks. CTR is 0 without impressions."""
    counts_df = counts.count_ads(Dataset(spark, data_dir).table(ADS_VIEWS))
    return counts_df.withColumn("ctr", click_through_rate())


def top_k_by_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CTR rankings for all dates, with their ranks and underlying counts."""
    return rankings.rank_counts(TOP_CTR, Dataset(spark, data_dir).ad_counts())


def top_k_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view count rankings for all dates, with their ranks."""
    return rankings.rank_counts(TOP_VIEWS, Dataset(spark, data_dir).view_counts())


def top_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CTR rankings for all dates in the serving table schema."""
    return top_k_by_ctr(spark, data_dir).select(*PRODUCT_KEYS, "ctr", "date")


def top_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view count rankings for all dates in the serving table schema."""
    return top_k_by_views(spark, data_dir).select(*PRODUCT_KEYS, "views", "date")


def project_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project both models' rankings for all dates to their keys and ranking metric."""
    rankings_df = rankings.rank_logs(Dataset(spark, data_dir).logs)
    return rankings_df.select(
        "model", *DAILY_PRODUCT_KEYS, values.metric().alias("metric")
    )


def stamp_data_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of the ranking files, with the date parsed from each file name."""
    parsed_df = deliveries.parse_ranking_lines(
        Dataset(spark, data_dir).table("ranking_files")
    )
    return deliveries.accepted(parsed_df).select(*RANKING_COLUMNS)


def label_and_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all published rows to the recommendation schema."""
    return Dataset(spark, data_dir).published.select(*lookups.RECOMMENDATION_COLUMNS)


def union_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project published rows with a valid date to the history schema."""
    return events.dated(Dataset(spark, data_dir).published).select(
        *lookups.HISTORY_COLUMNS
    )


def records_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each published row with a valid date to JSON, keeping null fields."""
    return events.dated(Dataset(spark, data_dir).published).select(
        record_to_json().alias("body")
    )


def resolve_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the model name in each recommendation request. Unknown names resolve to null."""
    requests_df = lookups.resolve_recommendation_requests(
        Dataset(spark, data_dir).requests
    )
    return requests_df.select("request_id", "spelling", "model")


def reporting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking date and history start date for each request."""
    return Dataset(spark, data_dir).requests.select(
        "request_id",
        days_before("requested_at", 1).alias("list_date"),
        days_before("requested_at", HISTORY_DAYS).alias("history_start"),
    )


def iso_date_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the logs with its row count, parsed date and ISO form."""
    grouped = _both_logs(Dataset(spark, data_dir)).groupBy(
        F.col("date").alias("date_text")
    )
    parsed_date = parse_day(F.col("date_text"))
    date_columns = {"date": parsed_date, "iso_text": format_day(parsed_date)}
    return grouped.agg(F.expr("count(*) AS row_count")).withColumns(date_columns)


def filter_advertiser_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published rows matching a recommendation request on model, advertiser and date."""
    dataset = Dataset(spark, data_dir)
    request_keys_df = (
        lookups.resolve_recommendation_requests(dataset.requests)
        .select(*MODEL_LIST_KEYS)
        .distinct()
    )
    matched_df = join_summary(
        events.dated(dataset.published), request_keys_df, MODEL_LIST_KEYS, "left_semi"
    )
    return matched_df.select(*RANKING_COLUMNS)


def filter_advertiser_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published rows on or after each advertiser's earliest requested history date."""
    dataset = Dataset(spark, data_dir)
    requests_by_advertiser = lookups.resolve_history_requests(dataset.requests).groupBy(
        "advertiser_id"
    )
    start_dates_df = requests_by_advertiser.agg(F.expr("min(since) AS since"))
    joined_df = join_summary(
        events.dated(dataset.published), start_dates_df, ["advertiser_id"]
    )
    return joined_df.filter("date >= since").select(*RANKING_COLUMNS)


def max_views_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum published view count per product."""
    views_df = rankings.filter_by_model(Dataset(spark, data_dir).published, TOP_VIEWS)
    return stats.compute_product_stats(views_df).select("product_id", "max_views")


def avg_ctr_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average published CTR per product."""
    ctr_df = rankings.filter_by_model(Dataset(spark, data_dir).published, TOP_CTR)
    return stats.compute_product_stats(ctr_df).select("product_id", "avg_ctr")


def total_views_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total published views per day."""
    views_df = rankings.filter_by_model(Dataset(spark, data_dir).published, TOP_VIEWS)
    return stats.compute_daily_stats(views_df).select("date", "total_views")


def avg_ctr_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average published CTR per day."""
    return stats.avg_ctr_by_day(Dataset(spark, data_dir).published)


def daily_ctr_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average published CTR per day, sorted by date descending."""
    return avg_ctr_by_day(spark, data_dir).orderBy(F.desc("date"))


def most_viewed_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product with the highest view count in any single published row."""
    return stats.most_viewed_product(Dataset(spark, data_dir).published)


def highest_avg_ctr_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product with the highest average published CTR."""
    return stats.highest_avg_ctr_product(Dataset(spark, data_dir).published)


def highest_views_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the highest total published views."""
    return stats.highest_views_day(Dataset(spark, data_dir).published)


def _both_logs(dataset: Dataset) -> DataFrame:
    return events.union_logs(dataset.table(ADS_VIEWS), dataset.table(PRODUCT_VIEWS))
