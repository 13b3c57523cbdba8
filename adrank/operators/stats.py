"""Summary statistics over all published rankings.

Statistics are computed from the stored rankings, not the event logs: duplicate rows are included,
and average click-through rate (CTR) is the unweighted mean of the stored values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.models import TOP_CTR, TOP_VIEWS
from adrank.operators.events import parse_grouped_dates
from adrank.operators.rankings import filter_finite_metrics, filter_by_model, union_all

# Round means before ranking so that floating-point summation order cannot change the result.
_MEAN_DECIMALS = 12


def compute_product_stats(rankings: DataFrame) -> DataFrame:
    """Compute the maximum view count and average CTR per product, across advertisers and days."""
    return (
        filter_finite_metrics(rankings)
        .filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            F.expr("count(views) AS view_rows"),
            F.expr("max(views) AS max_views"),
            F.expr("count(ctr) AS ctr_rows"),
            F.expr("avg(ctr) AS avg_ctr"),
        )
    )


def compute_daily_stats(rankings: DataFrame) -> DataFrame:
    """Compute total views and average CTR per day from the stored rankings."""
    aggregations = [F.expr("sum(views) AS total_views"), F.expr("avg(ctr) AS avg_ctr")]
    return parse_grouped_dates(
        filter_finite_metrics(rankings).groupBy("date").agg(*aggregations)
    )


def build_daily_series(rankings: DataFrame) -> DataFrame:
    """Return one row of statistics per day, newest first and numbered by ``recency``."""
    recency = F.row_number().over(Window.orderBy(F.desc("date")))
    return (
        compute_daily_stats(rankings).withColumn("recency", recency).orderBy("recency")
    )


def most_viewed_product(rankings: DataFrame) -> DataFrame:
    """Return the product with the highest view count in a single row, not the highest total."""
    product_stats = compute_product_stats(filter_by_model(rankings, TOP_VIEWS))
    return _get_top_row(product_stats, "product_id", "max_views", F.col("max_views"))


def highest_avg_ctr_product(rankings: DataFrame) -> DataFrame:
    """Return the product with the highest average CTR."""
    product_stats = compute_product_stats(filter_by_model(rankings, TOP_CTR))
    return _get_top_row(
        product_stats, "product_id", "avg_ctr", F.round("avg_ctr", _MEAN_DECIMALS)
    )


def highest_views_day(rankings: DataFrame) -> DataFrame:
    """Return the day with the highest total views in the stored rankings."""
    daily_stats = compute_daily_stats(filter_by_model(rankings, TOP_VIEWS))
    return _get_top_row(daily_stats, "date", "total_views", F.col("total_views"))


def avg_ctr_by_day(rankings: DataFrame) -> DataFrame:
    """Return the average CTR for each day with CTR data."""
    return compute_daily_stats(filter_by_model(rankings, TOP_CTR)).select(
        "date", "avg_ctr"
    )


def compute_stat_entries(rankings: DataFrame) -> DataFrame:
    """Return the four statistics in long format: ``stat``, ``entry_key`` and ``entry_value``."""
    statistics = {
        "most_viewed_product": most_viewed_product(rankings),
        "highest_avg_ctr_product": highest_avg_ctr_product(rankings),
        "highest_views_day": highest_views_day(rankings),
        "avg_ctr_day": avg_ctr_by_day(rankings),
    }
    return union_all(
        df.toDF("key", "value").selectExpr(
            f"'{name}' AS stat",
            "string(key) AS entry_key",
            "double(value) AS entry_value",
        )
        for name, df in statistics.items()
    )


def build_stats_document(entries: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_stat_entries` output into one row of four maps, dates descending.

    For empty input, the three top-1 statistics are null and the daily series is an empty map.
    """

    def collect_map(stat: str, value_type: str) -> Column:
        entry_sql = f"struct(entry_key, CAST(entry_value AS {value_type}))"
        collect_sql = f"collect_list({entry_sql}) FILTER (WHERE stat = '{stat}')"
        return F.expr(f"map_from_entries(sort_array({collect_sql}, false))")

    def collect_map_or_null(stat: str, value_type: str) -> Column:
        stat_map = collect_map(stat, value_type)
        return F.when(F.size(stat_map) > 0, stat_map).alias(stat)

    return entries.agg(
        collect_map_or_null("most_viewed_product", "bigint"),
        collect_map_or_null("highest_avg_ctr_product", "double"),
        collect_map_or_null("highest_views_day", "bigint"),
        collect_map("avg_ctr_day", "double").alias("avg_ctr_day"),
    )


def _get_top_row(
    df: DataFrame, key_col: str, value_col: str, score: Column
) -> DataFrame:
    """Return the highest-scoring row, if any, breaking ties by the smallest key."""
    return df.orderBy(score.desc(), key_col).select(key_col, value_col).limit(1)
