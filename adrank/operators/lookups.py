"""Recommendation and history lookups against the stored rankings.

``rankings`` contains rows for both models. Stored rows are returned as is, without deduplication
or further truncation. A DataFrame of requests is processed in one pass.
"""

from datetime import date, timedelta
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.dates import days_before
from adrank.functions.values import metric, resolve_model
from adrank.models import HISTORY_DAYS, get_model_by_name
from adrank.operators.events import (
    filter_date_range,
    dated,
    parse_grouped_dates,
    previous_day,
)
from adrank.operators.rankings import (
    filter_valid_rankings,
    deduplicate_rankings,
    filter_by_model,
    union_all,
)
from adrank.operators.skew import join_summary, window_by
from adrank.schemas import (
    LIST_KEYS,
    MODEL_DAILY_PRODUCT_KEYS,
    MODEL_LIST_KEYS,
    PRODUCT_KEYS,
)

ENDPOINTS = ("recommendations", "history", "stats")
RECOMMENDATION_COLUMNS = [
    "advertiser_id",
    "model",
    "product_id",
    "ctr",
    "views",
    "date",
]
HISTORY_COLUMNS = ["advertiser_id", "product_id", "ctr", "views", "date"]


def recommendations(
    rankings: DataFrame, advertiser_id: str, model: str, as_of: date
) -> DataFrame:
    """Return an advertiser's list for the day before ``as_of``, echoing ``model`` as given."""
    daily_rankings = previous_day(
        filter_by_model(rankings, get_model_by_name(model)), as_of
    )
    advertiser_rankings = daily_rankings.filter(F.col("advertiser_id") == advertiser_id)
    return advertiser_rankings.withColumn("model", F.lit(model)).select(
        *RECOMMENDATION_COLUMNS
    )


def recent(
    rankings: DataFrame, as_of: date, lookback_days: int = HISTORY_DAYS
) -> DataFrame:
    """Return both models' rows from ``lookback_days`` before ``as_of``, with no upper bound."""
    start_date = as_of - timedelta(days=lookback_days)
    return filter_date_range(rankings, start_date, date.max).select(*HISTORY_COLUMNS)


def history(
    rankings: DataFrame,
    advertiser_id: str,
    as_of: date,
    lookback_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return an advertiser's recent rankings. A product ranked by both models appears twice."""
    return recent(rankings, as_of, lookback_days).filter(
        F.col("advertiser_id") == advertiser_id
    )


def resolve_recommendation_requests(requests: DataFrame) -> DataFrame:
    """Resolve each recommendation request to the ``model`` and ``date`` of the requested list.

    ``spelling`` holds the raw model name; ``model`` is null if that name is not recognized.
    """
    return requests.filter("endpoint = 'recommendations'").select(
        "request_id",
        "requested_at",
        "advertiser_id",
        F.col("model").alias("spelling"),
        resolve_model(F.col("model")).alias("model"),
        days_before("requested_at", 1).alias("date"),
    )


def resolve_history_requests(
    requests: DataFrame, lookback_days: int = HISTORY_DAYS
) -> DataFrame:
    """Return each history request with the start date of its lookback window as ``since``."""
    start_date = days_before("requested_at", lookback_days).alias("since")
    return requests.filter("endpoint = 'history'").select(
        "request_id", "advertiser_id", start_date
    )


def lookup_recommendations(requests: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join each recommendation request to the rows of the requested list."""
    joined = resolve_recommendation_requests(requests).join(
        dated(rankings), MODEL_LIST_KEYS
    )
    responses = joined.withColumn("model", F.col("spelling"))
    return responses.select("request_id", *RECOMMENDATION_COLUMNS)


def lookup_history(
    requests: DataFrame, rankings: DataFrame, lookback_days: int = HISTORY_DAYS
) -> DataFrame:
    """Join each history request to its advertiser's recent rankings, with no upper date bound.

    The range predicate is evaluated on each advertiser's distinct dates instead of on every row.
    Rankings are then joined on advertiser and date, which also spreads hot advertisers by date.
    """
    ranking_dates = parse_grouped_dates(rankings.select(*LIST_KEYS).distinct())
    return (
        resolve_history_requests(requests, lookback_days)
        .join(ranking_dates, "advertiser_id")
        .filter("date >= since")
        .join(dated(rankings), LIST_KEYS)
        .select("request_id", *HISTORY_COLUMNS)
    )


def lookup_with_fallback(requests: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join each recommendation request to the latest list before its date, regardless of age.

    The as-of join runs over distinct dates, so each window partition holds at most two rows per
    date, regardless of the advertiser's request volume.
    """
    valid_requests = resolve_recommendation_requests(requests).filter(
        "model IS NOT NULL AND advertiser_id IS NOT NULL"
    )
    timeline = union_all(
        [
            valid_requests.select(*MODEL_LIST_KEYS),
            filter_valid_rankings(rankings).selectExpr(
                *MODEL_LIST_KEYS, "date AS listed"
            ),
        ]
    ).distinct()
    as_of_window = window_by("model", "advertiser_id").orderBy("date")
    latest_list_dates = (
        timeline.withColumn("list_date", F.max("listed").over(as_of_window))
        .filter("listed IS NULL")
        .drop("listed")
    )
    matched_requests = valid_requests.join(
        latest_list_dates, MODEL_LIST_KEYS
    ).selectExpr(
        "request_id",
        "model",
        "advertiser_id",
        "datediff(date, list_date) + 1 AS age_days",
        "list_date AS date",
    )
    return (
        matched_requests.join(deduplicate_rankings(rankings), MODEL_LIST_KEYS)
        .withColumn("metric", metric())
        .select(
            "request_id",
            "advertiser_id",
            "model",
            "product_id",
            "metric",
            "date",
            "age_days",
        )
    )


def response_status(is_invalid: Column, has_rows: Column) -> Column:
    """Return the HTTP status: 400 for an invalid request, 404 for no rows, otherwise 200."""
    return (
        F.when(is_invalid, HTTPStatus.BAD_REQUEST.value)
        .when(has_rows, HTTPStatus.OK.value)
        .otherwise(HTTPStatus.NOT_FOUND.value)
    )


def with_request_outcomes(requests: DataFrame, rankings: DataFrame) -> DataFrame:
    """Add each request's response ``status`` and ``row_count`` without building the response."""
    is_recommendation = F.expr("endpoint = 'recommendations'")
    is_history = F.expr("endpoint = 'history'")
    lookup_kind = F.when(is_recommendation, resolve_model(F.col("model"))).when(
        is_history, "history"
    )
    lookup_date = F.when(
        is_history, days_before("requested_at", HISTORY_DAYS)
    ).otherwise(days_before("requested_at", 1))
    keyed_requests = requests.withColumns({"kind": lookup_kind, "date": lookup_date})
    grouped_rankings = rankings.groupBy(F.col("model").alias("kind"), *LIST_KEYS)
    list_sizes = parse_grouped_dates(
        grouped_rankings.agg(F.expr("count(*) AS row_count"))
    )
    history_starts = (
        keyed_requests.filter(is_history).select("kind", *LIST_KEYS).distinct()
    )
    history_window = Window.partitionBy("advertiser_id").orderBy(F.desc("date"))
    response_sizes = union_all([list_sizes, history_starts]).withColumn(
        "row_count", F.coalesce("row_count", F.sum("row_count").over(history_window))
    )
    requests_with_counts = keyed_requests.join(
        response_sizes, ["kind", *LIST_KEYS], "left"
    ).withColumn(
        "row_count", F.expr("IF(endpoint = 'stats', 1, coalesce(row_count, 0))")
    )
    status = response_status(
        is_recommendation & F.col("kind").isNull(), F.expr("row_count > 0")
    )
    return requests_with_counts.select(
        *requests.columns, status.alias("status"), "row_count"
    )


def compute_product_exposure(requests: DataFrame, rankings: DataFrame) -> DataFrame:
    """Compute each ranked product's request count, days served, and first and last time served.

    Requests are aggregated per list first, so individual responses are never materialized.
    """
    request_stats = (
        resolve_recommendation_requests(requests)
        .groupBy(*MODEL_LIST_KEYS)
        .agg(
            F.expr("count(*) AS request_count"),
            F.expr("min(requested_at) AS first_served"),
            F.expr("max(requested_at) AS last_served"),
        )
    )
    ranked_products = (
        dated(rankings)
        .filter("product_id IS NOT NULL")
        .select(*MODEL_DAILY_PRODUCT_KEYS)
        .distinct()
    )
    return (
        join_summary(ranked_products, request_stats, MODEL_LIST_KEYS)
        .groupBy("model", *PRODUCT_KEYS)
        .agg(
            F.expr("sum(request_count) AS request_count"),
            F.expr("count(*) AS day_count"),
            F.expr("min(first_served) AS first_served"),
            F.expr("max(last_served) AS last_served"),
        )
    )
