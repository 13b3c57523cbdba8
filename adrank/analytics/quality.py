"""Data quality checks for the event logs, serving tables and API responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.dates import date_literal, parse_day
from adrank.functions.values import finite_or_null, has_ids, is_non_empty, metric
from adrank.models import LIST_LENGTH, MODELS
from adrank.operators.events import (
    BAD_DATE,
    EventLogs,
    get_active_ids,
    parse_grouped_dates,
    with_listed_flag,
    filter_active_advertisers,
    parse_dates,
)
from adrank.operators.lookups import ENDPOINTS, with_request_outcomes
from adrank.operators.rankings import filter_valid_rankings, union_all
from adrank.operators.skew import join_summary
from adrank.runtime import materialize
from adrank.schemas import (
    DAILY_PRODUCT_KEYS,
    LIST_KEYS,
    MODEL_DAILY_PRODUCT_KEYS,
    MODEL_LIST_KEYS,
    PRODUCT_KEYS,
)


def count_by_validation_status(validated_events: DataFrame) -> DataFrame:
    """Count rows and exact duplicates by arrival day and validation status."""
    row_counts = validated_events.groupBy(*validated_events.columns).agg(
        F.expr("count(*) AS copies")
    )
    return row_counts.groupBy(
        F.expr("CAST(logged_at AS DATE) AS arrival_day"), "verdict"
    ).agg(
        F.expr("sum(copies) AS row_count"), F.expr("sum(copies - 1) AS repeated_rows")
    )


def profile_daily_events(events: DataFrame) -> DataFrame:
    """Compute the row count, distinct id counts and arrival time range for each stored date."""
    return events.groupBy("date").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT advertiser_id) AS advertiser_count"),
        F.expr("count(DISTINCT product_id) AS product_count"),
        F.expr("min(logged_at) AS first_logged"),
        F.expr("max(logged_at) AS last_logged"),
    )


def compute_arrival_delays(events: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Count each day's events by ``delay_days``, with the cumulative share received by that delay."""
    advertiser_counts = (
        events.filter(has_ids() & F.col("logged_at").isNotNull())
        .groupBy(*LIST_KEYS, F.expr("CAST(logged_at AS DATE) AS arrival_day"))
        .count()
    )
    date_window = Window.partitionBy("date")
    cumulative_share = F.sum("row_count").over(
        date_window.orderBy("delay_days")
    ) / F.sum("row_count").over(date_window)
    return (
        filter_active_advertisers(parse_grouped_dates(advertiser_counts), advertisers)
        .groupBy("date", F.expr("datediff(arrival_day, date) AS delay_days"))
        .agg(F.expr("sum(count) AS row_count"))
        .withColumn("complete_share", cumulative_share)
    )


def compute_advertiser_coverage(logs: EventLogs, rankings: DataFrame) -> DataFrame:
    """Count log and serving table rows for every advertiser id found in any source."""
    sources = {
        "ads": logs.ads_views,
        "views": logs.product_views,
        "published": rankings,
    }
    tagged_sources = [
        parse_dates(df).selectExpr("advertiser_id", "date", f"'{name}' AS source")
        for name, df in sources.items()
    ]
    active_advertisers = logs.advertisers.selectExpr(
        "advertiser_id", "'list' AS source"
    )
    return (
        union_all([*tagged_sources, active_advertisers])
        .filter(is_non_empty("advertiser_id"))
        .groupBy("advertiser_id")
        .agg(
            F.expr("bool_or(source = 'list') AS active"),
            F.expr("count_if(source = 'ads') AS ad_rows"),
            F.expr("count_if(source = 'views') AS view_rows"),
            F.expr("count_if(source = 'published') AS published_rows"),
            F.expr("max(IF(source != 'published', date, NULL)) AS last_event_date"),
            F.expr("max(IF(source = 'published', date, NULL)) AS last_published_date"),
        )
    )


def find_excess_clicks(ad_counts: DataFrame) -> DataFrame:
    """The cells with more clicks than impressions, which the ranking drops or puts on top.

    ``previous_impressions`` shows whether the impressions merely fell on the day before, and
    ``click_share`` how much of the advertiser's day is affected.
    """
    counts = materialize(ad_counts)
    previous_day_counts = counts.filter("impressions > 0").selectExpr(
        "date + 1 AS date", *PRODUCT_KEYS, "impressions AS previous_impressions"
    )
    click_totals = counts.groupBy(*LIST_KEYS).agg(F.expr("sum(clicks) AS all_clicks"))
    excess_clicks = counts.filter("clicks > impressions").join(
        previous_day_counts, DAILY_PRODUCT_KEYS, "left"
    )
    return join_summary(excess_clicks, click_totals, LIST_KEYS).selectExpr(
        *DAILY_PRODUCT_KEYS,
        "impressions",
        "clicks",
        "IF(impressions = 0, 'no_impressions', 'ctr_above_one') AS finding",
        "coalesce(previous_impressions, 0) AS previous_impressions",
        "clicks / all_clicks AS click_share",
    )


def audit_rankings(
    rankings: DataFrame, advertisers: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return one row per stored ranking and violated rule, grouping by the unparsed date string."""
    is_invalid_metric = finite_or_null(metric()).isNull() | F.expr(
        "coalesce(ctr < 0, views <= 0)"
    )
    ranking_stats = (
        rankings.groupBy(*MODEL_DAILY_PRODUCT_KEYS)
        .agg(
            F.expr("count(*) AS copies"),
            F.bool_or(is_invalid_metric).alias("bad_metric"),
        )
        .groupBy(*MODEL_LIST_KEYS)
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr(
                "bool_or(copies > 1 AND product_id IS NOT NULL) AS repeated_product"
            ),
            F.bool_or(~has_ids()).alias("missing_id"),
            F.expr("bool_or(bad_metric) AS bad_metric"),
        )
    )
    rules = {
        "too_long": F.col("row_count") > k,
        "repeated_product": F.col("repeated_product"),
        "missing_id": F.col("missing_id"),
        "bad_metric": F.col("bad_metric"),
        BAD_DATE: parse_day(F.col("date")).isNull(),
        "inactive_advertiser": F.expr("advertiser_id IS NOT NULL AND NOT listed"),
    }
    findings = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        with_listed_flag(ranking_stats, advertisers)
        .select(*MODEL_LIST_KEYS, F.explode(findings).alias("finding"), "row_count")
        .filter("finding IS NOT NULL")
    )


def reconcile(
    expected: DataFrame, stored: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compare recomputed and stored rankings, labelling each row missing, extra, match or differs."""
    metric_dfs = [
        expected.select(*MODEL_DAILY_PRODUCT_KEYS, metric().alias("expected")),
        filter_valid_rankings(stored).select(
            *MODEL_DAILY_PRODUCT_KEYS, metric().alias("stored")
        ),
    ]
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("expected").isNull(), "extra")
        .when(F.expr("abs(expected - stored)") <= tolerance, "match")
        .otherwise("differs")
    )
    return (
        union_all(metric_dfs)
        .groupBy(*MODEL_DAILY_PRODUCT_KEYS)
        .agg(F.expr("max(expected) AS expected"), F.expr("max(stored) AS stored"))
        .withColumn("status", status)
    )


def find_publication_gaps(rankings: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Find date ranges where an advertiser has no ranking, within the overall stored date range.

    Gaps are derived from consecutive publication dates, so no date spine is needed. A sentinel
    row one day after the overall range closes each advertiser's final gap.
    """
    publications = materialize(
        filter_valid_rankings(rankings).select(*MODEL_LIST_KEYS).distinct()
    )
    min_date, max_date = publications.agg(F.min("date"), F.max("date")).first()
    sentinel_rows = get_active_ids(advertisers).select(
        F.explode(F.lit([model.name for model in MODELS])).alias("model"),
        F.date_add(date_literal(max_date), 1).alias("date"),
        "advertiser_id",
    )
    previous_date = F.lag("date").over(
        Window.partitionBy("model", "advertiser_id").orderBy("date")
    )
    return (
        filter_active_advertisers(publications, advertisers)
        .unionByName(sentinel_rows.distinct())
        .select(
            "model",
            "advertiser_id",
            F.coalesce(F.date_add(previous_date, 1), date_literal(min_date)).alias(
                "first_date"
            ),
            F.date_sub("date", 1).alias("last_date"),
        )
        .withColumn("day_count", F.expr("datediff(last_date, first_date) + 1"))
        .filter("day_count > 0")
    )


def compute_service_levels(
    requests: DataFrame, rankings: DataFrame, advertisers: DataFrame
) -> DataFrame:
    """Count requests by outcome and compute availability for each day and endpoint.

    A request is ``missed`` if its advertiser is active but has no rows, which publishing can fix.
    Invalid requests and unknown advertisers are client errors and do not count against
    ``availability``.
    """
    supported_requests = requests.filter(F.col("endpoint").isin(*ENDPOINTS))
    request_day = F.col("requested_at").cast("date").alias("request_day")
    outcomes = with_request_outcomes(supported_requests, rankings).groupBy(
        request_day, "endpoint", "advertiser_id", "status"
    )
    outcome_conditions = {
        "answered": "status = 200",
        "invalid": "status = 400",
        "unknown_advertiser": "status = 404 AND NOT listed",
        "missed": "status = 404 AND listed",
    }
    return (
        with_listed_flag(outcomes.count(), advertisers)
        .groupBy("request_day", "endpoint")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in outcome_conditions.items()
            )
        )
        .withColumn("availability", F.expr("try_divide(answered, answered + missed)"))
    )
