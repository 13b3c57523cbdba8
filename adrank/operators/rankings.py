"""The two ranking models and operations on their combined rankings table."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.values import finite_or_null, metric
from adrank.models import LIST_LENGTH, MODELS, TOP_CTR, TOP_VIEWS, Model
from adrank.operators.counts import count_ads, count_views, with_ctr, aggregate_reports
from adrank.operators.events import EventLogs, dated
from adrank.operators.skew import top_k
from adrank.schemas import LIST_KEYS, MODEL_DAILY_PRODUCT_KEYS, MODEL_LIST_KEYS


def count_events(
    model: Model, events: DataFrame, advertisers: DataFrame | None = None
) -> DataFrame:
    """Aggregate a model's event log into the counts it ranks by."""
    return (count_ads if model == TOP_CTR else count_views)(events, advertisers)


def rank_counts(model: Model, counts: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` products per advertiser and date, with their ``list_rank``.

    Ranking by click-through rate requires at least one impression. Clicks are not required, so
    products that score 0 can fill the remaining positions.
    """
    scores = with_ctr(counts) if model == TOP_CTR else counts.filter("views > 0")
    return top_k(scores, LIST_KEYS, model.metric, k)


def rank_events(
    model: Model,
    events: DataFrame,
    advertisers: DataFrame | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Aggregate and rank a model's event log for any number of dates in one pass."""
    return rank_counts(model, count_events(model, events, advertisers), k)


def rank_ctr_from_counts(
    impressions: DataFrame,
    clicks: DataFrame,
    advertisers: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Rank by click-through rate from pre-aggregated impression and click counts."""
    return rank_counts(TOP_CTR, aggregate_reports(impressions, clicks, advertisers), k)


def rank_logs(logs: EventLogs, k: int = LIST_LENGTH) -> DataFrame:
    """Compute both models' rankings for every date and active advertiser."""
    rankings_by_model = {
        m: rank_events(m, logs.log(m.log), logs.advertisers, k) for m in MODELS
    }
    return union_rankings(rankings_by_model).drop("impressions", "clicks")


def rank_traffic(traffic: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Compute both models' rankings in one pass over the combined counts of both logs.

    Ranked rows keep their input columns and gain ``model``, ``score`` and ``list_rank``.
    """
    score_exprs = {
        TOP_CTR.name: F.expr("try_divide(clicks, impressions)"),
        TOP_VIEWS.name: F.expr("double(nullif(views, 0))"),
    }
    scores = traffic.withColumns(score_exprs).unpivot(
        traffic.columns, list(score_exprs), "model", "score"
    )
    return top_k(scores.filter("score IS NOT NULL"), MODEL_LIST_KEYS, "score", k)


def label(ranking: DataFrame, model: Model) -> DataFrame:
    """Add the model name and a null column for the other model's metric."""
    null_metrics = {
        m.metric: F.lit(None).cast(m.metric_type) for m in MODELS if m != model
    }
    return ranking.withColumns({"model": F.lit(model.name), **null_metrics})


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def union_rankings(rankings_by_model: Mapping[Model, DataFrame]) -> DataFrame:
    """Union the rankings of several models, labelling each row with its model."""
    return union_all(
        label(ranking, model) for model, ranking in rankings_by_model.items()
    )


def filter_by_model(rankings: DataFrame, model: Model) -> DataFrame:
    """Filter rankings to one model. Spark prunes the other model's union branch from the plan."""
    return rankings.filter(f"model = '{model.name}'")


def filter_finite_metrics(rankings: DataFrame) -> DataFrame:
    """Keep ranking rows whose metric is a finite number."""
    return rankings.filter(finite_or_null(metric()).isNotNull())


def filter_valid_rankings(rankings: DataFrame) -> DataFrame:
    """Keep rows with non-null advertiser and product ids, a finite metric and a valid date."""
    return dated(filter_finite_metrics(rankings)).filter(
        "advertiser_id IS NOT NULL AND product_id IS NOT NULL"
    )


def deduplicate_rankings(rankings: DataFrame) -> DataFrame:
    """Deduplicate valid rows per list and product, keeping the max metric and counting ``copies``."""
    return (
        filter_valid_rankings(rankings)
        .groupBy(*MODEL_DAILY_PRODUCT_KEYS)
        .agg(
            F.expr("max(ctr) AS ctr"),
            F.expr("max(views) AS views"),
            F.expr("count(*) AS copies"),
        )
    )
