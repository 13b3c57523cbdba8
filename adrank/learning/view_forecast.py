"""Forecast each product's daily views over a multi-day horizon."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.dates import is_date_in, date_array
from adrank.learning.regression import RegressionSpec
from adrank.operators.counts import colocate_by_product
from adrank.runtime import materialize
from adrank.schemas import DAILY_PRODUCT_KEYS, PRODUCT_KEYS
from adrank.sources.parquet import collect_distinct_dates

HORIZON_DAYS = 7
# Daily decay factors for the levels, which are exponentially weighted means of ln(1 + views).
_DECAY_FACTORS = {"recent": 0.5, "weekly": 0.8, "steady": 0.95}

VIEWS_MODEL = RegressionSpec(
    name="view_forecast",
    family="gaussian",
    features={
        **{f"{level}_level": level for level in _DECAY_FACTORS},
        "low_level": "least(steady, 1)",
        "novelty": "1 / days_known",
        "novel_level": "steady / days_known",
        "silence": "log1p(least(days_silent, 7))",
        "silent_level": "steady * log1p(least(days_silent, 7))",
        "weekend_level": "steady * int(weekday(date) >= 5)",
    },
    label="log1p(views)",
)


def forecast_views(
    view_counts: DataFrame,
    origin: date,
    model_dir: str,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast views after ``origin`` for every product seen by then, using only data up to it.

    Training uses each earlier date in the log as a rolling origin, keeping only target dates
    observed by ``origin``. The model is saved and reloaded for scoring. Each row has the
    ``forecast``, the actual ``views`` and ``origin_views`` as a naive last-value baseline.
    """
    counts = materialize(
        view_counts.filter(F.col("date") <= origin + timedelta(days=horizon_days))
    )
    observed_dates = {day for day in collect_distinct_dates(counts) if day <= origin}
    training_df = _build_examples(
        counts, observed_dates - {origin}, horizon_days
    ).filter(is_date_in(observed_dates))
    VIEWS_MODEL.fit(training_df, model_dir)
    forecast = F.expm1(F.greatest(VIEWS_MODEL.prediction(model_dir), F.lit(0.0)))
    examples = _build_examples(counts, {origin}, horizon_days)
    return examples.select(
        *DAILY_PRODUCT_KEYS, "views", forecast.alias("forecast"), "origin_views"
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the root mean squared log error (RMSLE) of the model and two baselines."""
    predictions = {
        "model_error": "forecast",
        "zero_error": "0",
        "repeat_error": "origin_views",
    }
    return forecasts.selectExpr(
        *(
            f"sqrt(avg(pow(log1p({prediction}) - log1p(views), 2))) AS {name}"
            for name, prediction in predictions.items()
        )
    )


def _build_examples(
    counts: DataFrame, origins: set[date], horizon_days: int
) -> DataFrame:
    """Return history features and target views per origin, product seen by then, and horizon day.

    Targets and features come from the same aggregation, so the exploded examples need no shuffle.
    """
    # Average over all days since the product's first view, including days with no views.
    levels = [
        F.expr(
            f"sum(log1p(views) * pow({decay}, age)) * (1 - {decay}) / (1 - pow({decay}, max(age) + 1))"
        ).alias(level)
        for level, decay in _DECAY_FACTORS.items()
    ]
    future_views = [
        F.expr(f"sum(IF(ahead = {day + 1}, views, 0))") for day in range(horizon_days)
    ]
    return (
        colocate_by_product(counts, len(origins))
        .withColumn("origin", F.explode(date_array(origins)))
        .withColumn("ahead", F.datediff("date", "origin"))
        .filter(f"ahead <= {horizon_days}")
        # Days after the origin get a null age so they do not leak into the history features.
        .withColumn("age", F.expr("IF(ahead <= 0, -ahead, NULL)"))
        .groupBy(*PRODUCT_KEYS, "origin")
        .agg(
            *levels,
            F.expr("max(age) + 1 AS days_known"),
            F.expr("min(age) AS days_silent"),
            F.expr("sum(IF(age = 0, views, 0)) AS origin_views"),
            F.array(*future_views).alias("coming"),
        )
        .filter("days_known IS NOT NULL")
        .select("*", F.posexplode("coming").alias("place", "views"))
        .withColumn("date", F.expr("date_add(origin, place + 1)"))
        .drop("coming", "place")
    )
