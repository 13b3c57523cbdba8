"""Predict each product's daily click-through rate (CTR) from its history on prior days."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adrank.learning.regression import RegressionSpec
from adrank.operators.counts import TRAFFIC_COLUMNS, cap_clicks, sum_columns
from adrank.operators.skew import join_summary, window_by
from adrank.runtime import materialize
from adrank.schemas import DAILY_PRODUCT_KEYS, LIST_KEYS, PRODUCT_KEYS


def _smoothed_log_odds_sql(prefix: str, prior_rate: str, prior_weight: int) -> str:
    """Return SQL for historical click log odds, smoothed with pseudo-counts at the prior rate."""
    clicks = f"{prefix}_clicks + {prior_weight} * {prior_rate}"
    non_clicks = (
        f"{prefix}_impressions - {prefix}_clicks + {prior_weight} * (1 - {prior_rate})"
    )
    return f"ln(({clicks}) / ({non_clicks}))"


_ADVERTISER_CTR_SQL = (
    "((advertiser_clicks + 50 * base_rate) / (advertiser_impressions + 50))"
)

# Include product CTR with both weak and strong smoothing so the model can learn how much to shrink.
CTR_MODEL = RegressionSpec(
    name="next_day_ctr",
    family="binomial",
    features={
        "advertiser_odds": _smoothed_log_odds_sql("advertiser", "base_rate", 50),
        "product_odds": _smoothed_log_odds_sql("product", _ADVERTISER_CTR_SQL, 15),
        "steady_product_odds": _smoothed_log_odds_sql(
            "product", _ADVERTISER_CTR_SQL, 100
        ),
        "exposure": "log1p(product_impressions)",
        "interest": "log1p(product_views)",
        "weekend": "int(weekday(date) >= 5)",
    },
    label="clicks / impressions",
    weight="impressions",
)


def predict_ctr(
    traffic: DataFrame, start_date: date, end_date: date, model_dir: str
) -> DataFrame:
    """Train on days before ``start_date``, save the model, and score ``start_date`` to ``end_date``.

    Every product-day with impressions gets a ``predicted_ctr`` that depends only on earlier days,
    plus the overall training CTR as ``base_rate`` for comparison.
    """
    examples = materialize(
        _with_history(cap_clicks(traffic).filter(F.col("date") <= end_date))
    )
    is_training = F.col("date") < start_date
    overall_ctr = examples.filter(is_training).selectExpr(
        "try_divide(sum(clicks), sum(impressions))"
    )
    base_rate = min(max(overall_ctr.first()[0] or 0.0, 1e-6), 1 - 1e-6)
    examples = examples.withColumn("base_rate", F.lit(base_rate))
    CTR_MODEL.fit(examples.filter(is_training), model_dir)
    predicted_ctr = CTR_MODEL.prediction(model_dir).alias("predicted_ctr")
    return examples.filter(~is_training).select(
        *DAILY_PRODUCT_KEYS, "impressions", "clicks", predicted_ctr, "base_rate"
    )


def compute_log_losses(predictions: DataFrame) -> DataFrame:
    """Return one row with the per-impression log loss of the model and the constant baseline."""

    def log_loss_sql(rate_col: str) -> str:
        log_likelihood = f"sum(clicks * ln({rate_col}) + (impressions - clicks) * log1p(-{rate_col}))"
        return f"-{log_likelihood} / sum(impressions)"

    return predictions.selectExpr(
        f"{log_loss_sql('predicted_ctr')} AS model_log_loss",
        f"{log_loss_sql('base_rate')} AS constant_log_loss",
    )


def _with_history(traffic: DataFrame) -> DataFrame:
    """Return rows with impressions, adding product and advertiser totals over all prior days."""

    def sum_prior_days(name: str, window: WindowSpec) -> Column:
        preceding_rows = window.orderBy("date").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.coalesce(F.sum(name).over(preceding_rows), F.lit(0))

    traffic = materialize(traffic)
    product_window = window_by(*PRODUCT_KEYS)
    advertiser_window = window_by("advertiser_id")
    count_cols = ("impressions", "clicks")
    advertiser_history = (
        traffic.groupBy(*LIST_KEYS)
        .agg(*sum_columns(*count_cols))
        .select(
            *LIST_KEYS,
            *(
                sum_prior_days(name, advertiser_window).alias(f"advertiser_{name}")
                for name in count_cols
            ),
        )
    )
    product_history = traffic.withColumns(
        {
            f"product_{name}": sum_prior_days(name, product_window)
            for name in TRAFFIC_COLUMNS
        }
    )
    return join_summary(
        product_history.filter("impressions > 0"), advertiser_history, LIST_KEYS
    )
