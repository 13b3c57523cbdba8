"""Score each product-day for click fraud against a fitted model of expected clicks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.functions.scores import click_through_rate
from adrank.learning.regression import RegressionSpec
from adrank.models import LIST_LENGTH
from adrank.operators.skew import join_summary, top_k, window_by
from adrank.runtime import materialize
from adrank.schemas import DAILY_PRODUCT_KEYS, LIST_KEYS, PRODUCT_KEYS

# Legitimate clicks scale with impressions at the product's baseline CTR and lead to product views.
EXPECTED_CLICKS_MODEL = RegressionSpec(
    name="normal_clicks",
    family="poisson",
    features={
        "shown": "ln(greatest(impressions, 1))",
        "never_shown": "int(impressions = 0)",
        "viewed": "ln(greatest(views, 1))",
        "never_viewed": "int(views = 0)",
        "usual": "ln(usual_rate)",
    },
    label="clicks",
)
# Number of pseudo-impressions at the advertiser's CTR used to smooth each product's CTR.
_PRIOR_WEIGHT = 30


def score_click_fraud(
    traffic: DataFrame, model_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Add ``expected_clicks`` and ``fraud_score`` to each product-day.

    The score is the number of standard deviations by which clicks exceed the expected count. Rows
    at or above ``threshold`` are flagged ``suspicious`` and use the expected count as
    ``valid_clicks``. No fraud labels are needed. Outliers relative to the baseline CTR are
    excluded from training so that fraud does not contaminate the model.
    """
    examples = materialize(_with_baseline_ctr(materialize(traffic)))
    baseline_clicks = F.expr("greatest(impressions, 1) * usual_rate")
    EXPECTED_CLICKS_MODEL.fit(
        examples.filter(
            _positive_deviance_residual(F.col("clicks"), baseline_clicks) < threshold
        ),
        model_dir,
    )
    return (
        examples.withColumn(
            "expected_clicks", EXPECTED_CLICKS_MODEL.prediction(model_dir)
        )
        .withColumn(
            "fraud_score",
            _positive_deviance_residual(F.col("clicks"), F.col("expected_clicks")),
        )
        .withColumn("suspicious", F.col("fraud_score") >= threshold)
        .withColumn(
            "valid_clicks",
            F.expr("IF(suspicious, bigint(rint(expected_clicks)), clicks)"),
        )
        .drop("usual_rate")
    )


def rank_by_fraud_filtered_ctr(
    traffic: DataFrame, model_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank each day's products by valid-click CTR so that click bursts cannot inflate a rank."""
    scored = score_click_fraud(traffic, model_dir).filter("impressions > 0")
    counts = scored.select(*DAILY_PRODUCT_KEYS, "impressions", "clicks", "valid_clicks")
    return top_k(
        counts.withColumn("ctr", click_through_rate("valid_clicks")),
        LIST_KEYS,
        "ctr",
        k,
    )


def _with_baseline_ctr(traffic: DataFrame) -> DataFrame:
    """Add each product's leave-one-day-out CTR, shrunk towards its advertiser's CTR.

    Rows with more clicks than impressions are invalid and excluded from both rates.
    """
    valid_counts = {
        f"sound_{name}": F.expr(f"IF(clicks <= impressions, {name}, 0)")
        for name in ("impressions", "clicks")
    }
    daily_counts = traffic.withColumns(valid_counts)
    advertiser_rates = daily_counts.groupBy("advertiser_id").agg(
        F.expr(
            "(sum(sound_clicks) + 1) / (sum(sound_impressions) + 2) AS advertiser_rate"
        )
    )
    product_window = window_by(*PRODUCT_KEYS)
    leave_one_out = daily_counts.withColumns(
        {name: F.sum(name).over(product_window) - F.col(name) for name in valid_counts}
    )
    smoothed_clicks = f"sound_clicks + {_PRIOR_WEIGHT} * advertiser_rate"
    baseline_ctr = (
        f"({smoothed_clicks}) / (sound_impressions + {_PRIOR_WEIGHT}) AS usual_rate"
    )
    joined = join_summary(leave_one_out, advertiser_rates, ["advertiser_id"])
    return joined.selectExpr(
        *DAILY_PRODUCT_KEYS, "impressions", "clicks", "views", baseline_ctr
    )


def _positive_deviance_residual(clicks: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual where ``clicks`` exceeds ``expected``, otherwise 0."""
    deviance = 2.0 * (clicks * F.log(clicks / expected) - (clicks - expected))
    return F.when(
        clicks > expected, F.sqrt(F.greatest(deviance, F.lit(0.0)))
    ).otherwise(0.0)
