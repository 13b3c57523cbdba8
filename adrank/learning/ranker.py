"""A third ranking model, trained on the ad and view logs, that ranks by predicted clicks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.scores import round_score
from adrank.learning.regression import RegressionSpec
from adrank.models import LIST_LENGTH
from adrank.operators.counts import TRAFFIC_COLUMNS, colocate_by_product
from adrank.operators.skew import top_k
from adrank.runtime import materialize
from adrank.schemas import LIST_KEYS, PRODUCT_KEYS

# Daily decay factors for the two exponentially weighted sums of each count.
_DECAY_FACTORS = {"recent": 0.5, "steady": 0.9}
_HISTORY_AGGREGATES = {
    f"{timescale}_{column}": f"sum({column} * {timescale})"
    for timescale in _DECAY_FACTORS
    for column in TRAFFIC_COLUMNS
}

CLICKS_MODEL = RegressionSpec(
    name="expected_clicks",
    family="poisson",
    features={f"log_{name}": f"ln({name} + 0.5)" for name in _HISTORY_AGGREGATES},
    # Cap clicks so that bursts of invalid clicks do not dominate the fit.
    label="least(clicks, impressions)",
)


def rank_by_predicted_clicks(
    traffic: DataFrame,
    start_date: date,
    end_date: date,
    model_dir: str,
    history_days: int = 14,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Rank the products seen in the ``history_days`` before each day by their expected clicks.

    The model is trained on all days before ``start_date``, saved, and reloaded for scoring.
    The ``clicks`` column holds the observed outcome and does not affect that row's ``score``.
    """
    candidates = materialize(_build_candidates(traffic, end_date, history_days))
    CLICKS_MODEL.fit(candidates.filter(F.col("date") < start_date), model_dir)
    # Round so that identical histories tie regardless of floating-point summation order.
    score = round_score(CLICKS_MODEL.prediction(model_dir), 9)
    scored = candidates.filter(F.col("date") >= start_date).withColumn("score", score)
    candidate_counts = scored.groupBy(*LIST_KEYS).agg(
        F.expr("count(*) AS candidate_count")
    )
    return (
        top_k(scored, LIST_KEYS, "score", k)
        .join(candidate_counts, LIST_KEYS)
        .select(
            *LIST_KEYS, "list_rank", "product_id", "score", "clicks", "candidate_count"
        )
    )


def _build_candidates(
    traffic: DataFrame, end_date: date, history_days: int
) -> DataFrame:
    """Return one row per day and recently seen product, with its history and that day's outcome."""
    weights = {
        timescale: F.expr(f"IF(age > 0, exp(ln({decay}) * (age - 1)), 0)")
        for timescale, decay in _DECAY_FACTORS.items()
    }
    target_dates = F.sequence(
        "date", F.least(F.date_add("date", history_days), F.lit(end_date))
    )
    return (
        colocate_by_product(
            materialize(traffic.filter(F.col("date") <= end_date)), history_days + 1
        )
        .withColumn("target", F.explode(target_dates))
        .withColumn("age", F.datediff("target", "date"))
        .withColumns(weights)
        .groupBy(F.col("target").alias("date"), *PRODUCT_KEYS)
        .agg(
            *(F.expr(sql).alias(name) for name, sql in _HISTORY_AGGREGATES.items()),
            F.expr("sum(IF(age = 0, clicks, 0)) AS clicks"),
            F.expr("sum(IF(age = 0, impressions, 0)) AS impressions"),
            F.expr("max(age) > 0 AS seen_before"),
        )
        .filter("seen_before")
        .drop("seen_before")
    )
