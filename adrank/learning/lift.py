"""Next-day CTR lift between the ranking models, with a bootstrap confidence interval."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.analytics.evaluation import compute_next_day_outcomes
from adrank.functions.scores import click_through_rate
from adrank.models import LIST_LENGTH, MODELS
from adrank.operators.counts import sum_columns
from adrank.runtime import materialize

_MEASURES = ("clicks", "impressions")
_TOTAL_COLUMNS = [
    f"{model.name}_{measure}" for model in MODELS for measure in _MEASURES
]
_ADVERTISERS_PER_TASK = 50_000


def bootstrap_lift_interval(
    traffic: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 4000,
    seed: int = 0,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return one row with each model's pooled next-day CTR, the lift and its percentile interval.

    Lift is the difference between the two CTRs. Resampling is done at the advertiser level because
    an advertiser's days are not independent.
    """
    total_exprs = [
        F.expr(
            f"sum(IF(model = '{model.name}', next_{measure}, 0)) AS {model.name}_{measure}"
        )
        for model in MODELS
        for measure in _MEASURES
    ]
    advertiser_totals = materialize(
        compute_next_day_outcomes(traffic, k).groupBy("advertiser_id").agg(*total_exprs)
    )
    observed = advertiser_totals.select(
        F.lit(None).cast("long").alias("resample"), *_TOTAL_COLUMNS
    )
    rates = {
        f"{model.name}_rate": click_through_rate(
            f"{model.name}_clicks", f"{model.name}_impressions"
        )
        for model in MODELS
    }
    samples = (
        observed.unionByName(
            _compute_bootstrap_totals(advertiser_totals, num_resamples, seed)
        )
        .groupBy("resample")
        .agg(*sum_columns(*_TOTAL_COLUMNS))
        .withColumns(rates)
        .withColumn("lift", F.expr("topctr_rate - topviews_rate"))
    )
    tail_prob = (1 - confidence) / 2
    result_exprs = {
        name: f"max({name}) FILTER (WHERE resample IS NULL)"
        for name in [*rates, "lift"]
    }
    for name, quantile in {"lift_low": tail_prob, "lift_high": 1 - tail_prob}.items():
        result_exprs[name] = (
            f"percentile(lift, {quantile}) FILTER (WHERE resample IS NOT NULL)"
        )
    return samples.selectExpr(
        *(f"nvl({sql}, 0D) AS {name}" for name, sql in result_exprs.items())
    )


def _compute_bootstrap_totals(
    advertiser_totals: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Return partial totals per resample and block, drawing n of n advertisers with replacement.

    Advertisers are hashed into blocks of bounded size. Every task uses the seed to derive the same
    allocation of each resample's n draws across blocks, then samples within its own block.
    """
    num_advertisers = advertiser_totals.count()
    num_blocks = max(math.ceil(num_advertisers / _ADVERTISERS_PER_TASK), 8)
    blocks = advertiser_totals.withColumn(
        "block", F.pmod(F.xxhash64("advertiser_id"), num_blocks)
    )
    block_sizes = dict(blocks.groupBy("block").count().collect())
    block_probs = [
        block_sizes.get(block, 0) / max(num_advertisers, 1)
        for block in range(num_blocks)
    ]

    def resample_block(key: tuple[int], block_pdf: pd.DataFrame) -> pd.DataFrame:
        block = int(key[0])
        draw_counts = np.random.default_rng(seed).multinomial(
            num_advertisers, block_probs, num_resamples
        )[:, block]
        values = block_pdf.sort_values("advertiser_id")[_TOTAL_COLUMNS].to_numpy()
        rng = np.random.default_rng([seed, block + 1])
        totals = [
            values[rng.integers(len(values), size=size)].sum(axis=0)
            for size in draw_counts
        ]
        return pd.DataFrame(np.array(totals), columns=_TOTAL_COLUMNS).reset_index(
            names="resample"
        )

    schema = ", ".join(f"{name} long" for name in ["resample", *_TOTAL_COLUMNS])
    return blocks.groupBy("block").applyInPandas(resample_block, schema)
