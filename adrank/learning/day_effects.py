"""Click-through rates adjusted for day effects."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.operators.counts import sum_columns
from adrank.runtime import cached, materialize
from adrank.schemas import PRODUCT_KEYS


def fit_day_adjusted_ctr(ad_counts: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit clicks = impressions x product CTR x day factor using alternating updates.

    Each product's daily counts (at most one entry per calendar day) are collected into one row up
    front. Each iteration is then a scan that shuffles and collects only per-day aggregates.
    """
    daily_counts = F.expr(
        "collect_list(struct(unix_date(date) AS day, impressions, clicks)) AS cells"
    )
    with_impressions = ad_counts.filter("impressions > 0")
    products = materialize(
        with_impressions.groupBy(*PRODUCT_KEYS).agg(
            *sum_columns("impressions", "clicks"), daily_counts
        )
    )
    ctr = F.expr("clicks / impressions")
    # Products without clicks always have a CTR of 0, so they do not affect the day factors.
    with cached(products.filter("clicks > 0").drop(*PRODUCT_KEYS)) as clicked_products:
        for _ in range(iterations - 1):
            ctr = _estimate_product_ctr(_estimate_day_factors(clicked_products, ctr))
    return products.withColumn("adjusted_ctr", ctr).drop("cells")


def _estimate_day_factors(products: DataFrame, ctr: Column) -> dict[int, float]:
    day_factors = (
        products.select(ctr.alias("rate"), "cells")
        .selectExpr("rate", "inline(cells)")
        .groupBy("day")
        .agg(F.expr("coalesce(try_divide(sum(clicks), sum(impressions * rate)), 0D)"))
    )
    return dict(day_factors.collect())


def _estimate_product_ctr(day_factors: dict[int, float]) -> Column:
    days_sql = f"from_json('{json.dumps(list(day_factors))}', 'array<int>')"
    values_sql = (
        f"from_json('{json.dumps(list(day_factors.values()))}', 'array<double>')"
    )
    factor_sql = f"map_from_arrays({days_sql}, {values_sql})[cell.day]"
    exposure_sql = f"aggregate(cells, 0D, (total, cell) -> total + cell.impressions * {factor_sql})"
    return F.expr(f"coalesce(try_divide(clicks, {exposure_sql}), 0D)")
