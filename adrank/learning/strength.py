"""Estimate a Bradley-Terry strength per product from each advertiser's daily view rankings.

Each pair of products in a ranking counts as a match, won by the product with more views. Each
product also gets one tie against a dummy of strength 1, which keeps all strengths finite. The
updates follow Hunter, "MM algorithms for generalized Bradley-Terry models" (2004).

Pairs are never materialized. Points are derived from ranks, and the sums of 1 / (a + b) over a
ranking use the identity 1/x = integral of exp(-x t) dt, evaluated to 14 digits with a few dozen
quadrature nodes t. Since exp(-(a + b) t) equals exp(-a t) exp(-b t), the sum over all b is
computed once per ranking and node.
"""

import math
import sys
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.models import TOP_VIEWS
from adrank.operators.rankings import deduplicate_rankings, filter_by_model
from adrank.operators.skew import join_summary, window_by, with_group_totals
from adrank.runtime import iterate_with_checkpoints, materialize, scratch_scope
from adrank.schemas import LIST_KEYS, PRODUCT_KEYS

# Target number of ranking entries per block, and the most that one advertiser may contribute.
BLOCK_ENTRIES = 200_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_consensus_strength(rankings: DataFrame, iterations: int = 20) -> DataFrame:
    """Return each product's ``match_count``, ``points`` and fitted ``strength`` (initialised to 1).

    Advertisers are independent, so they are hash-partitioned into blocks once and each block is
    fitted locally. Advertisers too large for a block use two aggregations and a join per iteration
    instead, so neither a ranking nor an advertiser has to fit in one task.
    """
    with scratch_scope(rankings.sparkSession) as persist_result:
        match_stats = materialize(
            _compute_match_stats(rankings).withColumn("strength", F.lit(1.0))
        )
        entry_count = F.expr("sum(size(days)) AS entries")
        with_counts = materialize(
            with_group_totals(match_stats, ["advertiser_id"], entry_count)
        )
        fits_in_block = F.col("entries") <= BLOCK_ENTRIES
        strengths = _fit_in_blocks(
            with_counts.where(fits_in_block).drop("entries"), iterations
        )
        oversized = with_counts.where(~fits_in_block).drop("entries")
        if not oversized.isEmpty():
            final_state = next(
                islice(
                    iterate_with_checkpoints(oversized, _update_strengths),
                    iterations,
                    None,
                )
            )
            strengths = strengths.unionByName(final_state.drop("days"))
        return persist_result(strengths)


def _fit_in_blocks(products: DataFrame, iterations: int) -> DataFrame:
    """Hash-partition by advertiser and run all iterations in one pandas UDF call per block."""

    def fit_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        product_idx = np.repeat(np.arange(len(block_pdf)), block_pdf["days"].map(len))
        day_idx, unique_days = pd.factorize(np.concatenate(block_pdf["days"].to_list()))
        advertiser_idx = np.unique(
            block_pdf["advertiser_id"].to_numpy(), return_inverse=True
        )[1]
        ranking_idx = pd.factorize(
            advertiser_idx[product_idx] * len(unique_days) + day_idx
        )[0]
        points = block_pdf["points"].to_numpy()
        strength = block_pdf["strength"].to_numpy()
        for _ in range(iterations):
            pairwise_sums = -1 / (2 * strength[product_idx])
            for node, weight in zip(
                *_quadrature(2 * strength.min(), 2 * strength.max())
            ):
                decay = np.exp(-node * strength)[product_idx]
                pairwise_sums += (weight * np.bincount(ranking_idx, decay))[
                    ranking_idx
                ] * decay
            strength = points / (
                np.bincount(product_idx, pairwise_sums) + 1 / (strength + 1)
            )
        return block_pdf.drop(columns=["block", "days"]).assign(strength=strength)

    num_blocks = (
        products.selectExpr("sum(size(days))").first()[0] or 0
    ) // BLOCK_ENTRIES + 1
    blocks = products.withColumn(
        "block", F.pmod(F.xxhash64("advertiser_id"), F.lit(num_blocks))
    )
    groups = blocks.repartition(num_blocks, "block").groupBy("block")
    return groups.applyInPandas(fit_block, products.drop("days").schema)


def _compute_match_stats(rankings: DataFrame) -> DataFrame:
    """Return each product's match count, points and the ``days`` on which it is ranked.

    The window runs over a ranking's distinct view counts, which are few even for long rankings.
    """
    entries = deduplicate_rankings(filter_by_model(rankings, TOP_VIEWS))
    ranking_window = window_by(*LIST_KEYS)
    cumulative_count = F.sum("tied").over(ranking_window.orderBy("views"))
    tie_groups = (
        entries.groupBy(*LIST_KEYS, "views")
        .agg(F.expr("count(*) AS tied"))
        .withColumn("matches", F.sum("tied").over(ranking_window) - 1)
        .withColumn("points", cumulative_count - (F.col("tied") + 1) / 2)
    )
    return (
        join_summary(entries, tie_groups, [*LIST_KEYS, "views"])
        .groupBy(*PRODUCT_KEYS)
        .agg(
            F.expr("sum(matches) + 1 AS match_count"),
            F.expr("sum(points) + 0.5D AS points"),
            F.expr("collect_list(unix_date(date)) AS days"),
        )
    )


def _update_strengths(products: DataFrame) -> DataFrame:
    """Run one MM iteration, deriving pairwise sums from one aggregate per ranking and node."""
    min_strength, max_strength = products.agg(
        F.min("strength"), F.max("strength")
    ).first()
    if min_strength is None:
        return products
    # Round the bounds to powers of 100 so they rarely change and Spark can reuse generated code.
    low = math.floor(math.log(2 * min_strength, 100))
    high = math.ceil(math.log(2 * max_strength, 100))
    nodes, weights = _quadrature(100.0**low, 100.0**high)
    decays = [f"exp({-node}D * strength)" for node in nodes]
    terms = ", ".join(
        f"{weight}D * sum({decay})" for weight, decay in zip(weights, decays)
    )
    # Unroll the sum to enable codegen. Spark would interpret a higher-order array aggregate.
    sum_with_self = " + ".join(
        f"terms[{i}] * {decay}" for i, decay in enumerate(decays)
    )
    entries = products.withColumn("day", F.explode("days")).drop("days")
    return (
        with_group_totals(
            entries, ["advertiser_id", "day"], F.expr(f"array({terms}) AS terms")
        )
        .withColumn("opposed", F.expr(f"{sum_with_self} - 1 / (2 * strength)"))
        .groupBy(*PRODUCT_KEYS, "match_count", "points", "strength")
        .agg(F.expr("collect_list(day) AS days"), F.expr("sum(opposed) AS opposed"))
        .withColumn("strength", F.expr("points / (opposed + 1 / (strength + 1))"))
        .drop("opposed")
    )


def _quadrature(x_min: float, x_max: float) -> tuple[np.ndarray, np.ndarray]:
    """Return nodes t and weights w such that 1/x = sum(w exp(-x t)) for x in ``[x_min, x_max]``.

    This is the trapezoidal rule after the substitution t = exp(u - exp(-u)), under which the
    integrand vanishes doubly exponentially at both ends.
    """
    step = 0.25
    u = np.arange(-3.75, 3.75 + np.log(x_max / x_min), step)
    nodes = np.exp(u - np.exp(-u)) / x_max
    return nodes, step * nodes * (1 + np.exp(-u))
