"""Empirical Bayes prior estimation and smoothing for click-through rates."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.operators.counts import cap_clicks, sum_columns
from adrank.runtime import materialize
from adrank.schemas import PRODUCT_KEYS

PARAMETER_RANGE = (0.001, 10_000.0)
_GRID_POINTS = 15
_MAX_NEWTON_STEPS = 200


class BetaPrior(NamedTuple):
    """A beta prior with pseudo-counts of ``alpha`` clicks and ``beta`` unclicked impressions."""

    alpha: float
    beta: float


def smoothed_ctr(ad_counts: DataFrame) -> DataFrame:
    """Return each product's smoothed CTR over all days. Fewer impressions mean more shrinkage."""
    totals = ad_counts.groupBy(*PRODUCT_KEYS).agg(*sum_columns("impressions", "clicks"))
    products = materialize(cap_clicks(totals).where("impressions > 0"))
    prior = fit_prior(products)
    prior_cols = {"prior_alpha": F.lit(prior.alpha), "prior_beta": F.lit(prior.beta)}
    posterior_mean = F.expr(
        "(clicks + prior_alpha) / (impressions + prior_alpha + prior_beta)"
    )
    return products.withColumns(prior_cols).withColumn("smoothed_ctr", posterior_mean)


def fit_prior(trials: DataFrame) -> BetaPrior:
    """Maximise the beta-binomial likelihood of ``clicks`` out of ``impressions``.

    The likelihood depends only on three histograms, which Spark builds in one pass. Counts that
    sum to n have fewer than sqrt(2n) + 1 distinct values, so the histograms are safe to collect.
    """
    counts_sql = "array(clicks, impressions - clicks, impressions)"
    histogram_pdf = (
        trials.selectExpr(f"posexplode({counts_sql}) AS (part, value)")
        .groupBy("part", "value")
        .count()
        .toPandas()
        .sort_values(["part", "value"])
    )
    histograms = [histogram_pdf[histogram_pdf["part"] == part] for part in range(3)]
    return _maximise_likelihood(
        *(
            _Histogram(h["value"].to_numpy(float), h["count"].to_numpy(float))
            for h in histograms
        )
    )


class _Histogram(NamedTuple):
    values: np.ndarray
    weights: np.ndarray

    def log_rising(self, x: float) -> np.ndarray:
        """Return the weighted sum of lgamma(x + value) - lgamma(x) and its first two derivatives."""
        terms = _log_gamma(np.append(self.values, 0.0) + x)
        return (terms[:, :-1] - terms[:, -1:]) @ self.weights


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Return log-gamma (up to a constant) and its first two derivatives.

    Uses Stirling's series evaluated at x + 24.
    """
    recurrence_terms = x + np.arange(24.0)[:, None]
    y = x + 24.0
    r = 1.0 / y
    return np.array(
        [
            (y - 0.5) * np.log(y)
            - y
            + r / 12
            - r**3 / 360
            + r**5 / 1260
            - np.log(recurrence_terms).sum(0),
            np.log(y)
            - r / 2
            - r**2 / 12
            + r**4 / 120
            - r**6 / 252
            - (1 / recurrence_terms).sum(0),
            r
            + r**2 / 2
            + r**3 / 6
            - r**5 / 30
            + r**7 / 42
            + (1 / recurrence_terms**2).sum(0),
        ]
    )


def _maximise_likelihood(
    clicks: _Histogram, non_clicks: _Histogram, impressions: _Histogram
) -> BetaPrior:
    """Run projected Newton ascent on the log parameters, initialised by grid search."""
    low, high = map(math.log, PARAMETER_RANGE)

    def log_likelihood(log_params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        params = np.exp(log_params)
        outcome_terms = np.array(
            [clicks.log_rising(params[0]), non_clicks.log_rising(params[1])]
        )
        total_terms = impressions.log_rising(params.sum())
        gradient = params * (outcome_terms[:, 1] - total_terms[1])
        hessian = np.outer(params, params) * (
            np.diag(outcome_terms[:, 2]) - total_terms[2]
        ) + np.diag(gradient)
        return outcome_terms[:, 0].sum() - total_terms[0], gradient, hessian

    grid = np.linspace(low, high, _GRID_POINTS)
    log_params = max(
        (np.array([a, b]) for a in grid for b in grid),
        key=lambda p: log_likelihood(p)[0],
    )
    for _ in range(_MAX_NEWTON_STEPS):
        value, gradient, hessian = log_likelihood(log_params)
        is_free = np.where(gradient > 0, log_params < high, log_params > low)
        eigenvalues, eigenvectors = np.linalg.eigh(hessian[np.ix_(is_free, is_free)])
        step = np.zeros(2)
        # Absolute eigenvalues give an ascent direction even where the objective is not concave.
        step[is_free] = eigenvectors @ (
            gradient[is_free] @ eigenvectors / (np.abs(eigenvalues) + 1e-12)
        )
        candidates = (
            np.clip(log_params + step / 2**halving, low, high) for halving in range(40)
        )
        accepted = next(
            (
                candidate
                for candidate in candidates
                if log_likelihood(candidate)[0] > value
            ),
            None,
        )
        if accepted is None:
            break
        log_params = accepted
    return BetaPrior(*np.clip(np.exp(log_params), *PARAMETER_RANGE).tolist())
