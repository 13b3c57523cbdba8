"""Scores computed from event counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def click_through_rate(
    clicks_col: str = "clicks", impressions_col: str = "impressions"
) -> Column:
    """Compute CTR, or 0 if there are no impressions. Missing impressions can push it above 1."""
    return F.expr(f"IF({impressions_col} > 0, {clicks_col} / {impressions_col}, 0D)")


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Compute the lower bound of the Wilson score interval. Requires at least one trial.

    The standard formula is multiplied through by its conjugate to avoid catastrophic cancellation,
    so the bound is exactly 0 when there are no successes.
    """
    margin = z * F.sqrt(z * z + 4.0 * successes * (trials - successes) / trials)
    return 2.0 * successes * successes / (trials * (2.0 * successes + z * z + margin))


def round_score(score: Column, decimals: int) -> Column:
    """Round off floating-point noise. Much faster than ``round``, which converts via strings."""
    return F.rint(score * 10.0**decimals) / 10.0**decimals


def decay_weight(age_days: Column, half_life_days: float) -> Column:
    """Compute an exponential decay weight that starts at 1 and halves every ``half_life_days``."""
    return F.pow(0.5, age_days / half_life_days)
