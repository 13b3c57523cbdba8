"""Deterministic random sampling, seeded by each row's ``key``.

Unlike ``rand``, samples do not depend on partitioning or row order, so task retries and reruns
produce the same values.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The acceptance rate is over 95%, so fewer than one sample in 10^10 exhausts all attempts.
_MAX_ATTEMPTS = 8


def uniform(key: Column, stream_id: int) -> Column:
    """Sample uniformly from the open interval (0, 1). Streams for the same key are independent."""
    return (F.shiftrightunsigned(F.xxhash64(key, F.lit(stream_id)), 12) + 0.5) / 2.0**52


def beta(key: Column, successes: Column, failures: Column) -> Column:
    """Sample from Beta(``successes``, ``failures``). Both shape parameters must be positive."""
    log_x = _sample_log_gamma(F.xxhash64(key, F.lit("successes")), successes)
    log_y = _sample_log_gamma(F.xxhash64(key, F.lit("failures")), failures)
    return 1.0 / (1.0 + F.exp(log_y - log_x))


def _sample_log_gamma(key: Column, shape: Column) -> Column:
    """Return the log of a gamma sample, using Marsaglia and Tsang's (2000) rejection sampling.

    Samples with shape + 1 and scales the result down, so shapes below 1 are also supported.
    """
    d = shape + 2.0 / 3.0

    def try_sample(attempt: Column) -> Column:
        seed = F.xxhash64(key, attempt)
        normal = F.sqrt(-2.0 * F.log(uniform(seed, 1))) * F.cos(
            math.tau * uniform(seed, 2)
        )
        v = F.pow(1.0 + normal / F.sqrt(9.0 * d), 3)
        is_accepted = F.log(uniform(seed, 3)) < F.pow(normal, 2) / 2.0 + d * (
            1.0 - v + F.log(v)
        )
        return F.when(is_accepted, v)

    # Higher-order functions are interpreted rather than compiled, so the first attempt, which
    # nearly always succeeds, is evaluated outside ``aggregate``.
    retry_sample = F.aggregate(
        F.sequence(F.lit(2), F.lit(_MAX_ATTEMPTS)),
        F.lit(None).cast("double"),
        lambda acc, attempt: F.coalesce(acc, try_sample(attempt)),
    )
    v = F.coalesce(try_sample(F.lit(1)), retry_sample, F.lit(1.0))
    return F.log(d * v) + F.log(uniform(key, 0)) / shape
