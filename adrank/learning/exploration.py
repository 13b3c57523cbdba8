"""Daily rankings that use Thompson sampling to explore products with few impressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions import draws
from adrank.learning.prior import BetaPrior, fit_prior
from adrank.models import LIST_LENGTH
from adrank.operators.counts import cap_clicks
from adrank.operators.skew import top_k
from adrank.runtime import materialize
from adrank.schemas import DAILY_PRODUCT_KEYS, LIST_KEYS


def rank_by_thompson_sampling(
    ad_counts: DataFrame,
    seed: int = 0,
    prior: BetaPrior | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Rank each day's products by one sample from their posterior CTR distribution.

    A product ranks first with its posterior probability of being the best. Products with few
    impressions have wide posteriors, which drives exploration. If ``prior`` is omitted, it is
    fitted to all rows with impressions. Results are deterministic for a given ``seed``.
    """
    daily_counts = ad_counts.filter("impressions > 0")
    if prior is None:
        daily_counts = materialize(daily_counts)
        prior = fit_prior(cap_clicks(daily_counts))
    capped_clicks = F.least("clicks", "impressions")
    posteriors = daily_counts.withColumns(
        {
            "key": F.xxhash64(F.lit(seed), *DAILY_PRODUCT_KEYS),
            "alpha": capped_clicks + prior.alpha,
            "beta": F.col("impressions") - capped_clicks + prior.beta,
        }
    )
    samples = posteriors.select(
        *daily_counts.columns,
        F.expr("alpha / (alpha + beta) AS posterior_ctr"),
        draws.beta(F.col("key"), F.col("alpha"), F.col("beta")).alias("sampled_ctr"),
    )
    return top_k(samples, LIST_KEYS, "sampled_ctr", k)
