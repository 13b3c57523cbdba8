"""Tests comparing the iterative fits with in-memory reference implementations."""

import math
from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pytest

from adrank.learning.exploration import rank_by_thompson_sampling
from adrank.learning.prior import PARAMETER_RANGE, BetaPrior, fit_prior
from adrank.learning.strength import fit_consensus_strength
from adrank.plans import learning
from adrank.plans.dataset import Dataset
from tests.comparison import fetch_sql_rows
from tests.rows import RANKINGS_SCHEMA, row_multiset, recorded_shuffles, table, viewed


def collect_by_product(df):
    return {tuple(row[:2]): tuple(row[2:]) for row in df.collect()}


def assert_close(actual, expected):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), 1e-11
    )


def log_likelihood(trials, alpha, beta):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    return sum(
        log_beta(alpha + k, beta + n - k) - log_beta(alpha, beta) for n, k in trials
    )


def assert_maximizes_likelihood(trials, alpha, beta):
    grid = product(np.geomspace(*PARAMETER_RANGE, 30), repeat=2)
    perturbations = product((0.999, 1, 1.001), repeat=2)
    neighbors = [
        np.clip([alpha * a, beta * b], *PARAMETER_RANGE) for a, b in perturbations
    ]
    max_log_likelihood = max(
        log_likelihood(trials, *point) for point in [*grid, *neighbors]
    )
    assert log_likelihood(trials, alpha, beta) >= max_log_likelihood - 1e-7


def test_smoothed_ctr_uses_maximum_likelihood_prior(spark, odd_dir):
    totals_sql = """
        SELECT advertiser_id, product_id, sum(impressions), least(sum(clicks), sum(impressions))
        FROM traffic GROUP BY ALL HAVING sum(impressions) > 0
    """
    trials = {row[:2]: row[2:] for row in fetch_sql_rows(totals_sql, odd_dir)}
    actual = collect_by_product(learning.smoothed_ctr(spark, odd_dir))
    ((a, b),) = {row[2:4] for row in actual.values()}
    assert_maximizes_likelihood(trials.values(), a, b)
    expected = {
        key: (n, k, a, b, (k + a) / (n + a + b)) for key, (n, k) in trials.items()
    }
    assert_close(actual, expected)


@pytest.mark.parametrize(
    "trials",
    [
        pytest.param([(5, 0), (9, 0)], id="no clicks"),
        pytest.param([(5, 5), (1, 1)], id="only clicks"),
        pytest.param([(100, 10)] * 9, id="equal rates"),
        pytest.param([(50, 0), (50, 50), (7, 0)], id="all or nothing"),
        pytest.param([(1, 0), (1, 1), (1, 0)], id="single impressions"),
        pytest.param(
            [(10**6, 10**5), (3, 2), (40, 1), (900, 300)], id="one huge product"
        ),
    ],
)
def test_fit_prior_maximizes_likelihood_for_extreme_counts(spark, trials):
    assert_maximizes_likelihood(
        trials, *fit_prior(table(spark, "impressions long, clicks long", trials))
    )


def test_day_adjusted_ctr_matches_ten_reference_iterations(spark, odd_dir):
    query = "SELECT date, (advertiser_id, product_id), impressions, clicks FROM scores"
    daily_counts = fetch_sql_rows(query, odd_dir)

    def refit(key_index, fixed_factors):
        clicks, exposure = Counter(), Counter()
        for row in daily_counts:
            clicks[row[key_index]] += row[3]
            exposure[row[key_index]] += row[2] * fixed_factors[row[1 - key_index]]
        return {
            key: clicks[key] / total if total else 0.0
            for key, total in exposure.items()
        }

    day_factors = defaultdict(lambda: 1.0)
    totals = defaultdict(lambda: np.zeros(2))
    for _ in range(10):
        product_ctrs = refit(1, day_factors)
        day_factors = refit(0, product_ctrs)
    for _, key, *counts in daily_counts:
        totals[key] += counts
    actual = collect_by_product(learning.day_adjusted_ctr(spark, odd_dir))
    assert_close(
        actual, {key: (*totals[key], ctr) for key, ctr in product_ctrs.items()}
    )


def reference_strengths(data_dir, iterations):
    rankings_sql = """
        SELECT list(((advertiser_id, product_id), views)) FROM entries
        WHERE model = 'topviews' GROUP BY date, advertiser_id
    """
    opponents, wins = {}, Counter()
    for (entries,) in fetch_sql_rows(rankings_sql, data_dir):
        for key, _ in entries:
            opponents.setdefault(key, ["dummy"])
        for (key, views), (other, other_views) in permutations(entries, 2):
            opponents[key].append(other)
            wins[key] += (views > other_views) + (views == other_views) / 2
    strength = dict.fromkeys([*opponents, "dummy"], 1.0)
    for _ in range(iterations):
        strength |= {
            key: (wins[key] + 0.5)
            / sum(1 / (strength[key] + strength[other]) for other in opponent_keys)
            for key, opponent_keys in opponents.items()
        }
    return {
        key: (len(opponent_keys), wins[key] + 0.5, strength[key])
        for key, opponent_keys in opponents.items()
    }


def test_strengths_match_pairwise_bradley_terry_reference(spark, odd_dir):
    actual = collect_by_product(learning.consensus_product_strength(spark, odd_dir))
    assert_close(actual, reference_strengths(odd_dir, 20))


def test_strengths_are_exact_for_large_ranking(spark):
    views = np.arange(2000) % 700
    rankings_df = table(
        spark,
        RANKINGS_SCHEMA,
        [viewed(1, "A", str(n), int(v)) for n, v in enumerate(views)],
    )
    wins = (views[:, None] > views).sum(1) + (views[:, None] == views).sum(1) / 2
    strength = np.ones(len(views))
    for _ in range(4):
        pairwise_sums = (1 / (strength[:, None] + strength)).sum(1) - 1 / (2 * strength)
        strength = wins / (pairwise_sums + 1 / (strength + 1))
    expected = {
        ("A", str(n)): (len(views), wins[n], strength[n]) for n in range(len(views))
    }
    assert_close(
        collect_by_product(fit_consensus_strength(rankings_df, iterations=4)), expected
    )


def test_strength_shuffle_count_is_independent_of_iterations(spark):
    rankings_df = table(
        spark, RANKINGS_SCHEMA, [viewed(1, "A", "p", 2), viewed(1, "A", "q", 1)]
    )
    with recorded_shuffles() as one_iteration_shuffles:
        fit_consensus_strength(rankings_df, iterations=1)
    with recorded_shuffles() as three_iteration_shuffles:
        fit_consensus_strength(rankings_df, iterations=3)
    assert len(three_iteration_shuffles) == len(one_iteration_shuffles) > 0


def test_strengths_are_unchanged_when_advertiser_exceeds_block_size(spark, monkeypatch):
    rows = [
        viewed(day, "A", str(n), n * day % 5)
        for day in (1, 2, 3)
        for n in range(day, 8)
    ]
    rankings_df = table(
        spark, RANKINGS_SCHEMA, [*rows, viewed(1, "B", "p", 2), viewed(1, "B", "q", 1)]
    )
    expected = collect_by_product(fit_consensus_strength(rankings_df))
    monkeypatch.setattr("adrank.learning.strength.BLOCK_ENTRIES", 5)
    assert_close(collect_by_product(fit_consensus_strength(rankings_df)), expected)


def test_lift_interval_approximates_reference_bootstrap(spark, odd_dir):
    totals_sql = """
        SELECT coalesce(sum(t.clicks) FILTER (model = 'topctr'), 0),
               coalesce(sum(t.impressions) FILTER (model = 'topctr'), 0),
               coalesce(sum(t.clicks) FILTER (model = 'topviews'), 0),
               coalesce(sum(t.impressions) FILTER (model = 'topviews'), 0)
        FROM lists l LEFT JOIN traffic t ON t.date = l.date + 1
             AND t.advertiser_id = l.advertiser_id AND t.product_id = l.product_id
        GROUP BY l.advertiser_id ORDER BY l.advertiser_id
    """
    advertiser_totals = np.array(fetch_sql_rows(totals_sql, odd_dir))

    def compute_ctrs(sums):
        return sums[..., ::2] * (sums[..., 1::2] > 0) / np.maximum(sums[..., 1::2], 1)

    resample_indices = np.random.default_rng(5).integers(
        len(advertiser_totals), size=(100_000, len(advertiser_totals))
    )
    low, high = np.percentile(
        compute_ctrs(advertiser_totals[resample_indices].sum(1)) @ [1, -1], [2.5, 97.5]
    )
    top_ctr_rate, top_views_rate = compute_ctrs(advertiser_totals.sum(0))
    (actual,) = learning.model_lift_interval(spark, odd_dir).collect()
    assert actual[:3] == pytest.approx(
        (top_ctr_rate, top_views_rate, top_ctr_rate - top_views_rate)
    )
    assert actual[3:] == pytest.approx((low, high), abs=0.15 * (high - low))


def test_thompson_sampling_top_rank_frequency_matches_posterior_probability(spark):
    products_expr = "stack(2, 'proven', 1000L, 200L, 'untried', 2L, 0L)"
    counts_df = spark.range(5000).selectExpr(
        "DATE '2024-05-01' AS date",
        "string(id) AS advertiser_id",
        f"{products_expr} AS (product_id, impressions, clicks)",
    )
    top_rank_counts = row_multiset(
        rank_by_thompson_sampling(counts_df, prior=BetaPrior(1.0, 4.0), k=1),
        "product_id",
    )
    rng = np.random.default_rng(6)
    expected_probability = np.mean(
        rng.beta(1, 6, 200_000) > rng.beta(201, 804, 200_000)
    )
    assert top_rank_counts["untried",] / 5000 == pytest.approx(
        expected_probability, abs=0.02
    )


def test_thompson_sampling_rankings_are_complete_and_deterministic_per_seed(
    spark, odd_dir
):
    def sample_rankings(counts_df, seed):
        rankings_df = rank_by_thompson_sampling(counts_df, seed)
        return row_multiset(
            rankings_df, "string(date)", "advertiser_id", "list_rank", "product_id"
        )

    counts_df = Dataset(spark, odd_dir).ad_counts()
    rankings = sample_rankings(counts_df, seed=1)
    assert (
        rankings
        == sample_rankings(counts_df.repartition(7), seed=1)
        != sample_rankings(counts_df, seed=2)
    )
    expected_ranks = fetch_sql_rows(
        "SELECT date::VARCHAR, advertiser_id, list_rank FROM ctr_lists", odd_dir
    )
    assert Counter(row[:3] for row in rankings) == Counter(expected_ranks)
