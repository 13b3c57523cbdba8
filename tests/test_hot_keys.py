"""Check operators that avoid materializing whole groups or all pairs against brute-force results."""

from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from adrank import TOP_VIEWS
from adrank.operators import similarity
from adrank.operators.components import connected_components
from adrank.operators.concordance import count_pair_concordance
from adrank.operators.rankings import rank_events
from adrank.operators.similarity import find_nearest_peers
from adrank.operators.skew import (
    top_k,
    with_group_totals,
    with_global_row_number,
    with_exclusive_prefix_sums,
)
from tests.rows import row_multiset, counted_rows, get_executed_plan, table


@pytest.mark.parametrize("k", [1, 1500])
def test_top_k_is_exact_for_small_and_large_k(spark, k):
    df = spark.range(4000).selectExpr(
        "id % 2 AS key", "id % 7 AS score", "id AS product_id"
    )
    top_ids_per_key = [
        sorted(range(key, 4000, 2), key=lambda n: (-(n % 7), n))[:k] for key in (0, 1)
    ]
    expected = {
        (product_id, rank): 1
        for top_ids in top_ids_per_key
        for rank, product_id in enumerate(top_ids, 1)
    }
    assert (
        row_multiset(top_k(df, ["key"], "score", k), "product_id", "list_rank")
        == expected
    )


def test_top_k_requires_positive_k(spark):
    with pytest.raises(ValueError, match="at least 1"):
        top_k(spark.range(1), ["id"], "id", 0)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one advertiser has a third of the rows.

    Its session disables auto-broadcast and lowers the AQE thresholds to simulate a large table.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    return session.range(30_000).selectExpr(
        "DATE '2024-05-01' + int(id % 2) AS date",
        "string(IF(id % 3 = 0, 0, id)) AS advertiser_id",
        "sha(string(id)) AS product_id",
    )


def test_group_totals_use_skew_join_when_broadcast_is_disabled(skewed):
    with_totals_df = with_group_totals(
        skewed, ["advertiser_id"], F.expr("count(*) AS size")
    )
    regrouped_df = with_totals_df.groupBy("advertiser_id", "size").agg(
        F.max("product_id")
    )
    assert "skew=true" in get_executed_plan(regrouped_df)
    assert row_multiset(with_totals_df, "size") == {(10_000,): 10_000, (1,): 20_000}


def test_rank_events_uses_skew_join_when_broadcast_is_disabled(skewed):
    assert "skew=true" in get_executed_plan(
        rank_events(TOP_VIEWS, skewed, advertisers=skewed)
    )


def test_global_row_numbers_are_consecutive_across_partitions(skewed):
    numbered_rows = (
        with_global_row_number(skewed, F.desc("product_id"))
        .select("place", "product_id")
        .collect()
    )
    assert sorted(numbered_rows) == list(
        enumerate(sorted((row[1] for row in numbered_rows), reverse=True), 1)
    )


def test_exclusive_prefix_sums_accumulate_across_buckets(spark):
    values = [-1e300, -2.5, -1e-9, 0.0, 0.001, 0.0011, 0.5, 1.0, 3e9, 3e9 + 1]
    df = table(
        spark, "key int, value double, n bigint", [(1, value, 2) for value in values]
    )
    prefix_sums_df = with_exclusive_prefix_sums(df, ["key"], "value", {"below": "n"})
    assert set(row_multiset(prefix_sums_df, "value", "below")) == {
        (v, 2 * i) for i, v in enumerate(values)
    }


def test_pair_concordance_matches_brute_force(spark):
    rng = Random(1)
    y_values = [*range(-3, 12), 2**62, 2**63 - 1, -(2**63)]
    points = [(rng.randrange(-5, 20) / 7, rng.choice(y_values)) for _ in range(300)]
    signs = [(x1 - x2) * (y1 - y2) for (x1, y1), (x2, y2) in combinations(points, 2)]
    df = table(spark, "key int, x double, y bigint", [(1, *point) for point in points])
    expected = (1, sum(sign > 0 for sign in signs), sum(sign < 0 for sign in signs))
    assert row_multiset(count_pair_concordance(df, ["key"], "x", "y")) == {expected: 1}


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, leaf) for leaf in range(1000, 1500)),
        (5000, 5000),
    ]
    actual = row_multiset(connected_components(table(spark, "a int, b int", edges * 2)))
    expected = [(node, 0) for node in range(1, 200)]
    expected += [(node, 1000) for node in [*range(1001, 1500), 1999]]
    assert actual == dict.fromkeys(expected, 1)


def reference_nearest_peers(catalogs, k):
    candidates = {advertiser: [] for advertiser in catalogs}
    for (advertiser, products), (peer, peer_products) in permutations(
        catalogs.items(), 2
    ):
        if shared_count := len(products & peer_products):
            candidates[advertiser].append(
                (-shared_count / len(products | peer_products), peer, shared_count)
            )
    return {
        (advertiser, peer, shared_count, -neg_jaccard, rank): 1
        for advertiser, peers in candidates.items()
        for rank, (neg_jaccard, peer, shared_count) in enumerate(sorted(peers)[:k], 1)
    }


def make_catalog_df(spark, catalogs):
    rows = [
        (advertiser, product)
        for advertiser, products in catalogs.items()
        for product in products
    ]
    return table(spark, "advertiser_id string, product_id string", rows)


def test_nearest_peers_are_exact_when_products_are_widely_shared(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_ENTRIES", 100)
    monkeypatch.setattr(similarity, "LARGEST_IN_BLOCK", 6)
    rng = Random(3)
    frequencies = {
        "everywhere": 0.95,
        "common": 0.5,
        "frequent": 0.2,
        "regional": 0.15,
        "some": 0.05,
    }
    catalogs = {
        f"a{i}": {
            product
            for product, frequency in frequencies.items()
            if rng.random() < frequency
        }
        | {f"rare{rng.randrange(900)}" for _ in range(rng.randrange(5))}
        for i in range(600)
    }
    catalogs |= {f"twin{i}": {"everywhere", "x", "y", "z"} for i in range(6)}
    assert row_multiset(
        find_nearest_peers(make_catalog_df(spark, catalogs), k=4)
    ) == reference_nearest_peers(catalogs, 4)


def test_nearest_peers_avoid_pair_explosion_on_dense_catalogs(spark):
    rng = Random(4)
    catalogs = {f"a{n}": set(map(str, rng.sample(range(100), 10))) for n in range(1500)}
    with counted_rows() as row_counts:
        actual = row_multiset(find_nearest_peers(make_catalog_df(spark, catalogs)))
    assert actual == reference_nearest_peers(catalogs, 20)
    # About two thirds of the 2.2 million advertiser pairs share a product.
    assert 0 < max(row_counts) <= 2 * 21 * 1500
