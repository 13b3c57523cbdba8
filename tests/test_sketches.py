"""Test the accuracy of sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random

import pytest

from adrank.plans import estimates
from tests.comparison import fetch_sql_rows
from tests.odd_tables import write_tables


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write two catalogs that exceed sketch capacity: one with uniform views, one skewed."""
    rng = Random(4)
    views = [("FLAT", f"p{i}", f"2024-05-0{i % 2 + 5}") for i in range(80_000)]
    views += [
        ("PEAKED", f"p{int(rng.random() ** -4)}", "2024-05-05") for _ in range(80_000)
    ]
    ads = [
        ("FLAT", f"p{i}", event_type, "2024-05-05")
        for i in range(40_000, 90_000)
        for event_type in ["impression"] * rng.randint(1, 3)
        + ["click"] * rng.randint(0, 2)
    ]
    rows_by_table = {
        "advertisers": [("FLAT",), ("PEAKED",)],
        "product_views": views,
        "ads_views": ads,
    }
    return write_tables(tmp_path_factory.mktemp("wide"), **rows_by_table)


@pytest.fixture(params=["odd_dir", "wide_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_tuples(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def test_approx_distinct_products_error_is_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT advertiser_id, week, count(*), count(DISTINCT product_id)
        FROM (SELECT *, date - (isodow(date) - 1)::INT AS week FROM used)
        WHERE log = 'product_views'
        GROUP BY GROUPING SETS ((advertiser_id, week), (advertiser_id))
    """
    expected = {row[:2]: row[2:] for row in fetch_sql_rows(exact_sql, data_dir)}
    actual = collect_tuples(estimates.approx_distinct_products(spark, data_dir))
    assert len(actual) == len(expected)
    for grain, advertiser, week, views, estimate in actual:
        exact_views, distinct_count = expected[advertiser, week]
        assert (grain, views) == ("week" if week else "overall", exact_views)
        assert abs(estimate - distinct_count) <= max(0.05 * distinct_count, 1)


def test_approx_overlap_error_is_within_five_percent_of_union(spark, data_dir):
    exact_sql = """
        SELECT date, count_if(impressions > 0), count_if(views > 0),
               count_if(impressions > 0 AND views > 0), count(*)
        FROM traffic WHERE impressions > 0 OR views > 0 GROUP BY date
    """
    expected = {row[0]: row[1:] for row in fetch_sql_rows(exact_sql, data_dir)}
    actual = collect_tuples(estimates.approx_ad_view_overlap(spark, data_dir))
    assert len(actual) == len(expected)
    for day, *sizes in actual:
        *exact_sizes, union_size = expected[day]
        assert sizes == pytest.approx(exact_sizes, abs=max(0.05 * union_size, 2))
        assert 0 <= sizes[2] == min(sizes)


def test_approx_top_views_finds_heavy_hitters_within_error_bound(spark, data_dir):
    exact_counts = defaultdict(dict)
    rankings = defaultdict(list)
    exact_sql = "SELECT advertiser_id, product_id, sum(views) FROM viewed GROUP BY ALL"
    for advertiser, product, views in fetch_sql_rows(exact_sql, data_dir):
        exact_counts[advertiser][product] = views
    for advertiser, *entry in collect_tuples(
        estimates.approx_top_views(spark, data_dir)
    ):
        rankings[advertiser].append(entry)
    assert rankings.keys() == exact_counts.keys()
    for advertiser, entries in rankings.items():
        views, total_views = exact_counts[advertiser], sum(
            exact_counts[advertiser].values()
        )
        entries.sort(key=lambda entry: (-entry[2], entry[1]))
        assert [entry[0] for entry in entries] == list(
            range(1, min(len(views), 20) + 1)
        )
        exact_ranked_views = [views.pop(product) for _, product, _, _ in entries]
        assert [entry[2] for entry in entries] == pytest.approx(
            exact_ranked_views, abs=total_views / 1000
        )
        assert (
            max(views.values(), default=0) - min(exact_ranked_views)
            <= total_views / 500
        )
        assert {entry[3] for entry in entries} == {total_views}


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(spark, data_dir):
    scores = dict(
        fetch_sql_rows(
            "SELECT date, list_sort(list(ctr)) FROM scores GROUP BY date", data_dir
        )
    )
    actual = collect_tuples(estimates.approx_ctr_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(scores)
    for day, percentile, score_count, estimate in actual:
        min_rank = bisect_left(scores[day], estimate) + 1
        max_rank = bisect_right(scores[day], estimate)
        tolerance = 1 + score_count / 1000
        assert score_count == len(scores[day]) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= score_count * percentile / 100
            <= max_rank + tolerance
        )
