from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adrank import TOP_CTR
from adrank.operators.counts import count_traffic
from adrank.operators.events import EventLogs, parse_dates, prepare_events
from adrank.operators.rankings import rank_events, rank_logs, rank_ctr_from_counts
from adrank.plans.dataset import Dataset
from adrank.runtime import session_settings
from adrank.schemas import MissingColumnError
from tests.rows import (
    ADS_SCHEMA,
    VIEWS_SCHEMA,
    advertisers,
    row_multiset,
    make_event_logs,
    may,
    get_executed_plan,
    ctr_row,
    stored,
    table,
    viewed,
)


def test_rank_logs_computes_ctr_and_view_rankings(spark):
    event_counts = [
        (1, "A", "plain", 4, 1, 3),
        (1, "A", "more clicks than impressions", 1, 2, 0),
        (1, "A", "never clicked", 3, 0, 0),
        (1, "A", "never shown", 0, 5, 5),
        (1, "A", None, 1, 1, 7),
        (1, "B", "plain", 2, 1, 2),
        (1, "X", "inactive advertiser", 9, 1, 50),
        (2, "A", "plain", 2, 2, 4),
        ("2024-5-1", "A", "plain", 1, 1, 1),
    ]
    assert stored(
        rank_logs(make_event_logs(spark, event_counts, active="ABBZ"))
    ) == Counter(
        [
            ctr_row(1, "A", "plain", 0.25),
            ctr_row(1, "A", "more clicks than impressions", 2.0),
            ctr_row(1, "A", "never clicked", 0.0),
            ctr_row(1, "B", "plain", 0.5),
            ctr_row(2, "A", "plain", 1.0),
            viewed(1, "A", "plain", 3),
            viewed(1, "A", "never shown", 5),
            viewed(1, "B", "plain", 2),
            viewed(2, "A", "plain", 4),
        ]
    )


def test_top_k_breaks_ties_by_lexicographic_product_id(spark):
    products = {f"q{i}" for i in range(1, 23)}
    rankings_df = rank_logs(
        make_event_logs(spark, [(1, "A", product, 1, 0, 1) for product in products])
    )
    assert row_multiset(rankings_df, "product_id") == {
        (product,): 2 for product in products - {"q8", "q9"}
    }


AD_EVENT_STRATEGY = st.tuples(
    st.sampled_from(["A", "B", "a", "", None]),
    st.sampled_from(["p", "P", "q", "r", "", None]),
    st.sampled_from(["impression", "impression", "click", "Click", None]),
    st.sampled_from(["2024-05-01", "2024-05-01", "2024-5-1", None]),
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(AD_EVENT_STRATEGY, min_size=150), st.integers(1, 5))
def test_rankings_match_reference_regardless_of_partitioning(spark, events, partitions):
    counts = Counter(events)
    expected = []
    for advertiser in "AB":
        scores = [
            (-counts[advertiser, product, "click", "2024-05-01"] / impressions, product)
            for product in "pPqr"
            if (impressions := counts[advertiser, product, "impression", "2024-05-01"])
        ]
        expected += [
            (advertiser, product, -score) for score, product in sorted(scores)[:2]
        ]
    events_df = table(spark, ADS_SCHEMA, events).repartition(partitions)
    rankings_df = rank_events(
        TOP_CTR, events_df, advertisers(spark, "A", "B", "B", "", None), k=2
    )
    assert row_multiset(rankings_df, "advertiser_id", "product_id", "ctr") == Counter(
        expected
    )


def test_preaggregated_counts_are_summed_without_join_fanout(spark):
    def make_report(count_col, product_counts):
        rows = [
            ("A", product, "2024-05-01", count) for product, count in product_counts
        ]
        return table(spark, f"{VIEWS_SCHEMA}, {count_col} bigint", rows)

    impressions_df = make_report(
        "impressions", [("p", 3), ("p", 5), ("unclicked", 1), (None, 9)]
    )
    clicks_df = make_report("clicks", [("p", 1), ("p", 1), ("p", 2), ("unshown", 7)])
    rankings_df = rank_ctr_from_counts(
        impressions_df, clicks_df, advertisers(spark, "A", "A")
    )
    assert row_multiset(rankings_df, "product_id", "clicks", "ctr") == {
        ("p", 4, 0.5): 1,
        ("unclicked", 0, 0): 1,
    }


def test_count_traffic_accepts_mixed_date_and_string_columns(spark):
    raw_logs = make_event_logs(
        spark, [(1, "A", "p", 2, 1, 3), ("n/a", "A", "p", 1, 1, 1)]
    )
    mixed_logs = EventLogs(
        parse_dates(raw_logs.ads_views), raw_logs.product_views, raw_logs.advertisers
    )
    assert (
        row_multiset(count_traffic(mixed_logs))
        == row_multiset(count_traffic(raw_logs))
        == {(may(1), "A", "p", 2, 1, 3): 1}
    )


def test_event_logs_reject_missing_required_column(spark):
    logs = make_event_logs(spark, [])
    with pytest.raises(MissingColumnError, match="type"):
        EventLogs(logs.ads_views.drop("type"), logs.product_views, logs.advertisers)


def test_ranking_prunes_columns_and_applies_partial_top_k_before_shuffle(
    spark, odd_dir
):
    logs = Dataset(spark, odd_dir).logs
    plan = get_executed_plan(
        rank_events(TOP_CTR, logs.ads_views, logs.advertisers).drop("date")
    )
    assert "referrer" not in plan and "logged_at" not in plan and "Python" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "row_number(), 20, Partial" in plan
    assert plan.rindex("RLIKE") < plan.index("partial_count")


def test_non_broadcast_advertiser_join_runs_after_aggregation(spark, odd_dir):
    logs = Dataset(spark, odd_dir).logs
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            rank_events(TOP_CTR, logs.ads_views, logs.advertisers).drop("date")
        )
    assert "Broadcast" not in plan
    assert plan.index("LeftSemi") < plan.index("partial_count")


def test_date_filter_is_pushed_down_to_scan(spark, odd_dir):
    logs = Dataset(spark, odd_dir).logs
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            prepare_events(logs.ads_views, logs.advertisers, may(6))
        )
    assert (
        "GreaterThanOrEqual(date,2024-05-05), LessThanOrEqual(date,2024-05-05)" in plan
    )
