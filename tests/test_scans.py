"""Test that queries push date filters down to scans to avoid reading unneeded dates."""

import re

import pytest

from adrank.learning.regression import RegressionSpec
from adrank.plans import daily, learning, reports, streams
from tests.rows import failing, recorded_writes


def get_pushed_filters(dfs, table_pattern):
    """Return the pushed filters for each scan of an input table matching the regex."""
    plans = (
        df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        for df in dfs
    )
    scan_pattern = rf"Location: .*/(?:{table_pattern})\.parquet\]\nPushedFilters: (.*)"
    filters = [match for plan in plans for match in re.findall(scan_pattern, plan)]
    assert filters
    return filters


@pytest.mark.parametrize(
    "query",
    [
        learning.predict_next_day_ctr,
        learning.forecast_product_views,
        learning.learned_top_products,
    ],
)
def test_models_do_not_scan_past_last_scored_date(spark, odd_dir, query):
    with recorded_writes() as written_dfs, failing(RegressionSpec, "fit"):
        query(spark, odd_dir)
    for filters in get_pushed_filters(written_dfs, "ads_views|product_views"):
        assert "LessThanOrEqual(date,2024-05-21)" in filters


def test_decayed_views_scan_only_dates_before_run_date(spark, odd_dir):
    (filters,) = get_pushed_filters(
        [reports.decayed_top_views(spark, odd_dir)], "product_views"
    )
    assert "LessThanOrEqual(date,2024-05-21)" in filters


def test_backfill_scans_only_missing_dates(spark, odd_dir):
    with recorded_writes() as written_dfs:
        daily.catch_up_missing_days(spark, odd_dir)
    for filters in get_pushed_filters(written_dfs, "ads_views|product_views"):
        assert (
            "In(date, [" in filters
            and "2024-05-04" in filters
            and "2024-05-05" not in filters
        )


def test_request_batch_scans_only_requested_dates(spark, odd_dir):
    with recorded_writes() as written_dfs:
        streams.stream_answer_requests(spark, odd_dir)
    for filters in get_pushed_filters(written_dfs, "published_ctr|published_views"):
        assert re.search(r"(In|EqualTo)\(date,", filters)
