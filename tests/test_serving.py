import json
from collections import Counter, defaultdict

import pytest
from adrank.operators import lookups
from adrank.operators.stats import compute_stat_entries
from adrank.plans.serving import export_recommendations_json
from adrank.plans.steps import daily_ctr_series, records_to_json
from tests.comparison import fetch_sql_rows
from tests.rows import (
    RANKINGS_SCHEMA,
    row_multiset,
    list_data_files,
    may,
    ctr_row,
    table,
    viewed,
)

RECORD_FIELDS = ["advertiser_id", "model", "product_id", "CTR", "views", "date"]
RECORDS_SQL = """
    SELECT advertiser_id, model, product_id, IF(isfinite(ctr), ctr, NULL), views, date
    FROM stored WHERE day IS NOT NULL
"""


@pytest.fixture(scope="module")
def rankings(spark):
    rows = [
        ctr_row(1, "A", "p2", 2.0),
        ctr_row(1, "A", "p1", 0.25),
        ctr_row(1, "A", "p3", 0.0),
        ctr_row(1, "B", "p1", 0.5),
        ctr_row(2, "A", "p1", 1.0),
        viewed(1, "A", "p2", 5),
        viewed(1, "A", "p1", 3),
        viewed(1, "B", "p1", 2),
        viewed(2, "A", "p1", 4),
    ]
    return table(spark, RANKINGS_SCHEMA, rows)


def test_recommendations_use_previous_day_and_preserve_model_casing(rankings):
    result_df = lookups.recommendations(rankings, "A", "TopViews", as_of=may(3))
    assert row_multiset(result_df) == {("A", "TopViews", "p1", None, 4, may(2)): 1}


def test_unknown_advertiser_has_no_recommendations(rankings):
    assert lookups.recommendations(rankings, "a", "topctr", as_of=may(2)).isEmpty()


def test_recommendations_reject_unknown_model(rankings):
    with pytest.raises(ValueError, match="unknown model"):
        lookups.recommendations(rankings, "A", "top_ctr", as_of=may(2))


@pytest.mark.parametrize("day, rows", [(1, 7), (9, 7), (10, 2), (11, 0)])
def test_history_has_eight_day_lookback_and_no_upper_bound(rankings, day, rows):
    assert lookups.history(rankings, "A", as_of=may(day)).count() == rows


def test_exported_json_matches_stored_rankings_in_rank_order(spark, odd_dir, tmp_path):
    expected = defaultdict(list)
    for row in fetch_sql_rows(f"{RECORDS_SQL} AND advertiser_id IS NOT NULL", odd_dir):
        record = dict(zip(RECORD_FIELDS, row))
        expected[record["model"], record["date"], record["advertiser_id"]].append(
            record
        )

    def rank_sort_key(record):
        metric = record["views"] if record["CTR"] is None else record["CTR"]
        return (
            metric is None,
            -(metric or 0),
            record["product_id"] is None,
            record["product_id"],
        )

    exported_df = export_recommendations_json(spark, odd_dir, str(tmp_path))
    responses = exported_df.toArrow().to_pylist()
    assert len(responses) == len(expected)
    for response in responses:
        records = json.loads(response["body"])
        key = response["model"], response["date"].isoformat(), response["advertiser_id"]
        assert records == sorted(expected[key], key=rank_sort_key)
        assert response["record_count"] == len(records)
        assert all(list(record) == RECORD_FIELDS for record in records)
    (file,) = list_data_files(
        tmp_path, "exports/responses/model=topctr/date=2024-05-05"
    )
    for line in map(json.loads, file.read_text("utf-8").splitlines()):
        expected_records = expected["topctr", "2024-05-05", line["advertiser_id"]]
        assert line["body"] == sorted(expected_records, key=rank_sort_key)


def test_stored_rows_round_trip_through_json(spark, odd_dir):
    records = [
        json.loads(row.body) for row in records_to_json(spark, odd_dir).collect()
    ]
    actual = Counter(
        tuple(record[field] for field in RECORD_FIELDS) for record in records
    )
    assert actual == Counter(fetch_sql_rows(RECORDS_SQL, odd_dir))


def test_daily_ctr_series_is_sorted_by_date_descending(spark, sample_dir):
    dates = [row.date for row in daily_ctr_series(spark, sample_dir).collect()]
    assert len(dates) > 10 and dates == sorted(dates, reverse=True)
