from adrank.analytics.attribution import attribute_clicks
from adrank.plans import reports
from tests.rows import (
    ADS_SCHEMA,
    advertisers,
    at,
    row_multiset,
    may,
    get_shuffle_partitionings,
    table,
)


def test_attributes_click_to_latest_impression_across_hours_days_and_ties(spark):
    events = [
        ("click", 1, at(1, "09:00")),
        ("impression", 1, at(1, "10:59:58.900")),
        *[("click", 1, at(1, "11:00:00.100"))] * 2,
        ("impression", 1, at(1, "11:30")),
        ("impression", 2, at(1, "11:30")),
        ("click", 1, at(1, "11:30")),
        ("click", 9, at(9, "11:30")),
        ("impression", 9, None),
        ("click", 9, None),
    ]
    rows = [
        ("A", "p", event_type, may(day).isoformat(), logged_at)
        for event_type, day, logged_at in events
    ]
    events_df = table(spark, f"{ADS_SCHEMA}, logged_at timestamp_ntz", rows)
    clicks_df = attribute_clicks(events_df, advertisers(spark, "A", "A"))
    assert row_multiset(
        clicks_df, "day(date)", "day(impression_date)", "delay_seconds"
    ) == {
        (1, None, None): 1,
        (1, 1, 1): 2,
        (1, 2, 0): 1,
        (9, 2, 8 * 86_400): 1,
    }


def test_shuffles_once_unless_product_key_is_skewed(spark, odd_dir, monkeypatch):
    clicks_df = reports.attribute_clicks(spark, odd_dir)
    assert len(get_shuffle_partitionings(clicks_df)) == 1
    expected = row_multiset(clicks_df)
    for skew_threshold in (10, 0):
        monkeypatch.setattr("adrank.analytics.attribution.BUSY_EVENTS", skew_threshold)
        hour_bucketed_df = reports.attribute_clicks(spark, odd_dir)
        assert any(
            "slot" in partitioning
            for partitioning in get_shuffle_partitionings(hour_bucketed_df)
        )
        assert row_multiset(hour_bucketed_df) == expected
