"""Tests for ingesting and publishing delivered files. The malformed records are synthetic."""

import pytest

from adrank.jobs import ingest
from adrank.schemas import DAILY_PRODUCT_KEYS, MissingColumnError
from adrank.sources.event_store import EventStore
from tests.rows import (
    ADS_SCHEMA,
    VIEWS_SCHEMA,
    advertisers,
    row_multiset,
    list_data_files,
    failing,
    files,
    may,
    table,
)


@pytest.fixture
def store(spark, tmp_path):
    return EventStore(spark, str(tmp_path / "events"))


def make_views_csv(product):
    return f"advertiser_id,product_id,date\nA,{product},2024-05-01\nA,{product},2024-05-01\n"


def test_ingest_uses_per_file_headers_and_quarantines_raw_invalid_lines(spark, store):
    csv_files = {
        "a.csv": "date,x,product_id,advertiser_id\n2024-05-01,1,0042,A\n2024-5-1,1,p,A\nshort",
        "b.csv": "advertiser_id,date\nA,2024-05-01",
    }
    ingest.ingest_files("product_views", files(spark, csv_files), store, "first")
    assert row_multiset(store.accepted(), *DAILY_PRODUCT_KEYS) == {
        (may(1), "A", "0042"): 1
    }
    assert set(row_multiset(store.quarantined(), "file_name", "line", "verdict")) == {
        ("a.csv", "2024-5-1,1,p,A", "bad_date"),
        ("a.csv", "short", "malformed"),
        ("b.csv", "A,2024-05-01", "bad_header"),
    }


@pytest.mark.parametrize("after_call", [False, True])
def test_files_are_ingested_exactly_once_after_failure(
    spark, store, tmp_path, after_call
):
    def ingest_batch(*products):
        input_files = files(
            spark, {f"{product}.csv": make_views_csv(product) for product in products}
        )
        ingest.ingest_new_files(
            "product_views", input_files, store, str(tmp_path / "journal")
        )

    ingest_batch("p")
    with failing(EventStore, "write", after_call):
        ingest_batch("p", "q")
    ingest_batch("p", "q", "r")
    assert row_multiset(store.accepted(), "product_id") == {
        ("p",): 2,
        ("q",): 2,
        ("r",): 2,
    }


def test_archive_read_prunes_date_partitions(spark, store, tmp_path):
    raw_dates = ["2024-05-01", "2024-05-02", "n/a"]
    events_df = table(
        spark, VIEWS_SCHEMA, [("A", "p", raw_date) for raw_date in raw_dates]
    )
    for load_id in ("monday", "monday", "tuesday"):
        ingest.archive_log("product_views", events_df, store, load_id)
    for file in list_data_files(tmp_path, "**/date=2024-05-02/*"):
        file.write_text("made unreadable by the test")
    assert row_multiset(store.accepted().filter("date = '2024-05-01'")) == {
        ("A", "p", may(1)): 2
    }
    assert row_multiset(store.quarantined(), "raw_date", "verdict") == {
        ("n/a", "bad_date"): 2
    }


def test_validation_quarantines_rows_with_first_failed_check(spark, store):
    reject_reasons = {
        ("", None, None, None): "missing_advertiser",
        ("X", "", None, None): "missing_product",
        ("X", "p", None, "n/a"): "bad_date",
        ("X", "p", None, "2024-05-01"): "unknown_type",
        ("X", "p", "click", "2024-05-01"): "inactive_advertiser",
    }
    events_df = table(
        spark, ADS_SCHEMA, [*reject_reasons, *[("A", "p", "click", "2024-05-01")] * 2]
    )
    with pytest.raises(MissingColumnError):
        ingest.validate_log(
            "ads_views", events_df.drop("type"), advertisers(spark, "A"), store, "a"
        )
    ingest.validate_log("ads_views", events_df, advertisers(spark, "A"), store, "a")
    assert row_multiset(store.accepted()) == {("A", "p", "click", may(1)): 2}
    assert set(row_multiset(store.quarantined())) == {
        (*row, reason) for row, reason in reject_reasons.items()
    }


def test_advertiser_refresh_overwrites_list_and_is_idempotent(spark, tmp_path):
    advertiser_list = ingest.AdvertiserList(spark, str(tmp_path))
    advertiser_list.create(advertisers(spark, "A", "B", "B", None))
    input_files = files(spark, {"ids.csv": "advertiser_id\nB\nC\nC\nD,surplus"})
    for _ in range(2):
        changes_df = advertiser_list.refresh(input_files, "may")
        assert row_multiset(changes_df) == {
            ("A", "removed"): 1,
            ("B", "kept"): 1,
            ("C", "added"): 1,
        }
        assert row_multiset(advertiser_list.read()) == {("B",): 1, ("C",): 1}
    assert row_multiset(spark.read.parquet(str(tmp_path / "rejects")), "line") == {
        ("D,surplus",): 1
    }


def test_advertiser_refresh_applies_snapshot_even_if_seen_before(spark, tmp_path):
    advertiser_list = ingest.AdvertiserList(spark, str(tmp_path))
    for advertiser in "ABBA":
        changes_df = advertiser_list.refresh(
            files(spark, {"ids.csv": f"advertiser_id\n{advertiser}"})
        )
        assert row_multiset(advertiser_list.read()) == {(advertiser,): 1} and (
            advertiser,
            "added",
        ) in row_multiset(changes_df)
