"""Test that jobs avoid unnecessary shuffles and keep task size bounded as input grows."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adrank import TOP_CTR, TOP_VIEWS
from adrank.analytics.alternatives import rank_by_trailing_ctr
from adrank.jobs.incremental import DailyCounts
from adrank.jobs.ingest import profile_inputs
from adrank.learning import ranker, view_forecast
from adrank.operators import skew
from adrank.operators.counts import count_traffic
from adrank.plans import daily, ingestion, streams, upkeep
from adrank.plans.dataset import Dataset
from adrank.runtime import materialize, session_settings
from adrank.schemas import LIST_KEYS
from adrank.sources.csv_files import read_csv
from adrank.sources.inputs import InputSources
from adrank.streaming.rankings import StreamingRankingJob
from tests.rows import (
    row_multiset,
    make_event_logs,
    may,
    recorded_shuffles,
    get_shuffle_partitionings,
)


@pytest.fixture(scope="module")
def traffic(spark):
    """Return 30 materialized rows of daily traffic counts: three products over ten days."""
    event_counts = [
        (day, "A", product, 2, 1, day) for day in range(1, 11) for product in "pqr"
    ]
    return materialize(count_traffic(make_event_logs(spark, event_counts)))


@pytest.mark.parametrize("days", [2, 7])
def test_trailing_ctr_partition_count_scales_with_window_length(
    traffic, monkeypatch, days
):
    single_task_result = row_multiset(rank_by_trailing_ctr(traffic, days))
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    rankings_df = rank_by_trailing_ctr(traffic, days)
    assert any(
        f", {3 * days}), REPARTITION" in shuffle
        for shuffle in get_shuffle_partitionings(rankings_df)
    )
    assert row_multiset(rankings_df) == single_task_result


def test_candidate_partition_count_scales_with_history_size(traffic, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    (shuffle,) = get_shuffle_partitionings(
        ranker._build_candidates(traffic, may(10), history_days=14)
    )
    assert ", 45), REPARTITION" in shuffle


def test_micro_batch_shuffles_only_to_count_merge_and_rank(spark, tmp_path):
    logs = make_event_logs(spark, [(1, "A", "p", 2, 1, 0), (1, "B", "q", 1, 0, 0)])
    job = StreamingRankingJob(TOP_CTR, logs.advertisers, str(tmp_path))
    job.update(logs.ads_views, 0)
    with recorded_shuffles() as shuffles:
        job.update(logs.ads_views.filter("type = 'click'"), 1)
    assert len(shuffles) == 3
    assert row_multiset(job.lists(), "product_id", "ctr") == {
        ("p", 1.0): 1,
        ("q", 0.0): 1,
    }


def test_change_log_adds_one_join_and_omits_unchanged_rankings(spark, tmp_path):
    logs = make_event_logs(spark, [(1, "A", "p", 0, 0, 2), (1, "B", "q", 0, 0, 1)])
    job = StreamingRankingJob(
        TOP_VIEWS, logs.advertisers, str(tmp_path), log_changes=True
    )
    job.update(logs.product_views, 0)
    with recorded_shuffles() as shuffles:
        job.update(logs.product_views.filter("advertiser_id = 'A'"), 1)
    assert len(shuffles) == 5
    assert row_multiset(
        job.changes().filter("batch = 1"), "product_id", "new.views"
    ) == {("p", 4): 1}


def test_change_log_shuffles_are_partitioned_by_list_keys(spark, tmp_path):
    logs = make_event_logs(spark, [(1, "A", "p", 0, 0, 2), (1, "A", "q", 0, 0, 1)])
    job = StreamingRankingJob(
        TOP_VIEWS, logs.advertisers, str(tmp_path), log_changes=True
    )
    job.update(logs.product_views, 0)
    with recorded_shuffles() as shuffles:
        job.update(logs.product_views, 1)
    assert [re.findall(r"(\w+)#", shuffle) for shuffle in shuffles[-2:]] == [
        LIST_KEYS,
        LIST_KEYS,
    ]
    changes = row_multiset(
        job.changes().filter("batch = 1"), "product_id", "old.views", "new.views"
    )
    assert changes == {("p", 2, 4): 1, ("q", 1, 2): 1}


def test_shuffle_partition_count_scales_with_micro_batch_size(
    spark, tmp_path, monkeypatch
):
    logs = make_event_logs(spark, [(1, "A", f"p{i:02}", 0, 0, 1) for i in range(50)])
    job = StreamingRankingJob(
        TOP_VIEWS, logs.advertisers, str(tmp_path), log_changes=True, k=1
    )
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    with recorded_shuffles() as shuffles:
        job.update(logs.product_views, 0)
    assert shuffles and all(", 5), " in shuffle for shuffle in shuffles)
    assert row_multiset(job.lists(), "product_id") == {("p00",): 1}


def test_non_broadcast_advertiser_join_does_not_reshuffle_streaming_counts(
    spark, tmp_path
):
    logs = make_event_logs(spark, [(1, f"A{i}", "p", 0, 0, 2) for i in range(40)])
    active_df = materialize(
        logs.product_views.filter("advertiser_id != 'A0'").select("advertiser_id")
    )
    job = StreamingRankingJob(TOP_VIEWS, active_df, str(tmp_path))
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast), recorded_shuffles() as shuffles:
        job.update(logs.product_views, 0)
    assert len([shuffle for shuffle in shuffles if "active_id" not in shuffle]) == 3
    assert row_multiset(job.lists(), "views") == {(2,): 39}


def test_hot_key_is_counted_without_repartitioning_its_events(spark, tmp_path):
    event_counts = [(1, f"A{i}", "p", 0, 0, 2) for i in range(40)]
    events_df = make_event_logs(
        spark, [*event_counts, (1, "busy", "p", 0, 0, 40)]
    ).product_views
    regular_df, hot_df = skew.split_hot_keys(events_df, "advertiser_id")
    assert row_multiset(regular_df) + row_multiset(hot_df) == row_multiset(events_df)
    assert row_multiset(hot_df, "advertiser_id") == {
        ("busy",): 40
    } and not get_shuffle_partitionings(hot_df)
    job = StreamingRankingJob(
        TOP_VIEWS, events_df.select("advertiser_id"), str(tmp_path)
    )
    job.update(events_df, 0)
    assert row_multiset(job.lists(), "views") == {(2,): 40, (40,): 1}


@pytest.mark.parametrize("query", [streams.stream_top_views, streams.stream_top_ctr])
def test_streaming_ranking_writes_only_zstd_files(spark, odd_dir, tmp_path, query):
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")
    query(spark, odd_dir, str(tmp_path))
    footers = [pq.read_metadata(file) for file in tmp_path.glob("**/part-*.parquet")]
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "ZSTD"
    }
    assert spark.conf.get("spark.sql.parquet.compression.codec") == original_codec


def test_restate_reuses_ranking_partitioning_for_comparison(spark, odd_dir):
    with recorded_shuffles() as shuffles:
        upkeep.restate_late_days(spark, odd_dir)
    # Per model: two shuffles (count, rank) for each version, plus one for the stored rankings.
    assert len(shuffles) == 2 * (2 + 2 + 1)


def test_validation_shuffles_each_log_once(spark, odd_dir):
    original_split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with recorded_shuffles() as shuffles:
        validation_df = ingestion.validate_event_logs(spark, odd_dir)
    # Per log: one shuffle each for active advertisers, duplicate detection and the small summary.
    assert len(shuffles + get_shuffle_partitionings(validation_df)) == 2 * 3
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_split_size


def test_incremental_load_shuffles_only_to_count_and_merge(spark, tmp_path):
    counts = DailyCounts(spark, str(tmp_path))
    logs = make_event_logs(spark, [(1, "A", "p", 2, 1, 3)])
    counts.merge(1, logs)
    with recorded_shuffles() as shuffles:
        counts.merge(2, logs)
    assert len(shuffles) == 2
    assert row_multiset(counts.read()) == {(may(1), "A", "p", 4, 2, 6, 1, 2): 1}


def test_forecast_examples_are_labeled_without_extra_shuffle(spark):
    event_counts = [
        (1, "A", "p", 0, 0, 2),
        (4, "A", "p", 0, 0, 5),
        (3, "A", "new", 0, 0, 1),
    ]
    counts_df = materialize(count_traffic(make_event_logs(spark, event_counts)))
    examples_df = view_forecast._build_examples(counts_df, {may(2)}, horizon_days=2)
    assert len(get_shuffle_partitionings(examples_df)) == 1
    actual = row_multiset(
        examples_df, "product_id", "date", "views", "days_known", "days_silent"
    )
    assert actual == {("p", may(3), 0, 2, 1): 1, ("p", may(4), 5, 2, 1): 1}


def test_csv_copy_is_gzipped_and_preserves_all_rows(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir, str(tmp_path))
    path = dataset.csv_copy("ads_views")
    assert {file.suffix for file in Path(path).glob("part-*")} == {".gz"}
    id_exprs = ["nullif(advertiser_id, '')", "nullif(product_id, '')"]
    assert row_multiset(
        read_csv(spark, path, multiline=True), *id_exprs
    ) == row_multiset(dataset.table("ads_views"), *id_exprs)


def test_daily_run_writes_uncompressed_csv_from_gzipped_logs(spark, odd_dir, tmp_path):
    daily.daily_run(spark, odd_dir, str(tmp_path))
    assert {file.suffix for file in tmp_path.glob("raw/**/part-*")} == {".gz"}
    assert {file.suffix for file in tmp_path.glob("daily/**/part-*")} == {".csv"}


@pytest.mark.parametrize("records", [50, 200])
def test_profiling_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, records
):
    lines = [f"{i},A,p{i % 7},,2024-05-01" for i in range(records)]
    file = tmp_path / "log.csv"
    file.write_text("\n".join([",advertiser_id,product_id,type,date", *lines]))
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    with recorded_shuffles() as shuffles:
        profile_df = profile_inputs(spark, InputSources(*[str(file)] * 3))
    value_shuffles = [
        shuffle
        for shuffle in shuffles + get_shuffle_partitionings(profile_df)
        if "value#" in shuffle
    ]
    assert [f", {records // 10}), ENSURE" in shuffle for shuffle in value_shuffles] == [
        True
    ] * 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    assert row_multiset(
        profile_df, "position", "row_count", "null_count", "distinct_count"
    ) == {
        (1, records, 0, records): 3,
        (2, records, 0, 1): 3,
        (3, records, 0, 7): 3,
        (4, records, records, 0): 3,
        (5, records, 0, 1): 3,
    }


@pytest.mark.parametrize("query", [daily.daily_run, daily.run_daily])
def test_daily_run_writes_zstd_serving_tables_without_shuffle(
    spark, odd_dir, tmp_path, query
):
    with recorded_shuffles() as shuffles:
        published_df = query(spark, odd_dir, str(tmp_path))
    assert shuffles == [] and not published_df.isEmpty()
    assert {file.suffixes[-2] for file in tmp_path.glob("serving/**/part-*")} == {
        ".zstd"
    }
