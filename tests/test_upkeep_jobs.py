from collections import Counter

import pytest

from adrank.jobs.incremental import DailyCounts, restate
from adrank.jobs.maintenance import RankingArchive, purge, repair
from adrank.operators.rankings import rank_logs
from adrank.sources.parquet import DatePartitionedTable
from adrank.sources.serving import AtomicServingTables, ServingTables
from tests.rows import (
    RANKINGS_SCHEMA,
    advertisers,
    row_multiset,
    list_data_files,
    failing,
    make_event_logs,
    may,
    ctr_row,
    stopping_half_way,
    stored,
    table,
    viewed,
)


@pytest.fixture
def tables(spark, tmp_path):
    return ServingTables(spark, str(tmp_path / "serving"))


@pytest.fixture
def archive(spark, tmp_path):
    return RankingArchive(spark, str(tmp_path / "archive"))


@pytest.mark.parametrize("after_call", [False, True])
def test_merge_is_idempotent_when_retried_after_failure(spark, tmp_path, after_call):
    counts = DailyCounts(spark, str(tmp_path))
    counts.merge(
        1, make_event_logs(spark, [(1, "A", "p", 1, 0, 0), (2, "A", "p", 2, 1, 0)])
    )
    untouched_files = list_data_files(tmp_path, "counts/date=2024-05-01")
    late_logs = make_event_logs(spark, [(2, "A", "p", 1, 0, 5), (2, "A", "q", 0, 1, 0)])
    with failing(DatePartitionedTable, "overwrite", after_call):
        counts.merge(2, late_logs)
    counts.merge(2, late_logs)
    assert row_multiset(counts.read()) == {
        (may(1), "A", "p", 1, 0, 0, 1, 1): 1,
        (may(2), "A", "p", 3, 1, 5, 1, 2): 1,
        (may(2), "A", "q", 0, 1, 0, 2, 2): 1,
    }
    assert untouched_files and untouched_files < list_data_files(tmp_path)


def test_restate_matches_full_recompute_and_skips_unchanged_partitions(
    spark, tables, tmp_path
):
    initial_counts = [
        (1, "A", "p", 1, 1, 1),
        (2, "A", "p", 1, 1, 3),
        (2, "A", "q", 0, 0, 1),
    ]
    final_logs = make_event_logs(
        spark, [*initial_counts, (2, "A", "p", 0, 0, 1), (2, "A", "r", 0, 0, 2)]
    )
    tables.load(rank_logs(make_event_logs(spark, initial_counts), k=2))
    untouched_files = list_data_files(tmp_path) - list_data_files(
        tmp_path, "serving/top_views/date=2024-05-02"
    )
    changes_df = restate(final_logs, tables, str(tmp_path / "journal"), "late", k=2)
    assert row_multiset(
        changes_df, "product_id", "change", "old.views", "new.views"
    ) == {
        ("p", "update", 3, 4): 1,
        ("q", "delete", 1, None): 1,
        ("r", "insert", None, 2): 1,
    }
    assert stored(tables.read()) == stored(rank_logs(final_logs, k=2))
    assert untouched_files and untouched_files < list_data_files(tmp_path)


@pytest.mark.parametrize("kind", [ServingTables, AtomicServingTables])
def test_restate_retry_preserves_unchanged_rows_after_partial_overwrite(
    spark, tmp_path, kind
):
    tables = kind(spark, str(tmp_path / "serving"))
    initial_counts = [(1, "A", f"p{views}", 0, 0, views) for views in range(1, 9)]
    final_logs = make_event_logs(spark, [*initial_counts, (1, "A", "late", 0, 0, 1)])
    tables.load(rank_logs(make_event_logs(spark, initial_counts)))
    with stopping_half_way():
        restate(final_logs, tables, str(tmp_path / "journal"), "late")
    assert tables.read().count() == (8 if kind is AtomicServingTables else 4)
    assert restate(final_logs, tables, str(tmp_path / "journal"), "late").count() == 1
    assert stored(tables.read()) == stored(rank_logs(final_logs))


@pytest.mark.parametrize("after_call", [False, True])
def test_interrupted_purge_does_not_lose_or_duplicate_rows(
    spark, tables, archive, after_call
):
    retained_rows = [viewed(2, "A", "p", 1), ctr_row(3, "A", "p", 0.5)]
    purged_rows = [viewed(1, "A", "p", 1)] * 2 + [
        viewed(2, "X", "p", 1),
        viewed(None, "A", "p", 1),
    ]
    tables.load(table(spark, RANKINGS_SCHEMA, retained_rows + purged_rows))
    with failing(ServingTables, "replace", after_call):
        purge(tables, advertisers(spark, "A"), archive, as_of=may(10))
    assert stored(archive.read()) == Counter(purged_rows)
    purge(tables, advertisers(spark, "A"), archive, as_of=may(10))
    assert stored(tables.read()) == Counter(retained_rows)
    assert row_multiset(archive.read(), "outcome") == {
        ("expired",): 2,
        ("inactive",): 1,
        ("bad_date",): 1,
    }


def test_repair_archives_all_removed_rows_and_is_idempotent(
    spark, tables, archive, tmp_path
):
    retained_rows = [
        viewed(1, "A", "p", 2**60 + 1),
        viewed(1, "A", "q", 3),
        ctr_row(1, "A", "p", 0.5),
    ]
    removed_rows = [
        viewed(1, "A", "p", 2**60),
        viewed(1, "A", "q", 3),
        viewed(1, "A", "r", 3),
        viewed(2, "A", None, 9),
        ctr_row(1, "A", "p", float("inf")),
    ]
    tables.load(table(spark, RANKINGS_SCHEMA, removed_rows + retained_rows))
    repair(tables, archive, "first", k=2)
    repaired_files = list_data_files(tmp_path, "serving/**")
    repair(tables, archive, "second", k=2)
    assert list_data_files(tmp_path, "serving/**") == repaired_files
    assert stored(tables.read()) == Counter(retained_rows)
    assert stored(archive.read()) == Counter(removed_rows)
