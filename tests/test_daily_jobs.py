from collections import Counter
from dataclasses import replace

import pytest

from adrank import TOP_CTR, TOP_VIEWS
from adrank.jobs.backfill import BackfillCheckpoint, backfill, catch_up, resume_backfill
from adrank.jobs.daily import DailyFiles, run_daily
from adrank.operators.rankings import rank_events
from adrank.schemas import MissingColumnError
from adrank.sources.inputs import InputSources
from adrank.sources.serving import AtomicServingTables, ServingTables
from tests.rows import (
    RANKINGS_SCHEMA,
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

RAW_CSV_LINES = {
    "ads_views": [
        "date,campaign,type,product_id,advertiser_id",
        *["2024-05-01,spring,impression,0042,A"] * 2,
        "2024-05-01,spring,click,0042,A",
        "2024-05-01,spring,impression,NA,A",
        "2024-05-01,spring,click,NA,A",
        "2024-05-01,spring,impression,p,X",
        "2024-05-02,summer,impression,p,A",
    ],
    "product_views": ["advertiser_id,product_id,date", "A,p,2024-05-01"],
    "advertisers": ["advertiser_id", "A", "A"],
}
FIRST_DAY_RANKINGS = [
    ctr_row(1, "A", "NA", 1.0),
    ctr_row(1, "A", "0042", 0.5),
    viewed(1, "A", "p", 1),
]
SECOND_DAY_RANKINGS = [ctr_row(2, "A", "p", 0.0)]


@pytest.fixture
def tables(spark, tmp_path):
    return ServingTables(spark, str(tmp_path / "serving"))


@pytest.fixture
def files(spark, tmp_path):
    return DailyFiles(spark, str(tmp_path / "daily"))


def write_raw_inputs(base_dir, **overrides):
    for name, lines in {**RAW_CSV_LINES, **overrides}.items():
        (base_dir / f"{name}.csv").write_text("\n".join(lines))
    return InputSources(*(str(base_dir / f"{name}.csv") for name in RAW_CSV_LINES))


def read_csv_lines(base_dir, dataset):
    (file,) = list_data_files(base_dir, f"daily/{dataset}/date=2024-05-01")
    return file.read_text().splitlines()


def test_daily_run_writes_staged_events_exports_and_serving_rows(
    tmp_path, files, tables
):
    run_daily(write_raw_inputs(tmp_path), files, tables, run_date=may(2))
    assert (
        read_csv_lines(tmp_path, "staged/ads_views") == RAW_CSV_LINES["ads_views"][:-2]
    )
    assert read_csv_lines(tmp_path, "rankings/top_views") == [
        "advertiser_id,product_id,views",
        "A,p,1",
    ]
    exported = read_csv_lines(tmp_path, "rankings/top_ctr")
    assert exported == ["advertiser_id,product_id,CTR", "A,NA,1.0", "A,0042,0.5"]
    assert stored(tables.read()) == Counter(FIRST_DAY_RANKINGS)


def test_rerun_without_events_clears_only_its_date_partition(tmp_path, files, tables):
    for run_date in (may(2), may(3)):
        run_daily(write_raw_inputs(tmp_path), files, tables, run_date)
    run_daily(
        write_raw_inputs(tmp_path, advertisers=["advertiser_id"]), files, tables, may(2)
    )
    assert (
        read_csv_lines(tmp_path, "staged/ads_views") == RAW_CSV_LINES["ads_views"][:1]
    )
    assert read_csv_lines(tmp_path, "rankings/top_ctr") == [
        "advertiser_id,product_id,CTR"
    ]
    assert files.staged("ads_views", may(2)).count() == 1
    assert stored(tables.read()) == Counter(SECOND_DAY_RANKINGS)


def test_daily_run_accepts_unnamed_index_column_and_rejects_rows_with_extra_fields(
    spark, tmp_path, files, tables
):
    indexed_lines = {
        name: [f"{index or ''},{line}" for index, line in enumerate(lines)]
        for name, lines in RAW_CSV_LINES.items()
    }
    malformed_line = "9,A,p,2024-05-01,surplus"
    indexed_lines["product_views"].append(malformed_line)
    inputs = write_raw_inputs(tmp_path, **indexed_lines)
    with pytest.raises(Exception, match="more fields than its header"):
        run_daily(inputs, files, tables, may(2))
    assert stored(tables.read()) == {}
    inputs = replace(inputs, quarantine=str(tmp_path / "quarantine"))
    run_daily(inputs, files, tables, may(2))
    assert stored(tables.read()) == Counter(FIRST_DAY_RANKINGS)
    assert row_multiset(inputs.quarantined(spark)) == {
        (malformed_line, "product_views"): 1
    }


@pytest.mark.parametrize("job", ["daily", "backfill"])
def test_interrupted_job_does_not_expose_partial_overwrite(spark, tmp_path, files, job):
    tables = AtomicServingTables(spark, str(tmp_path / "atomic"))
    inputs = write_raw_inputs(tmp_path)
    run_job = {
        "daily": lambda: run_daily(inputs, files, tables, may(2)),
        "backfill": lambda: backfill(inputs.read(spark), tables, may(2), may(2)),
    }[job]
    existing_rows = [
        ctr_row(1, "A", "old", 0.9),
        viewed(1, "A", "old", 9),
        *SECOND_DAY_RANKINGS,
    ]
    tables.load(table(spark, RANKINGS_SCHEMA, existing_rows))
    with stopping_half_way():
        run_job()
    assert stored(tables.read()) == Counter(existing_rows)
    run_job()
    assert stored(tables.read()) == Counter(FIRST_DAY_RANKINGS + SECOND_DAY_RANKINGS)


def test_export_sorts_by_rank_and_clears_stale_partitions(spark, tmp_path, files):
    ranking_keys = [(day, advertiser) for day in (1, 2) for advertiser in "AB"]
    daily_counts = [
        (*key, f"p{views * 7 % 12}", 0, 0, views)
        for key in ranking_keys
        for views in range(12)
    ]
    rankings_df = rank_events(
        TOP_VIEWS, make_event_logs(spark, daily_counts).product_views
    )
    files.export(
        TOP_VIEWS, table(spark, rankings_df.schema.toDDL(), rankings_df.collect()[::-1])
    )
    exported = list_data_files(tmp_path, "daily/rankings/top_views/date=2024-05-01")
    rows = [
        line.split(",")
        for file in exported
        for line in file.read_text().splitlines()[1:]
    ]
    assert [int(views) for _, _, views in rows] == [*range(11, 0, -1)] * 2
    files.export(TOP_VIEWS, rankings_df.filter("date = '2024-05-02'"))
    assert row_multiset(files.ranking(TOP_VIEWS), "date") == {(may(2),): 22}


def test_daily_run_fails_on_missing_column_before_writing(tmp_path, files, tables):
    inputs = write_raw_inputs(tmp_path, product_views=["advertiser_id,date"])
    with pytest.raises(MissingColumnError, match="product_id"):
        run_daily(inputs, files, tables, may(2))
    assert not list_data_files(tmp_path)


def test_daily_run_publishes_nothing_if_one_export_fails(tmp_path, files, tables):
    (tmp_path / "daily/rankings").mkdir(parents=True)
    (tmp_path / "daily/rankings/top_views").write_text("a file where a folder belongs")
    with pytest.raises(Exception, match="top_views"):
        run_daily(write_raw_inputs(tmp_path), files, tables, may(2))
    assert files.ranking(TOP_CTR, may(1)).count() == 2
    assert stored(tables.read()) == {}


@pytest.fixture
def logs(spark):
    """Return event logs with traffic on May 1, 3 and 4."""
    return make_event_logs(spark, [(day, "A", "p", 4, day, day) for day in (1, 3, 4)])


def expected_rankings(*days):
    ctr_rows = [ctr_row(day, "A", "p", day / 4) for day in days]
    return ctr_rows + [viewed(day, "A", "p", day) for day in days]


def test_backfill_overwrites_exactly_the_partitions_in_range(spark, logs, tables):
    tables.load(
        table(spark, RANKINGS_SCHEMA, [viewed(day, "A", "old", 9) for day in (1, 2, 4)])
    )
    backfill(logs, tables, first_run=may(2), last_run=may(4))
    assert stored(tables.read()) == Counter(
        [*expected_rankings(1, 3), viewed(4, "A", "old", 9)]
    )


def test_catch_up_fills_missing_partitions_per_table_and_is_idempotent(
    spark, logs, tables, tmp_path
):
    tables.load(table(spark, RANKINGS_SCHEMA, [viewed(1, "A", "old", 9)]))
    existing_files = list_data_files(tmp_path)
    missing_dates = catch_up(logs, tables, may(2), may(4))
    assert missing_dates == {
        TOP_CTR: {may(1), may(2), may(3)},
        TOP_VIEWS: {may(2), may(3)},
    }
    expected = [
        viewed(1, "A", "old", 9),
        ctr_row(1, "A", "p", 0.25),
        *expected_rankings(3),
    ]
    assert stored(tables.read()) == Counter(expected)
    all_files = list_data_files(tmp_path)
    catch_up(logs, tables, may(2), may(4))
    assert existing_files < all_files == list_data_files(tmp_path)


def test_resume_backfill_skips_checkpointed_dates_and_retries_the_rest(
    spark, logs, tables, tmp_path
):
    checkpoint = BackfillCheckpoint(spark, str(tmp_path / "progress"))
    job_args = (logs, tables, checkpoint, may(2), may(5))
    resume_backfill(*job_args, stop_after={TOP_CTR: may(2), TOP_VIEWS: may(2)})
    completed_files = list_data_files(tmp_path, "serving/**")
    with failing(BackfillCheckpoint, "record"):
        resume_backfill(*job_args, days_per_step=1)
    tables.append(table(spark, RANKINGS_SCHEMA, [viewed(4, "A", "left behind", 1)]))
    resume_backfill(*job_args)
    assert stored(tables.read()) == Counter(expected_rankings(1, 3, 4))
    assert completed_files < list_data_files(tmp_path)
    attempts = row_multiset(checkpoint.read(), "day(date)", "attempt")
    assert attempts == {(1, 1): 2, (2, 1): 2, (3, 2): 2, (4, 2): 2}
