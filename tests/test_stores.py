from collections import Counter

import pytest
from pyspark.sql import functions as F

from adrank import TOP_CTR, TOP_VIEWS
from adrank.operators.events import dated
from adrank.sources import storage
from adrank.sources.catalog import CatalogTables
from adrank.sources.csv_files import read_csv
from adrank.sources.ledger import Ledger
from adrank.sources.serving import AtomicServingTables, ServingTables
from tests.rows import (
    RANKINGS_SCHEMA,
    row_multiset,
    list_data_files,
    failing,
    may,
    ctr_row,
    stored,
    table,
    viewed,
)

OLD_ROWS = [
    ctr_row(1, "A", "p", 0.1),
    ctr_row(2, "A", "p", 0.2),
    viewed(1, "A", "p", 1),
]
NEW_ROWS = [
    ctr_row(1, "A", "q ", 1 / 3),
    ctr_row(1, "A", "q ", 1 / 3),
    viewed(1, "A", "q", 2**40),
]


def rankings(spark, rows):
    return dated(table(spark, RANKINGS_SCHEMA, rows))


@pytest.fixture
def folder(spark, tmp_path):
    tables = ServingTables(spark, str(tmp_path))
    tables.create()
    return tables


@pytest.fixture
def atomic(spark, tmp_path):
    tables = AtomicServingTables(spark, str(tmp_path))
    tables.create()
    return tables


@pytest.fixture(params=["folder", "atomic", "database"])
def store(request):
    return request.getfixturevalue(request.param)


def test_replace_preserves_files_in_other_partitions(spark, folder, tmp_path):
    folder.append(rankings(spark, OLD_ROWS))
    untouched_files = list_data_files(tmp_path) - list_data_files(
        tmp_path, "top_ctr/date=2024-05-01"
    )
    folder.replace(rankings(spark, NEW_ROWS), {TOP_CTR: [may(1)]})
    assert untouched_files and untouched_files < list_data_files(tmp_path)


def test_atomic_publish_exposes_only_last_successful_attempt(spark, atomic):
    with failing(storage, "move"):
        atomic.publish("first", rankings(spark, OLD_ROWS))
    assert stored(atomic.read()) == {}
    for _ in range(2):
        atomic.publish("first", rankings(spark, NEW_ROWS))
        assert stored(atomic.read()) == Counter(NEW_ROWS)


def test_atomic_replace_preserves_reader_snapshot_and_other_partitions(spark, atomic):
    atomic.append(rankings(spark, OLD_ROWS))
    snapshot_df = atomic.read()
    atomic.replace(rankings(spark, NEW_ROWS), {TOP_CTR: [may(1)], TOP_VIEWS: [may(1)]})
    assert stored(snapshot_df) == Counter(OLD_ROWS) and stored(
        atomic.read()
    ) == Counter([*NEW_ROWS, OLD_ROWS[1]])
    (shared_file,) = set(snapshot_df.inputFiles()) & set(atomic.read().inputFiles())
    assert "date=2024-05-02" in shared_file


def test_atomic_create_rejects_existing_non_atomic_tables(spark, folder):
    with pytest.raises(ValueError, match="plain serving tables"):
        AtomicServingTables(spark, folder.path).create()


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden"])
def test_ledger_rejects_unsafe_path_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="may hold only"):
        Ledger(spark, str(tmp_path)).add(name)


def test_catalog_tables_are_typed_date_partitioned_and_readable_by_name(
    spark, tmp_path
):
    catalog = CatalogTables(spark, "rankings_by_name", str(tmp_path))
    catalog.create()
    catalog.load(rankings(spark, NEW_ROWS))
    catalog.create()
    views_df = spark.table("rankings_by_name.top_views")
    assert views_df.dtypes[2:] == [("views", "bigint"), ("date", "date")]
    assert stored(catalog.read()) == Counter(NEW_ROWS)
    assert list_data_files(tmp_path, "top_ctr/date=2024-05-01")
    with pytest.raises(ValueError, match="plain database name"):
        CatalogTables(spark, "two words", str(tmp_path))


def test_catalog_recovers_partitions_and_load_preserves_other_dates(spark, tmp_path):
    for database, rows in {
        "first_session": OLD_ROWS,
        "second_session": NEW_ROWS,
    }.items():
        catalog = CatalogTables(spark, database, str(tmp_path))
        catalog.create()
        catalog.load(rankings(spark, rows))
    assert stored(catalog.read()) == Counter([*NEW_ROWS, OLD_ROWS[1]])


def test_read_csv_preserves_ids_as_strings(spark, tmp_path):
    (tmp_path / "ids.csv").write_text('product_id,n\n0042,1\nNA,1\n" a,""b"" ",1\n,1\n')
    ids = row_multiset(read_csv(spark, str(tmp_path)), "product_id")
    assert set(ids) == {("0042",), ("NA",), (' a,"b" ',), (None,)}


@pytest.mark.parametrize("unnamed", ["", ",", ",,"])
def test_read_csv_fails_on_mismatched_headers_instead_of_swapping_columns(
    spark, tmp_path, unnamed
):
    (tmp_path / "1.csv").write_text(
        f"{unnamed}advertiser_id,product_id\n{unnamed}A,p\n"
    )
    assert read_csv(spark, str(tmp_path)).first()[-2:] == ("A", "p")
    (tmp_path / "2.csv").write_text(
        f"{unnamed}product_id,advertiser_id\n{unnamed}p,A\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).agg(F.max("advertiser_id")).collect()


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_records_with_extra_fields_raise_or_are_quarantined(
    spark, tmp_path, multiline
):
    # These malformed records are synthetic test data.
    malformed_records = ["2,c,d,x", '3,"e,f",,']
    lines = [",a.b,n", '0,"a,""b""",1', *malformed_records, '4,"short,"']
    (tmp_path / "in.csv").write_text("\n".join(lines) + "\n")
    path = str(tmp_path / "in.csv")
    quarantine_path = str(tmp_path / "quarantine")
    with pytest.raises(Exception, match="more fields than its header"):
        read_csv(spark, path, multiline).count()
    valid_df = read_csv(spark, path, multiline, quarantine_path)
    assert valid_df.columns == ["Unnamed: 0", "a.b", "n"] and valid_df.count() == 2
    assert row_multiset(valid_df) == {("0", 'a,"b"', "1"): 1, ("4", "short,", None): 1}
    assert row_multiset(spark.read.parquet(quarantine_path), "text") == Counter(
        (text,) for text in malformed_records
    )
