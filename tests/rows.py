"""Test helpers for building small DataFrames and inspecting results and output files."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adrank.operators.events import EventLogs
from adrank.sources import parquet

ADS_SCHEMA = "advertiser_id string, product_id string, type string, date string"
VIEWS_SCHEMA = "advertiser_id string, product_id string, date string"
RANKINGS_SCHEMA = "model string, date string, advertiser_id string, product_id string, ctr double, views bigint"


def may(day: int) -> date:
    return date(2024, 5, day)


def at(day: int, time_of_day: str) -> datetime:
    return datetime.fromisoformat(f"{may(day)} {time_of_day}")


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def advertisers(spark: SparkSession, *ids: str | None) -> DataFrame:
    return table(
        spark, "advertiser_id string", [(advertiser_id,) for advertiser_id in ids]
    )


def files(spark: SparkSession, bodies: dict[str, str]) -> DataFrame:
    return table(spark, "file_name string, body string", list(bodies.items()))


def ctr_row(
    day: int | str, advertiser_id: str | None, product_id: str | None, ctr: float | None
) -> tuple:
    """Build a rankings table row for the ``topctr`` model."""
    return "topctr", _to_date_string(day), advertiser_id, product_id, ctr, None


def viewed(
    day: int | str, advertiser_id: str | None, product_id: str | None, views: int | None
) -> tuple:
    """Build a rankings table row for the ``topviews`` model."""
    return "topviews", _to_date_string(day), advertiser_id, product_id, None, views


def make_event_logs(
    spark: SparkSession, daily_counts: list[tuple], active: str = "AB"
) -> EventLogs:
    """Build event logs from ``(day, advertiser_id, product_id, impressions, clicks, views)`` tuples."""
    ads, views = [], []
    for (
        day,
        advertiser_id,
        product_id,
        num_impressions,
        num_clicks,
        num_views,
    ) in daily_counts:
        ads += [
            (advertiser_id, product_id, "impression", _to_date_string(day))
        ] * num_impressions
        ads += [(advertiser_id, product_id, "click", _to_date_string(day))] * num_clicks
        views += [(advertiser_id, product_id, _to_date_string(day))] * num_views
    advertisers_df = advertisers(spark, *active)
    return EventLogs(
        table(spark, ADS_SCHEMA, ads), table(spark, VIEWS_SCHEMA, views), advertisers_df
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row. ``columns`` may be SQL expressions."""
    return Counter(tuple(row) for row in df.selectExpr(*(columns or ["*"])).collect())


def stored(rankings_df: DataFrame) -> Counter:
    """Return a multiset of ranking rows in the format of :func:`ctr_row` and :func:`viewed`."""
    return row_multiset(
        rankings_df,
        "model",
        "string(date)",
        "advertiser_id",
        "product_id",
        "ctr",
        "views",
    )


def list_data_files(directory: Path, pattern: str = "**") -> set[Path]:
    """Return the part files written by Spark. Each write generates new file names."""
    return set(directory.glob(f"{pattern}/part-*"))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_partitionings(df: DataFrame) -> list[str]:
    """Return the partitioning of each shuffle exchange in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"- Exchange (.*)", plan)


@contextmanager
def failing(owner: object, name: str, after_call: bool = False):
    """Simulate a crash just before or after a function call and assert that the block raises."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if after_call:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def stopping_half_way():
    """Simulate a crash after half of the rows are written and assert that the block raises."""
    original_writer = parquet.partition_writer

    def make_partial_writer(df, *args, **kwargs):
        return original_writer(df.limit(df.count() // 2), *args, **kwargs)

    def fail_after(write_fn):
        def write_and_fail(partitioned_table, df):
            write_fn(partitioned_table, df)
            raise RuntimeError("stopped by the test")

        return write_and_fail

    patched_methods = {
        name: fail_after(getattr(parquet.DatePartitionedTable, name))
        for name in ("append", "overwrite")
    }
    with (
        patch.object(parquet, "partition_writer", make_partial_writer),
        patch.multiple(parquet.DatePartitionedTable, **patched_methods),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


@contextmanager
def recorded_writes():
    """Capture the DataFrames written as Parquet within the block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", spy_write):
        yield written_dfs


@contextmanager
def recorded_shuffles():
    """Capture the planned shuffle partitionings of every Parquet write within the block."""
    partitionings = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        partitionings.extend(get_shuffle_partitionings(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", spy_write):
        yield partitionings


@contextmanager
def counted_rows():
    """Capture per-operator output row counts for every Parquet write within the block."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def visit(node):
        if node.metrics().contains("numOutputRows"):
            row_counts.append(node.metrics().apply("numOutputRows").value())
        if node.nodeName().endswith("QueryStage"):
            visit(node.plan())
        for i in range(node.children().size()):
            visit(node.children().apply(i))

    def spy_write(writer, *args, **kwargs):
        row_counts.append(len(writer._df.collect()))
        plan = writer._df._jdf.queryExecution().executedPlan()
        visit(plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", spy_write):
        yield row_counts


def _to_date_string(day: int | str) -> str:
    return may(day).isoformat() if isinstance(day, int) else day
