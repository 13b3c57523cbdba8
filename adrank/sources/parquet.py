"""Read and write helpers for unpartitioned and date-partitioned Parquet tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adrank.functions.dates import is_date_in
from adrank.runtime import run_concurrently
from adrank.sources import storage


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not storage.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_partitions(
    spark: SparkSession, path: str, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the given partition directories of the table at ``path``."""
    if not folders:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def overwrite_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def collect_distinct_dates(rows: DataFrame) -> set[date | None]:
    """Collect the distinct ``date`` values. Cardinality is bounded regardless of row count."""
    return {row.date for row in rows.select("date").distinct().collect()}


def day_folder(day: date | None) -> str:
    """Return Spark's partition directory name for a date."""
    return f"date={day.isoformat() if day else '__HIVE_DEFAULT_PARTITION__'}"


def partition_writer(
    rows: DataFrame,
    *partitions: str,
    order: Sequence[str] = ("advertiser_id",),
    rebalance: bool = True,
) -> DataFrameWriter:
    """Return a writer configured for dynamic partition overwrite.

    Rebalancing splits large partitions and merges small ones to produce evenly sized files.
    Disabling it avoids the shuffle, but each task writes a file per partition value it holds.
    The default ``order`` enables row group skipping for lookups by advertiser.
    """
    return (
        (rows.hint("rebalance", *partitions) if rebalance else rows)
        .sortWithinPartitions(*partitions, *order)
        .write.partitionBy(*partitions)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table partitioned by ``date``. Only one job may write to it at a time.

    ``rebalance`` can be disabled when each task holds rows for only a few dates.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    rebalance: bool = True

    def create(self) -> None:
        """Create the table if it does not exist."""
        storage.create_dir(self.spark, self.path)

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Read the whole table, or only ``days`` without listing files in other partitions."""
        if days is None:
            return read_or_empty(self.spark, self.path, self.schema)
        partition_dirs = [self._folder(day) for day in self._with_folder(days)]
        return read_partitions(self.spark, self.path, partition_dirs, self.schema)

    def days_with(self, subdir: str) -> list[date]:
        """Return the dates whose partition directory contains ``subdir``."""
        return [
            date.fromisoformat(partition_dir.removeprefix("date="))
            for partition_dir in storage.list_dir(self.spark, self.path)
            if partition_dir.startswith("date=")
            and storage.exists(self.spark, f"{self.path}/{partition_dir}/{subdir}")
        ]

    def append(self, rows: DataFrame) -> None:
        """Append rows to their date partitions."""
        self._writer(rows).mode("append").parquet(self.path)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the date partitions present in ``rows``."""
        self._writer(rows).parquet(self.path)

    def replace(self, rows: DataFrame, days: Iterable[date | None]) -> None:
        """Overwrite the partitions for ``days``, truncating any that have no data in ``rows``."""
        days = set(days)
        if not days:
            return
        old_files = {day: self._file_names(day) for day in self._with_folder(days)}
        self.overwrite(rows.filter(is_date_in(days)))
        # Dynamic overwrite skips partitions with no new rows, so unchanged files are stale.
        stale_dates = [
            day for day, files in old_files.items() if self._file_names(day) == files
        ]
        run_concurrently(self.spark, self._write_empty, stale_dates)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return partition_writer(self._conform(rows), "date", rebalance=self.rebalance)

    def _folder(self, day: date | None) -> str:
        return f"{self.path}/{day_folder(day)}"

    def _file_names(self, day: date | None) -> list[str]:
        return storage.list_dir(self.spark, self._folder(day))

    def _with_folder(self, days: Iterable[date | None]) -> set[date | None]:
        partition_dirs = set(storage.list_dir(self.spark, self.path))
        return {day for day in days if day_folder(day) in partition_dirs}

    def _write_empty(self, day: date | None) -> None:
        empty_df = create_empty_df(self.spark, self.schema).drop("date")
        empty_df.write.mode("overwrite").parquet(self._folder(day))

    def _conform(self, rows: DataFrame) -> DataFrame:
        fields = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return rows.select(
            *(F.col(f"`{field.name}`").cast(field.dataType) for field in fields)
        )
