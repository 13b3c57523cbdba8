"""Read and write CSV files with headers: raw inputs, staged partitions and ranking exports."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adrank.functions.csv_text import split_fields
from adrank.sources import storage
from adrank.sources.parquet import day_folder

# RFC 4180 with whitespace preserved. Only empty fields are read as null.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Limit file size because multiline CSV is not splittable: each file is read by a single task.
_ROWS_PER_FILE = 250_000
_CORRUPT_RECORD_COLUMN = "_misfit_record"


def read_csv(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read CSV with a header, keeping all columns as strings to preserve IDs such as 0042 or NA.

    Unnamed columns become "Unnamed: N", where N is the zero-based index. Mismatched headers across
    files fail the read rather than misaligning columns. Missing fields are null. Records with extra
    fields are never truncated: they fail the read or, if ``quarantine_path`` is set, have their raw
    ``text`` written there at the cost of an extra scan.

    ``multiline`` allows line breaks in quoted fields, but prevents splitting a file across tasks.
    """
    records_df = _read_records(spark, path, multiline)
    *fields, _ = (F.col(f"`{name.replace('`', '``')}`") for name in records_df.columns)
    has_missing_fields = fields[-1].isNull() & (
        F.size(split_fields(F.col(_CORRUPT_RECORD_COLUMN))) <= len(fields)
    )
    has_extra_fields = F.isnotnull(
        _CORRUPT_RECORD_COLUMN
    ) & ~has_missing_fields.eqNullSafe(True)
    if quarantine_path:
        rejected_df = records_df.filter(has_extra_fields).select(
            F.col(_CORRUPT_RECORD_COLUMN).alias("text")
        )
        rejected_df.write.mode("overwrite").parquet(f"{quarantine_path}/fault=overlong")
        return records_df.filter(~has_extra_fields).select(*fields)
    error_message = F.concat(
        F.lit(f"a record of {path} has more fields than its header: "),
        _CORRUPT_RECORD_COLUMN,
    )
    return records_df.filter(
        F.isnull(F.assert_true(~has_extra_fields, error_message))
    ).select(*fields)


def _read_records(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read CSV, appending a column with the raw text of records that have the wrong field count."""

    def build_reader(**overrides: bool) -> DataFrameReader:
        options = {
            "multiLine": multiline,
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
            **overrides,
        }
        return spark.read.options(**CSV_OPTIONS | options)

    header = [
        name or "" for name in build_reader(header=False).csv(path).first() or [None]
    ]
    column_names = [name or f"Unnamed: {index}" for index, name in enumerate(header)]
    # Spark validates headers against the schema, which can have at most one unnamed column.
    can_validate_header = header.count("") < 2
    schema_columns = [
        *(header if can_validate_header else column_names),
        _CORRUPT_RECORD_COLUMN,
    ]
    schema = StructType([StructField(name, StringType()) for name in schema_columns])
    if not can_validate_header:
        header_check_df = build_reader(enforceSchema=False, columnPruning=True).csv(
            path, schema
        )
        header_check_df.drop(
            _CORRUPT_RECORD_COLUMN, *set(column_names) - set(header)
        ).write.mode("append").format("noop").save()
    records_df = build_reader(
        enforceSchema=not can_validate_header, columnPruning=False
    ).csv(path, schema)
    return records_df.toDF(*column_names, _CORRUPT_RECORD_COLUMN).withColumn(
        _CORRUPT_RECORD_COLUMN, F.btrim(_CORRUPT_RECORD_COLUMN, F.lit("\r\n"))
    )


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` to a directory of CSV files. Empty input produces a header-only file."""
    writer = df.write.mode("overwrite").options(
        **CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(path, compression=compression)


@dataclass(frozen=True)
class DatePartitionedCsv:
    """A CSV table partitioned by date, with the date encoded in each directory name."""

    spark: SparkSession
    path: str

    def write(self, df: DataFrame, day: date) -> None:
        """Overwrite a single date partition."""
        write_csv(df, f"{self.path}/{day_folder(day)}")

    def write_days(self, df: DataFrame, days: Iterable[date] | None = None) -> None:
        """Overwrite the partitions for ``days`` (default: all), even those with no rows in ``df``.

        Row order is preserved within each partition.
        """

        def list_files(partition_dir: str) -> list[str]:
            return storage.list_dir(self.spark, f"{self.path}/{partition_dir}")

        partition_dirs = list_files("") if days is None else map(day_folder, days)
        old_files = {
            partition_dir: list_files(partition_dir)
            for partition_dir in partition_dirs
            if partition_dir.startswith("date=")
        }
        writer = df.write.mode("overwrite").options(
            **CSV_OPTIONS, partitionOverwriteMode="dynamic"
        )
        writer.partitionBy("date").csv(self.path)
        # Dynamic overwrite skips partitions with no new rows, so clear any with unchanged files.
        for partition_dir in old_files:
            if list_files(partition_dir) == old_files[partition_dir]:
                write_csv(df.drop("date").limit(0), f"{self.path}/{partition_dir}")

    def read(self, day: date) -> DataFrame:
        """Read one partition as strings and add its ``date``, without listing other partitions."""
        return self._reader.csv(f"{self.path}/{day_folder(day)}").withColumn(
            "date", F.lit(day)
        )

    def read_days(self, header: Sequence[str]) -> DataFrame:
        """Read all date partitions. Every file must match ``header`` exactly."""
        schema = ", ".join([*(f"`{name}` string" for name in header), "date date"])
        return self._reader.schema(schema).csv(self.path)

    @property
    def _reader(self) -> DataFrameReader:
        """A reader that skips raw input validation, since these files were written by Spark."""
        return self.spark.read.options(
            **CSV_OPTIONS, enforceSchema=False, multiLine=True
        )
