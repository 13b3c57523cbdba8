"""Helpers for running streaming queries and writing micro-batches idempotently."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from adrank.runtime import scratch_scope, session_settings
from adrank.sources import storage
from adrank.sources.parquet import read_or_empty, overwrite_and_read


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType | str, **options: str | int
) -> DataFrame:
    """Read Parquet files from ``input_dir`` and its subdirectories as a stream."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(input_dir)


def write_stream_to_parquet(
    stream: DataFrame,
    path: str,
    checkpoint_dir: str,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Append each new row of a stream to a Parquet table exactly once.

    A streaming query clones its session on start, so ``settings`` apply only to this query.
    """
    with session_settings(stream.sparkSession, settings or {}):
        query = _start_query(
            stream.writeStream.format("parquet").option("path", path), checkpoint_dir
        )
    _await_and_stop(query)


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> None:
    """Call ``process_batch`` with each new batch and its ID. A restart may replay the last batch.

    Data materialized during a batch is released when the batch ends.
    """

    def process_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    _await_and_stop(
        _start_query(stream.writeStream.foreachBatch(process_in_scope), checkpoint_dir)
    )


def _start_query(writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
    """Start the query from its checkpoint to process all available data."""
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A Parquet table partitioned by batch ID."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless an earlier attempt succeeded, and return the stored rows."""
        partition_dir = self._folder(batch_id)
        if storage.exists(self.spark, f"{partition_dir}/_SUCCESS"):
            return self.spark.read.schema(df.schema).parquet(partition_dir)
        return overwrite_and_read(df, partition_dir)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or the whole table with its ``batch`` partition column."""
        if batch_id is None:
            return read_or_empty(self.spark, self.path, f"{self.schema}, batch bigint")
        return read_or_empty(self.spark, self._folder(batch_id), self.schema)

    def last_batch(self) -> int:
        """Return the highest batch ID written, or -1 if there is none."""
        partition_dirs = storage.list_dir(self.spark, self.path)
        return max(
            (int(name.removeprefix("batch=")) for name in partition_dirs), default=-1
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"
