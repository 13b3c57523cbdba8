"""Replay stored tables as file streams in event-time order."""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.runtime import run_concurrently
from adrank.sources import storage
from adrank.sources.ledger import Ledger
from adrank.streaming.runner import read_parquet_stream

# A task reads a whole row group regardless of split size, and should be able to sort it in memory.
_ROWS_PER_FILE = 3_000_000


def replay(
    tables: Sequence[DataFrame],
    consume: Callable[..., None],
    work_dir: str,
    time_column: str = "logged_at",
    num_chunks: int = 3,
    compression: str | None = None,
) -> None:
    """Replay all rows unchanged in chunks, calling ``consume`` with the streams after each.

    Each chunk covers the same ``time_column`` range in every table; null timestamps go in the
    first chunk. The job stops after each chunk and resumes from its checkpoint for the next.
    Rerunning with the same ``work_dir`` does not deliver duplicates.
    """
    spark = tables[0].sparkSession
    predicates = _build_time_range_predicates(tables[0], time_column, num_chunks)
    consumed = Ledger(spark, f"{work_dir}/done")
    pending = [
        chunk_idx
        for chunk_idx in range(len(predicates))
        if str(chunk_idx) not in consumed
    ]

    def stage_chunk(indices: tuple[int, int]) -> None:
        table_idx, chunk_idx = indices
        writer = (
            tables[table_idx]
            .filter(predicates[chunk_idx])
            .write.option("maxRecordsPerFile", _ROWS_PER_FILE)
        )
        writer.parquet(
            f"{work_dir}/waiting/{table_idx}/{chunk_idx}",
            "overwrite",
            compression=compression,
        )

    def deliver_chunk(table_idx: int, chunk_idx: int) -> DataFrame:
        input_dir = f"{work_dir}/inbox/{table_idx}"
        if not storage.exists(spark, f"{input_dir}/{chunk_idx}"):
            storage.create_dir(spark, input_dir)
            storage.move(
                spark,
                f"{work_dir}/waiting/{table_idx}/{chunk_idx}",
                f"{input_dir}/{chunk_idx}",
            )
        return read_parquet_stream(spark, input_dir, tables[table_idx].schema)

    run_concurrently(spark, stage_chunk, product(range(len(tables)), pending))
    for chunk_idx in pending:
        consume(
            *(deliver_chunk(table_idx, chunk_idx) for table_idx in range(len(tables)))
        )
        consumed.add(str(chunk_idx))


def _build_time_range_predicates(
    df: DataFrame, column: str, num_ranges: int
) -> list[str]:
    """Build predicates for equal-width time ranges. Every row matches exactly one."""
    min_time, max_time = df.agg(F.min(column), F.max(column)).first()
    if min_time == max_time or num_ranges < 2:
        return ["true"]
    bounds = [
        f"TIMESTAMP_NTZ '{min_time + (max_time - min_time) * i / num_ranges}'"
        for i in range(1, num_ranges)
    ]
    inner_ranges = [
        f"{column} >= {start} AND {column} < {end}"
        for start, end in zip(bounds, bounds[1:])
    ]
    return [
        f"{column} IS NULL OR {column} < {bounds[0]}",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]
