"""Run this package's Python code on executors in size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adrank.runtime import create_scratch_dir
from adrank.sources import storage

Batches = Iterator[pa.RecordBatch]

MAX_BATCH_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def map_batches(
    df: DataFrame, batch_fn: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` over non-empty batches of at most ``MAX_BATCH_BYTES``.

    A row that exceeds the limit is passed as a single-row batch.
    """
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: batch_fn(_split_oversized_batches(batches)), schema
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, unless Spark already distributes it as an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        path = f"{create_scratch_dir(spark, 'code')}/{_PACKAGE_DIR.name}-modules.zip"
        storage.write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(storage.qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)


def _split_oversized_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > MAX_BATCH_BYTES:
            midpoint = batch.num_rows // 2
            yield from _split_oversized_batches(
                (batch.slice(0, midpoint), batch.slice(midpoint))
            )
        elif batch.num_rows:
            yield batch
