"""Read and write a corpus as flat files of token ids that can be memory-mapped for training.

A folder contains a Parquet ``manifest`` and three little-endian files for each part it lists:

- ``NAME.tokens``: unsigned ids of ``id_width`` bytes each (2 if the vocabulary fits, otherwise 4).
- ``NAME.offsets``: unsigned 64-bit; each document's start offset in the part, plus the end offset.
- ``NAME.doc_ids``: signed 64-bit. Documents with a null id sort last and have no entry.

The manifest's ``token_base`` and ``document_base`` are prefix sums that give each part's global
offsets. Every task attempt writes under a unique name, and the manifest lists only the attempts
that Spark accepted, so orphaned files from a lost executor are never read.
"""

import uuid
from contextlib import ExitStack
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.prefix_sums import with_prefix_sums
from adrank.llm.tokenizer import encodable_text, serialize_token_ids, shared_encoder
from adrank.llm.workers import MAX_BATCH_BYTES, Batches, map_batches
from adrank.runtime import scratch_scope
from adrank.sources import storage


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0
) -> None:
    """Tokenize each row, append ``end_id``, and write the ids by ascending ``doc_id``, nulls last.

    Executors must be able to read ``tokenizer`` as a file and access ``folder`` through a mount or
    an Arrow-supported file system. Raises ``FileExistsError`` if the folder has a manifest. Null
    or empty text is encoded as just ``end_id``. Rows that share an id are sorted by a hash of
    their text, and duplicate rows are preserved.
    """
    spark = docs.sparkSession
    if storage.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    storage.create_dir(spark, folder)
    sort_cols = F.asc_nulls_last("doc_id"), "digest"
    texts_df = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("digest")
    )
    sorted_df = texts_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    parts_df = map_batches(
        sorted_df.select("doc_id", encodable_text()),
        partial(_write_part, storage.qualify_path(spark, folder), tokenizer, end_id),
        "part long, name string, id_width long, documents long, tokens long",
    )
    with scratch_scope(spark):
        sum_cols = {"token_base": F.col("tokens"), "document_base": F.col("documents")}
        with_prefix_sums(parts_df, [F.col("part")], **sum_cols).write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    The ids are returned as little-endian unsigned 32-bit integers, whatever their width on disk.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    num_partitions = (manifest.agg(F.max("part")).first()[0] or 0) + 1
    return map_batches(
        manifest.repartitionById(num_partitions, F.col("part").cast("int")),
        partial(_read_parts, storage.qualify_path(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_array(
    uri: str, dtype: str, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Read a slice of a flat file, using a memory map if it is local or a range read otherwise."""
    file_system, path = _resolve_filesystem(uri)
    is_local = isinstance(file_system, LocalFileSystem)
    item_size = np.dtype(dtype).itemsize
    with pa.memory_map(path) if is_local else file_system.open_input_file(path) as file:
        end = file.size() if stop is None else min(item_size * stop, file.size())
        file.seek(min(item_size * start, end))
        return np.frombuffer(file.read_buffer(end - file.tell()), dtype)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_part(folder: str, tokenizer: str, end_id: int, batches: Batches) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = shared_encoder(tokenizer)
    id_width = 2 if max(encoder.vocabulary_size - 1, end_id) < 2**16 else 4
    partition_id = TaskContext.get().partitionId()
    name = f"{partition_id:06d}-{uuid.uuid4().hex}"
    file_system, path = _resolve_filesystem(f"{folder}/{name}")
    num_docs = num_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, doc_id_file = (
            stack.enter_context(file_system.open_output_stream(f"{path}.{suffix}"))
            for suffix in ("tokens", "offsets", "doc_ids")
        )
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            ids, offsets = encoder.encode(batch["text"], end_id)
            token_file.write(ids.astype(f"<u{id_width}"))
            offset_file.write((num_tokens + offsets[1:]).astype("<u8"))
            doc_id_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            num_docs, num_tokens = num_docs + batch.num_rows, num_tokens + len(ids)
    entry = {
        "part": partition_id,
        "name": name,
        "id_width": id_width,
        "documents": num_docs,
    }
    yield pa.RecordBatch.from_pylist([entry | {"tokens": num_tokens}])


def _read_parts(folder: str, batches: Batches) -> Batches:
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        stem = f"{folder}/{part['name']}"
        offsets = read_array(f"{stem}.offsets", "<u8").view("<i8")
        start = 0
        while start < part["documents"]:
            stop = min(
                offsets.searchsorted(offsets[start] + MAX_BATCH_BYTES // 4),
                part["documents"],
            )
            bounds = offsets[start : stop + 1]
            ids = read_array(
                f"{stem}.tokens", f"<u{part['id_width']}", bounds[0], bounds[-1]
            )
            doc_ids = pa.array(read_array(f"{stem}.doc_ids", "<i8", start, stop))
            null_doc_ids = pa.nulls(stop - start - len(doc_ids), pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays([doc_ids, null_doc_ids]),
                    "start": part["token_base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": serialize_token_ids(ids, bounds - bounds[0]),
                }
            )
            start = stop
