"""Pack documents into fixed-length sequences with little padding.

Uses shortest-pack-first histogram packing (Krell et al., 2021), which derives the packing patterns
and the number of sequences per pattern from the histogram of chunk lengths alone. Its cost is
therefore bounded by the sequence capacity, regardless of corpus size. Each chunk is then assigned
to a slot in a pattern by its rank among chunks of the same length.
"""

from collections.abc import Mapping
from functools import partial
from heapq import heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.llm.prefix_sums import with_prefix_sums
from adrank.llm.text import row_with_fields, row_struct
from adrank.llm.tokenizer import (
    split_into_chunks,
    encodable_text,
    serialize_token_ids,
    sizes_to_offsets,
    shared_encoder,
)
from adrank.llm.workers import Batches, map_batches
from adrank.operators.skew import disable_broadcast
from adrank.runtime import with_row_ids

# The chunk lengths in one sequence, in descending order.
PackingPattern = tuple[int, ...]


def chunk_documents(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the ids into full chunks and one remainder.

    Each chunk has ``doc_id``, its ``start`` offset in the document, ``length``, ``doc_tokens``, and
    ``ids`` as little-endian unsigned 32-bit integers. ``tokenizer`` is a file path readable by the
    executors. Null or empty text produces only ``end_id``. Rows with null or duplicate ids are
    chunked independently.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), encodable_text()),
        partial(_cut, tokenizer, capacity, end_id),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Only ``length`` is required; a null or a value outside 1 to ``capacity`` raises ``ValueError``.
    Chunks of equal length are ranked by row hash, which shuffles the documents deterministically.
    """
    # Sort only lengths and hashes. Token ids are materialized and shuffled once, in the final join.
    digest = F.xxhash64(F.col("row").cast("string"))
    materialized = with_row_ids(
        chunks.select("length", row_struct()).withColumn("digest", digest)
    )
    ranked = with_prefix_sums(
        materialized.drop("row"), [F.col("length"), F.col("digest")], rank=F.lit(1)
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(ranked.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    # Small enough to broadcast: at most 3 * capacity patterns, each with fewer than
    # sqrt(2 * capacity) distinct lengths.
    placements = chunks.sparkSession.createDataFrame(
        _build_placement_table(shortest_pack_first(histogram, capacity))
    )
    assignments = (
        ranked.join(F.broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row_id",
            "first_sequence + (rank - first_rank) % sequences AS sequence_id",
            "first_offset + length * ((rank - first_rank) div sequences) AS offset",
        )
    )
    output_row = row_with_fields(
        sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )
    return (
        materialized.join(disable_broadcast(assignments), "row_id")
        .select(output_row)
        .select("row.*")
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, chunk ``lengths`` and padded ``ids``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        chunks, F.sum("length").alias("used")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded_length = (
        F.when(F.bit_count("used") == 1, F.col("used")).otherwise(capacity).cast("int")
    )
    padded = F.rpad(ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))).alias(
        "ids"
    )
    return sequences.select(
        "sequence_id", F.col("pieces.length").alias("lengths"), padded
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[PackingPattern, int]]:
    """Return (pattern, sequence count) pairs that pack ``histogram[length]`` chunks of each length.

    Chunks are processed longest first. Each is appended to the shortest sequence if it fits, and
    otherwise starts a new one. Sequences with the same pattern are interchangeable, so they are
    extended in bulk.
    """
    heap: list[tuple[int, PackingPattern, int]] = []

    def push_pattern(pattern: PackingPattern, num_sequences: int) -> None:
        if pattern and num_sequences:
            heappush(heap, (sum(pattern), pattern, num_sequences))

    for length, num_pending in sorted(histogram.items(), reverse=True):
        while num_pending and heap and heap[0][0] + length <= capacity:
            _, pattern, num_sequences = heappop(heap)
            num_extended = min(num_sequences, num_pending)
            push_pattern((*pattern, length), num_extended)
            push_pattern(pattern, num_sequences - num_extended)
            num_pending -= num_extended
        num_full, remainder = divmod(num_pending, capacity // length)
        push_pattern((length,) * (capacity // length), num_full)
        push_pattern((length,) * remainder, 1)
    return sorted((pattern, num_sequences) for _, pattern, num_sequences in heap)


def _build_placement_table(patterns: list[tuple[PackingPattern, int]]) -> pa.Table:
    """Build a lookup table of the chunk rank range assigned to each length in each pattern."""
    runs, first_sequence = [], 0
    for pattern, num_sequences in patterns:
        offset = 0
        for length, group in groupby(pattern):
            repeats = len(list(group))
            runs.append((length, first_sequence, num_sequences, offset, repeats))
            offset += length * repeats
        first_sequence += num_sequences
    *columns, repeats = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    placements = dict(
        zip(("length", "first_sequence", "sequences", "first_offset"), columns)
    )
    rank_bounds = sizes_to_offsets(placements["sequences"] * repeats)
    return pa.table(
        placements | {"first_rank": rank_bounds[:-1], "end_rank": rank_bounds[1:]}
    )


def _cut(tokenizer: str, capacity: int, end_id: int, batches: Batches) -> Batches:
    for batch in batches:
        ids, doc_offsets = shared_encoder(tokenizer).encode(batch["text"], end_id)
        chunk_offsets, chunk_counts = split_into_chunks(doc_offsets, capacity)
        doc_indices = np.repeat(np.arange(batch.num_rows), chunk_counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": chunk_offsets[:-1] - doc_offsets[doc_indices],
                "length": np.diff(chunk_offsets),
                "doc_tokens": np.diff(doc_offsets)[doc_indices],
                "ids": serialize_token_ids(ids, chunk_offsets),
            }
        )
