from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adrank.llm import sharding
from adrank.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

RANDOM = Random(1)
SIZES = {
    "small groups": [RANDOM.randint(1, 60) for _ in range(300)],
    "long tail": [int(RANDOM.paretovariate(1.1) * 10) for _ in range(300)],
    "one giant": [*[10] * 100, 5000, *[10] * 150],
    "all tied": [7] * 7,
}


def reference_min_max_shard_size(sizes, num_shards):
    """Minimize the largest shard size over all contiguous partitions using dynamic programming."""
    prefix_sums = list(accumulate(sizes, initial=0))

    @cache
    def min_max_size(end, num_parts):
        if num_parts == 1:
            return prefix_sums[end]
        return min(
            max(min_max_size(i, num_parts - 1), prefix_sums[end] - prefix_sums[i])
            for i in range(end + 1)
        )

    return min_max_size(len(sizes), num_shards)


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert list(shards) == list(range(len(shards)))
    return list(shards.values())


@pytest.mark.parametrize("case", SIZES)
def test_contiguous_sharding_minimizes_max_shard_size(spark, case):
    sizes = SIZES[case]
    docs_df = documents(
        spark, [(doc_id, "x" * (size - 1)) for doc_id, size in enumerate(sizes)]
    )
    shards = group_by_shard(assign_shards(docs_df, 6, group=F.col("doc_id")))
    shard_sizes = [sum(row.size for row in shard) for shard in shards]
    assert [row.doc_id for shard in shards for row in shard] == list(range(len(sizes)))
    assert len(shard_sizes) == 6 and max(shard_sizes) == reference_min_max_shard_size(
        sizes, 6
    )
    assert case != "one giant" or shard_sizes == [500, 500, 5000, 500, 500, 500]


@pytest.mark.parametrize("held_pages", [12, 64])
def test_many_shards_are_split_optimally_with_batched_page_reads(
    spark, monkeypatch, held_pages
):
    batch_sizes = []
    original_read = sharding._BoundaryIndex._read

    def spy_read(boundary_index, pages):
        batch_sizes.append(len(pages))
        original_read(boundary_index, pages)

    monkeypatch.setattr(sharding._BoundaryIndex, "_read", spy_read)
    monkeypatch.setattr(sharding, "_CACHED_PAGES", held_pages)
    monkeypatch.setattr(sharding, "_PAGES_PER_READ", held_pages)
    sizes = SIZES["small groups"]
    docs_df = documents(
        spark, [(doc_id, "x" * (size - 1)) for doc_id, size in enumerate(sizes)]
    )
    shards = group_by_shard(assign_shards(docs_df, 40, group=F.col("doc_id")))
    shard_sizes = [sum(row.size for row in shard) for shard in shards]
    assert len(shard_sizes) == 40 and max(shard_sizes) == reference_min_max_shard_size(
        sizes, 40
    )
    # The 300 groups span 17 pages, which either load in one read or cause cache evictions.
    assert (
        batch_sizes == [17]
        if held_pages > 17
        else len(batch_sizes) > 2 and max(batch_sizes) <= held_pages
    )


def test_colocates_duplicates_and_writes_edge_case_rows_in_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 50_000),
        *(generate_text(n % 20, 9) for n in range(60)),
    ]
    rows = [*enumerate(texts), *[(None, "a copy", None, None)] * 30]
    sharded_df = assign_shards(with_conflicting_columns(documents(spark, rows)), 4)
    shards = group_by_shard(sharded_df)
    actual = Counter(
        (row.doc_id, row.size, row.rank) for shard in shards for row in shard
    )
    assert actual == Counter(
        (row[0], len((row[1] or "").encode()) + 1, "my rank") for row in rows
    )
    texts_by_shard = [{row.text or "" for row in shard} for shard in shards]
    assert sum(map(len, texts_by_shard)) == len(set.union(*texts_by_shard))
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_id, shard in enumerate(shards):
        files = sorted(tmp_path.glob(f"shards/shard={shard_id}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(shard)))


@pytest.mark.parametrize("count", [0, 3])
def test_one_shard_per_group_when_fewer_groups_than_shards(spark, count):
    docs_df = documents(spark, [(doc_id, str(doc_id)) for doc_id in range(count)])
    assert [len(shard) for shard in group_by_shard(assign_shards(docs_df, 8))] == [
        1
    ] * count
