"""Contiguous shards whose largest is as small as it can be.

The groups are laid out in order, and prefix sums give the byte offset at which each starts. A
capacity is feasible if filling one shard after the other up to it reaches the end. Binary search
finds the smallest feasible capacity, and the shards are cut where that filling cuts.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.llm.prefix_sums import with_prefix_sums
from adrank.llm.text import null_to_empty, row_with_fields
from adrank.runtime import materialize, scratch_scope

_CACHED_PAGES = 256
_PAGES_PER_READ = 64


def assign_shards(
    docs: DataFrame,
    shards: int,
    group: Column | None = None,
    carry: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """For each row: the ``carry`` columns, ``size``, ``shard`` from 0, and ``slot`` from 0 in it.

    A row's size is its text's UTF-8 bytes plus 1; a null text is an empty one. Rows with an equal
    ``group`` stay together, and the groups follow each other in its order, null first. By default
    it is a hash of the text, which keeps copies together and shuffles the rest. Within a group,
    rows are ordered by id, null first; repeated rows get neighbouring slots.

    A group larger than the capacity has a shard to itself, so it does not unbalance the others.
    Shards are left empty only if there are fewer groups than shards.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    digest = F.xxhash64(null_to_empty("text"))
    sized = docs.select(
        F.struct(*carry).alias("row"),
        (digest if group is None else group).alias("group"),
        "doc_id",
        digest.alias("digest"),
        (F.octet_length(null_to_empty("text")).cast("long") + 1).alias("size"),
    )
    order = [F.col(name) for name in ("group", "doc_id", "digest")]
    laid_out = with_prefix_sums(sized, order, offset=F.col("size"), rank=F.lit(1))
    with scratch_scope(docs.sparkSession):
        firsts = (F.min(name).alias(name) for name in ("offset", "rank"))
        groups = laid_out.groupBy("group").agg(*firsts, F.sum("size").alias("size"))
        first_ranks = _get_shard_start_ranks(
            materialize(groups.drop("group").orderBy("offset")), shards
        )
    starts = F.array(*(F.lit(rank).cast("long") for rank in first_ranks))
    shard = F.size(F.filter(starts, lambda start: start <= F.col("rank"))) - 1
    slot = F.col("rank") - F.get(starts, "shard")
    placed = row_with_fields(size=F.col("size"), shard=F.col("shard"), slot=slot)
    return laid_out.withColumn("shard", shard).select(placed).select("row.*")


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write rows to a new folder, as ``shard=N/`` with files whose names follow the slots."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


class _BoundaryIndex:
    """Looks up group boundaries without holding them all.

    For n groups, the bytes are divided into about sqrt(n) pages. Only each page's first and last
    boundary are held. A page's other boundaries are read when a cut falls between those two, in
    one job with the pages that the next cuts are likely to need.
    """

    def __init__(self, groups: DataFrame, count: int, total: int) -> None:
        self._groups = groups
        self.page_bytes = -(-total // math.isqrt(count))
        pages = groups.groupBy(F.expr(f"offset div {self.page_bytes}"))
        self._ends = {
            page[1:] for page in pages.agg(F.min("offset"), F.max("offset")).collect()
        }
        self._outline = sorted({total}.union(*self._ends))
        self._pages: dict[tuple[int, int], np.ndarray] = {}

    def rough(self, offset: int) -> tuple[int, int]:
        """The held boundary at or before an offset, and the first one after it."""
        return _find_adjacent_boundaries(self._outline, offset)

    def exact(self, offset: int, stride: int) -> tuple[int, int]:
        """The same among all boundaries. The next offsets asked for lie about ``stride`` apart."""
        ends = self.rough(offset)
        if self._is_unread(ends):
            coming = range(offset, self._outline[-1], stride)[:_PAGES_PER_READ]
            self._read(sorted(filter(self._is_unread, set(map(self.rough, coming)))))
        return _find_adjacent_boundaries(self._pages.get(ends, ends), offset)

    def _is_unread(self, ends: tuple[int, int]) -> bool:
        return ends in self._ends and ends not in self._pages

    def _read(self, pages: list[tuple[int, int]]) -> None:
        inside = reduce(or_, (F.col("offset").between(*ends) for ends in pages))
        offsets = np.sort(
            self._groups.filter(inside).select("offset").toArrow()["offset"]
        )
        for ends in pages:
            first, last = offsets.searchsorted(ends)
            self._pages[ends] = offsets[first : last + 1].copy()
        self._pages = dict(list(self._pages.items())[-_CACHED_PAGES:])


def _find_adjacent_boundaries(
    boundaries: Sequence[int], offset: int
) -> tuple[int, int]:
    after = bisect_right(boundaries, offset)
    return int(boundaries[after - 1]), int(boundaries[after])


def _get_shard_start_ranks(groups: DataFrame, shards: int) -> list[int]:
    """The rank of the first row of each shard that has rows."""
    count, total = groups.agg(F.count("*"), F.sum("size")).first()
    last_groups = groups.orderBy(F.desc("offset")).take(shards)[::-1]
    if count <= shards:
        return [group["rank"] for group in last_groups] or [0]
    boundaries = _BoundaryIndex(groups, count, total)

    def fill(capacity: int, exactly: bool) -> list[int]:
        neighbours = (
            partial(boundaries.exact, stride=capacity) if exactly else boundaries.rough
        )
        cuts = [0]
        for _ in range(shards):
            limit = cuts[-1] + capacity
            fitting, next_one = neighbours(limit) if limit < total else (total, total)
            cuts.append(fitting if fitting > cuts[-1] else next_one)
        return cuts

    def smallest(low: int, high: int, exactly: bool) -> int:
        tried = range(max(low, 1), high + 1)
        return tried[
            bisect_left(tried, True, key=lambda size: fill(size, exactly)[-1] == total)
        ]

    # Moving every cut to a boundary that is held changes no shard by more than a page. So the
    # search among those leaves a narrow range, in which only a few pages have to be read.
    rough = smallest(1, total, exactly=False)
    page = boundaries.page_bytes
    capacity = smallest(rough - page, max(rough, page), exactly=True)
    # A cut moves back if it would leave the later shards without a group each.
    cuts = zip(fill(capacity, exactly=True), last_groups)
    starts = groups.filter(
        F.col("offset").isin([min(cut, last["offset"]) for cut, last in cuts])
    )
    return sorted(group["rank"] for group in starts.collect())
