"""Skew-resistant joins, aggregations and rankings for data with hot keys."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from adrank.runtime import tuned, with_row_ids

# Largest k for which Spark, by default, pushes a window group limit below the shuffle.
_MAX_PUSHDOWN_K = 1000
# Number of shards per group when k exceeds the pushdown limit.
_NUM_SHARDS = 4096
# Number of rows that one task can sort or aggregate in a few hundred MB.
ROWS_PER_TASK = 1_000_000
# Fewer rows than this do not justify the overhead of a task, even if a core is idle.
_MIN_ROWS_PER_TASK = 50_000
# Number of hash buckets used to detect hot keys, regardless of key cardinality.
_NUM_KEY_BUCKETS = 16_384
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def window_by(*keys: Column | str) -> WindowSpec:
    """Return a window partitioned by ``keys``, given from coarsest to finest.

    Spark's fast prefix sort only uses the first key, so the finest key goes first.
    """
    return Window.partitionBy(*reversed(keys))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate a partition count that scales with ``row_count`` to keep task size bounded."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(1, useful_parallelism, math.ceil(row_count / ROWS_PER_TASK))


def repartition_by_range(
    rows: DataFrame, keys: Sequence[str], fanout: int = 1
) -> DataFrame:
    """Range partition by ``keys``, sizing partitions for ``fanout`` copies of each row.

    Spark would size tasks by their compressed input, ignoring any later expansion. The input is
    scanned up front to choose the ranges, so it should be materialized.
    """
    return rows.repartitionByRange(
        estimate_num_partitions(rows.sparkSession, rows.count() * fanout), *keys
    )


@contextmanager
def shuffles_sized_for(rows: DataFrame) -> Iterator[None]:
    """Size shuffle partitions for ``rows`` in actions run within the context. Triggers a count.

    Unlike an explicit repartition, this lets an aggregation or top-k reduce hot keys before the
    shuffle. AQE coalesces the partitions that end up small.
    """
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)),
        estimate_num_partitions(spark, rows.count()),
    )
    with (
        tuned(spark, _SHUFFLE_PARTITIONS_CONF, str(num_partitions)),
        tuned(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m"),
    ):
        yield


def split_hot_keys(rows: DataFrame, key: str, *order: str) -> list[DataFrame]:
    """Split rows into DataFrames with disjoint keys: cold keys repartitioned, hot keys left as is.

    Aggregations and joins on ``key`` need no further shuffle of the cold rows. Those are sorted by
    ``key`` and ``order`` before the shuffle to improve compression. A key is hot if its hash bucket
    exceeds a quarter of an average partition. The input is scanned several times, so it should be
    materialized.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_NUM_KEY_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    avg_partition_size = sum(bucket_sizes.values()) / int(
        rows.sparkSession.conf.get(_SHUFFLE_PARTITIONS_CONF)
    )
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > avg_partition_size / 4
    ]
    if len(hot_buckets) == len(bucket_sizes):
        return [rows]
    cold_rows = rows.filter(~bucket.isin(hot_buckets)).sortWithinPartitions(key, *order)
    # The explode prevents the optimizer from eliminating the sort as redundant.
    repartitioned = cold_rows.withColumn(key, F.explode(F.array(key))).repartition(key)
    return (
        [repartitioned, rows.filter(bucket.isin(hot_buckets))]
        if hot_buckets
        else [repartitioned]
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to a summary with few rows per key.

    Spark broadcasts the summary if it is below the session's threshold, and otherwise splits skewed
    partitions. It skips that optimization when an adjacent aggregation or window shares the join's
    partitioning. Adding the keys' hash as a join key gives the join a distinct partitioning.
    """
    hash_column = {"key_hash": F.xxhash64(*join_keys)}
    joined = rows.withColumns(hash_column).join(
        summary.withColumns(hash_column), [*hash_column, *join_keys], how
    )
    return joined.drop(*hash_column)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting data of unbounded or underestimated size.

    Spark's estimates ignore the fan-out of ``explode`` and use the compressed size of stored data.
    """
    return rows.hint("merge")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Join group aggregates onto each row. A window would send each entire group to one task."""
    return join_summary(rows, rows.groupBy(*keys).agg(*agg_exprs), keys)


def with_exclusive_prefix_sums(
    rows: DataFrame, keys: Sequence[str], order_col: str, sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add exclusive prefix sums within each group, ordered by ``order_col``.

    ``rows`` must be unique on ``keys`` and ``order_col``; ``sum_cols`` maps output names to the
    columns to sum. Each group is split into narrow value bands. One window runs within each band
    and another over the band subtotals, so neither processes an entire group.
    """
    # The range 0 to 1 spans 177 bands, as does each doubling of a large value.
    band = F.expr(f"floor(256 * sign({order_col}) * log1p(abs(double({order_col}))))")
    banded = rows.withColumn("band", band)

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(preceding_frame), F.lit(0))

    cross_band_window = Window.partitionBy(*keys).orderBy("band")
    offsets = (
        banded.groupBy(*keys, "band")
        .agg(*(F.sum(column).alias(name) for name, column in sum_cols.items()))
        .withColumns(
            {name: sum_preceding(name, cross_band_window) for name in sum_cols}
        )
    )
    within_band_window = Window.partitionBy(*keys, "band").orderBy(order_col)
    prefix_sums = {
        name: F.col(name) + sum_preceding(column, within_band_window)
        for name, column in sum_cols.items()
    }
    return banded.join(offsets, [*keys, "band"]).withColumns(prefix_sums).drop("band")


def with_global_row_number(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Add a 1-based global row number as ``place`` without moving all rows to one partition.

    ``order`` must define a total ordering.
    """
    sorted_rows = with_row_ids(
        rows.orderBy(*order).withColumn("part", F.spark_partition_id())
    )
    partition_stats = sorted_rows.groupBy("part").agg(
        F.expr("count(*) AS size"), F.expr("min(row_id) AS first")
    )
    offsets = with_exclusive_prefix_sums(partition_stats, [], "part", {"ahead": "size"})
    rows_with_offsets = join_summary(sorted_rows, offsets, ["part"])
    return rows_with_offsets.selectExpr(
        *rows.columns, "ahead + row_id - first + 1 AS place"
    )


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    score: Column | str,
    k: int,
    tie_break: str = "product_id",
    rank: str = "list_rank",
) -> DataFrame:
    """Return the ``k`` highest-scoring rows per group, numbered from 1 in the ``rank`` column.

    Ties are broken by ascending ``tie_break``, so no group exceeds ``k`` rows. Spark limits each
    input partition to ``k`` rows per group before the shuffle, so no task receives an entire group.
    If ``k`` is too large for that pushdown, groups are sharded and each shard is limited first.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    order = [F.desc(score), F.asc(tie_break)]

    def limit_per_group(candidates: DataFrame, *group_keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(window_by(*group_keys).orderBy(*order))
        return candidates.withColumn(rank, row_number).filter(f"{rank} <= {k}")

    if k > _MAX_PUSHDOWN_K:
        rows = limit_per_group(
            rows, *keys, F.pmod(F.xxhash64(tie_break), F.lit(_NUM_SHARDS))
        )
    return limit_per_group(rows, *keys)
