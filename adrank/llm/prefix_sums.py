"""Compute global prefix sums without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adrank.llm.text import row_with_fields, row_struct
from adrank.runtime import scratch_scope, with_row_ids


def with_prefix_sums(
    df: DataFrame, order: Sequence[Column], **value_cols: Column
) -> DataFrame:
    """Add a column for each keyword argument with its exclusive prefix sum, sorted by ``order``.

    Rows are range-partitioned and summed within each partition, then offset by the total of all
    preceding partitions. Ties are ordered arbitrarily and may span partitions, so hot keys do not
    cause skew. Values must not be null.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = {f"key_{i}": key for i, key in enumerate(order)}
    inputs = sort_keys | {
        f"{name}_amount": column for name, column in value_cols.items()
    }

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(f"{name}_amount").over(frame), F.lit(0))

    with scratch_scope(spark) as persist:
        # Range boundaries are sampled. Materialize the input to avoid computing it twice, and the
        # output so that the partition offsets and the rows use the same boundaries.
        materialized = with_row_ids(
            df.select(row_struct(), *(inputs[n].alias(n) for n in inputs))
        )
        partition_window = Window.partitionBy("range").orderBy(*sort_keys, "row_id")
        local_sums = persist(
            materialized.repartitionByRange(*sort_keys, "row_id")
            .withColumn("range", F.spark_partition_id())
            .repartitionById(num_partitions, "range")
            .withColumns(
                {name: sum_preceding(name, partition_window) for name in value_cols}
            )
            .drop(*sort_keys, "row_id")
        )
    # At most one row per shuffle partition, so the global window and broadcast are cheap.
    offsets = (
        local_sums.groupBy("range")
        .agg(*(F.sum(f"{name}_amount").alias(f"{name}_amount") for name in value_cols))
        .select(
            "range",
            *(
                sum_preceding(n, Window.orderBy("range")).alias(f"{n}_base")
                for n in value_cols
            ),
        )
    )
    global_sums = {name: F.col(f"{name}_base") + F.col(name) for name in value_cols}
    return (
        local_sums.join(F.broadcast(offsets), "range")
        .select(row_with_fields(**global_sums))
        .select("row.*")
    )
