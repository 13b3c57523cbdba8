"""Concordant and discordant pair counts, as in Kendall's tau, without materializing the pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.operators.skew import join_summary, with_exclusive_prefix_sums


def count_pair_concordance(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Count concordant and discordant pairs per group for column ``x`` and integer column ``y``.

    Two distinct integers share a binary prefix, followed by a bit that is one in the larger and
    zero in the smaller. Each row is exploded by bit position and keyed by the prefix above it, so
    every pair with different ``y`` shares exactly one block as a high and a low entry. Prefix sums
    ordered by ``x`` then count the pairs. The cost is rows times bits, regardless of group size.

    Pairs tied in either column are not counted. Groups with one distinct ``y`` are omitted.
    """
    # Bits above the highest one where a group's min and max differ cannot affect the ordering.
    range_xor = (
        df.groupBy(*keys)
        .agg(F.expr(f"min({y}) ^ max({y}) AS spread"))
        .filter("spread != 0")
    )
    # Flip the sign bit so that unsigned bit order matches signed numeric order.
    shifted_bits = f"shiftrightunsigned(bigint({y}) ^ shiftleft(1L, 63), position)"
    block_keys = [*keys, "position", "prefix"]
    bit_counts = (
        join_summary(df, range_xor, keys)
        .selectExpr(
            *keys, x, y, "explode(sequence(0, length(bin(spread)) - 1)) AS position"
        )
        .selectExpr(
            *keys,
            x,
            "position",
            f"{shifted_bits} & -2L AS prefix",
            f"{shifted_bits} & 1 AS is_high",
        )
        .groupBy(*block_keys, x)
        .agg(F.expr("sum(is_high) AS high"), F.expr("sum(1 - is_high) AS low"))
    )
    return (
        with_exclusive_prefix_sums(
            bit_counts, block_keys, x, {"low_below": "low", "high_below": "high"}
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(high * low_below) AS concordant"),
            F.expr("sum(low * high_below) AS discordant"),
        )
    )
