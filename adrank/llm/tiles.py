"""Two-dimensional salting for joins whose keys can be skewed on both sides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.operators.skew import join_summary
from adrank.runtime import materialize

TILE_COLUMNS = ("tile_row", "tile_column")


def assign_tiles(
    left: DataFrame, right: DataFrame, join_key: str, id_col: str, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides with ``TILE_COLUMNS`` so each pair matching on ``join_key`` shares one tile.

    Rows are assigned by a hash of ``id_col``, with up to roughly ``tile_size`` rows per side in
    each tile. Only rows with skewed keys are replicated. Each side is read twice.
    """
    keys_df = left.select(join_key, F.lit(True).alias("is_left")).union(
        right.select(join_key, F.lit(False))
    )
    grid_sizes = materialize(
        keys_df.groupBy(join_key)
        .agg(
            F.ceil(F.count_if("is_left") / tile_size).alias("tile_rows"),
            F.ceil(F.count_if(~F.col("is_left")) / tile_size).alias("tile_columns"),
        )
        .filter("tile_rows > 1 OR tile_columns > 1")
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(id_col), F.greatest(f"{salt_col}s", F.lit(1)))
        replica_ids = F.sequence(F.lit(0), F.greatest(f"{replica_col}s", F.lit(1)) - 1)
        salted_df = join_summary(df, grid_sizes, [join_key], "left").withColumn(
            salt_col, salt
        )
        return salted_df.withColumn(replica_col, F.explode(replica_ids)).select(
            *df.columns, *TILE_COLUMNS
        )

    return salt_and_replicate(left, *TILE_COLUMNS), salt_and_replicate(
        right, *reversed(TILE_COLUMNS)
    )
