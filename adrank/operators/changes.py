"""Change data capture: inserts, updates and deletes between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per changed key, with the ``change`` type and ``old`` and ``new`` structs."""
    before_df = old_df.select(*keys, F.struct(*value_cols).alias("old"))
    after_df = new_df.select(*keys, F.struct(*value_cols).alias("new"))
    change_type = F.expr(
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    )
    changed_df = before_df.join(after_df, list(keys), "full").filter(
        "old IS DISTINCT FROM new"
    )
    return changed_df.withColumn("change", change_type)


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the upserts and deletes from :func:`diff` to ``target_df``. This is idempotent."""
    unchanged_df = target_df.join(changes_df.select(*keys), list(keys), "left_anti")
    upserts_df = changes_df.filter("change != 'delete'").select(*keys, "new.*")
    return unchanged_df.unionByName(upserts_df, allowMissingColumns=True)
