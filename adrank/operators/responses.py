"""Serialization of stored rankings into JSON responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.functions.dates import format_day
from adrank.functions.values import finite_or_null
from adrank.models import TOP_CTR
from adrank.operators.events import dated
from adrank.schemas import MODEL_LIST_KEYS

JSON_OPTIONS = {"ignoreNullFields": "false"}


def record_to_json() -> Column:
    """Serialize a ranking row to JSON, keeping null fields. A non-finite CTR becomes null."""
    record = _build_record_struct(
        F.col("product_id"), finite_or_null(F.col("ctr")), F.col("views")
    )
    return F.to_json(record, JSON_OPTIONS)


def build_list_responses(rankings: DataFrame) -> DataFrame:
    """Collect each stored list into a ``body`` of records in rank order, with its ``record_count``.

    Each group is a single response, so it is never larger than its output row.
    """
    ctr = finite_or_null(F.col("ctr"))
    # Structs sort ascending with nulls first. The flags put nulls last, and the bitwise
    # complement reverses the order of views without overflow.
    sort_key = F.struct(
        (ctr.isNull() & F.col("views").isNull()).alias("no_metric"),
        (-ctr).alias("ctr_order"),
        F.bitwise_not("views").alias("views_order"),
        F.col("product_id").isNull().alias("no_product"),
        "product_id",
    )

    def to_record(entry: Column) -> Column:
        return _build_record_struct(
            entry.product_id, -entry.ctr_order, F.bitwise_not(entry.views_order)
        )

    return (
        dated(rankings)
        .filter("advertiser_id IS NOT NULL")
        .groupBy(*MODEL_LIST_KEYS)
        .agg(F.expr("count(*) AS record_count"), F.collect_list(sort_key).alias("body"))
        .withColumn("body", F.transform(F.sort_array("body"), to_record))
    )


def _build_record_struct(product_id: Column, ctr: Column, views: Column) -> Column:
    return F.struct(
        "advertiser_id",
        "model",
        product_id.alias("product_id"),
        ctr.alias(TOP_CTR.metric_header),
        views.alias("views"),
        format_day(F.col("date")).alias("date"),
    )
