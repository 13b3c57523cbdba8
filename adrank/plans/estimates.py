"""Approximate aggregations using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from adrank.analytics import sketches
from adrank.operators.counts import with_ctr
from adrank.plans.dataset import Dataset
from adrank.schemas import PRODUCT_VIEWS
from adrank.sources.parquet import overwrite_and_read


def approx_distinct_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct viewed products per advertiser, weekly and overall, from daily sketches.

    Distinct counts are not additive, but the stored sketches are mergeable, so any date range can
    be estimated without rescanning the log. The standard error is under 1%.
    """
    data = Dataset(spark, data_dir, output)
    daily_sketches = sketches.catalog_sketches(
        data.table(PRODUCT_VIEWS), data.advertisers
    )
    return sketches.estimate_distinct_products(
        overwrite_and_read(daily_sketches, data.path("catalog_sketches"))
    )


def approx_top_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each advertiser's all-time most viewed products with bounded state per advertiser.

    The error of each estimate is at most 0.1% of the advertiser's ``total_views``, regardless of
    catalog size.
    """
    data = Dataset(spark, data_dir)
    return sketches.estimate_top_products(data.table(PRODUCT_VIEWS), data.advertisers)


def approx_ctr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of product click-through rate (CTR).

    Useful for monitoring drift and choosing thresholds without a full sort. Each estimate is an
    observed CTR value.
    """
    return sketches.estimate_ctr_percentiles(
        with_ctr(Dataset(spark, data_dir).ad_counts())
    )


def approx_ad_view_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily counts of advertised products, viewed products and their intersection.

    Low overlap means that the advertised products differ from those that visitors view. Storing one
    sketch per log and day avoids joining the two logs.
    """
    data = Dataset(spark, data_dir, output)
    daily_sketches = sketches.product_set_sketches(data.logs)
    return sketches.estimate_ad_view_overlap(
        overwrite_and_read(daily_sketches, data.path("product_set_sketches"))
    )
