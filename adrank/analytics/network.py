"""Groups of advertisers that share products, so product-level statistics combine their metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.operators.components import connected_components
from adrank.operators.skew import join_summary, with_group_totals
from adrank.runtime import materialize
from adrank.schemas import PRODUCT_KEYS


def group_advertisers_by_shared_products(catalogs: DataFrame) -> DataFrame:
    """Return each advertiser's connected component, with its advertiser and product counts.

    The group id is the component's smallest advertiser id. Each advertiser of a product is linked
    only to the product's owner, its advertiser with the smallest id. This gives the same
    components as linking every pair, and counts each product exactly once.
    """
    catalog_entries = materialize(catalogs.select(*PRODUCT_KEYS))
    owners = catalog_entries.groupBy("product_id").agg(
        F.expr("min(advertiser_id) AS owner")
    )
    edges = materialize(
        join_summary(catalog_entries, owners, ["product_id"])
        .groupBy("advertiser_id", "owner")
        .count()
    )
    components = connected_components(edges.select("advertiser_id", "owner"))
    members = materialize(
        edges.groupBy("advertiser_id")
        .agg(F.expr("sum(IF(advertiser_id = owner, count, 0)) AS owned"))
        .join(components.toDF("advertiser_id", "root"), "advertiser_id", "left")
        .selectExpr(
            "advertiser_id", "coalesce(root, advertiser_id) AS group_id", "owned"
        )
    )
    total_exprs = [
        F.expr("count(*) AS group_size"),
        F.expr("sum(owned) AS group_products"),
    ]
    members_with_totals = with_group_totals(members, ["group_id"], *total_exprs)
    return members_with_totals.select(
        "advertiser_id", "group_id", "group_size", "group_products"
    )
