"""Exact nearest-neighbour search over advertisers by the Jaccard similarity of their catalogs.

A naive self-join on product does not scale once many advertisers share a product. Instead:

1. Advertisers that share a rare product form candidate pairs, scored on all their products. There
   are at most ``RARE_PRODUCT_MAX_ADVERTISERS`` such pairs per catalog entry.
2. These pairs give each advertiser a lower bound on its k-th score. Advertisers whose frequent
   products alone cannot reach that bound are pruned from the remaining search.
3. The rest are scored block by block on frequent products only, and each task keeps just the top
   peers per advertiser. Identical catalogs are scored once. The pairs are never materialized.

Step 3 can only underestimate a score, and only for a pair that step 1 has scored exactly. Any peer
that both steps discard is therefore outranked by k others, so the result is exact.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.operators.skew import (
    join_summary,
    disable_broadcast,
    top_k,
    with_group_totals,
)
from adrank.runtime import materialize, scratch_scope
from adrank.schemas import PRODUCT_KEYS

DEFAULT_NUM_PEERS = 20
RARE_PRODUCT_MAX_ADVERTISERS = 16
# Target number of catalog entries per block.
BLOCK_ENTRIES = 50_000
# The few catalogs with more shared products than this are joined directly on product, as in step 1.
LARGEST_IN_BLOCK = 5_000

_JACCARD_EXPR = "shared_products / (size + peer_size - shared_products) AS jaccard"


def find_nearest_peers(catalogs: DataFrame, k: int = DEFAULT_NUM_PEERS) -> DataFrame:
    """Return each advertiser's ``k`` most similar peers among those that share a product with it.

    ``catalogs`` must have one row per advertiser and product.
    """
    with scratch_scope(catalogs.sparkSession) as persist_result:
        entries = materialize(catalogs.select(*PRODUCT_KEYS))
        shared_entries = materialize(_get_shared_product_entries(entries))
        profiles = materialize(_build_advertiser_profiles(entries, shared_entries))
        pair_scores = materialize(
            _top_k_peers(_score_pairs(shared_entries, profiles), k)
        )
        lower_bounds = pair_scores.where(F.col("peer_rank") == k).select(
            "advertiser_id", "jaccard"
        )
        block_profiles = profiles.where("size(products) > 0")
        unpruned_profiles = block_profiles.join(
            lower_bounds, "advertiser_id", "left"
        ).where("jaccard IS NULL OR size(products) / size >= jaccard")
        block_scores = _score_blocks(
            unpruned_profiles.drop("jaccard"), block_profiles, k
        )
        scores = pair_scores.select(block_scores.columns).union(block_scores)
        max_exprs = [F.max(name).alias(name) for name in ("shared_products", "jaccard")]
        return persist_result(
            _top_k_peers(scores.groupBy("advertiser_id", "peer_id").agg(*max_exprs), k)
        )


def _top_k_peers(scores: DataFrame, k: int) -> DataFrame:
    return top_k(
        scores, ["advertiser_id"], "jaccard", k, tie_break="peer_id", rank="peer_rank"
    )


def _get_shared_product_entries(entries: DataFrame) -> DataFrame:
    """Return entries for products with multiple advertisers; ``paired`` marks those joined directly."""
    entries_with_counts = with_group_totals(
        entries, ["product_id"], F.expr("count(*) AS carriers")
    )
    shared_entries = entries_with_counts.where("carriers > 1")
    entries_with_sizes = with_group_totals(
        shared_entries, ["advertiser_id"], F.expr("count(*) AS size")
    )
    paired_expr = f"carriers <= {RARE_PRODUCT_MAX_ADVERTISERS} OR size > {LARGEST_IN_BLOCK} AS paired"
    return entries_with_sizes.selectExpr(*PRODUCT_KEYS, paired_expr)


def _build_advertiser_profiles(
    entries: DataFrame, shared_entries: DataFrame
) -> DataFrame:
    """Return each advertiser's catalog ``size`` and the ``products`` left for block scoring."""
    products_expr = F.expr(
        "sort_array(collect_list(IF(paired, NULL, product_id))) AS products"
    )
    catalog_sizes = entries.groupBy("advertiser_id").agg(F.expr("count(*) AS size"))
    return (
        shared_entries.groupBy("advertiser_id")
        .agg(products_expr)
        .join(catalog_sizes, "advertiser_id")
    )


def _score_pairs(shared_entries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute exact Jaccard scores for advertiser pairs that match on a ``paired`` entry."""
    paired_entries = shared_entries.where("paired")
    peer_entries = shared_entries.toDF("peer_id", "product_id", "peer_paired")
    matches = paired_entries.join(disable_broadcast(peer_entries), "product_id").where(
        "advertiser_id != peer_id"
    )
    reverse_matches = matches.where("NOT peer_paired").select(
        "peer_id", "advertiser_id"
    )
    pair_keys = ["advertiser_id", "peer_id"]
    match_counts = (
        matches.select(pair_keys).union(reverse_matches).groupBy(pair_keys).count()
    )
    pairs_with_profiles = join_summary(
        join_summary(match_counts, profiles, ["advertiser_id"]),
        profiles.toDF("peer_id", "peer_products", "peer_size"),
        ["peer_id"],
    )
    overlap = F.col("count") + F.size(F.array_intersect("products", "peer_products"))
    pairs_with_overlap = pairs_with_profiles.withColumn("shared_products", overlap)
    return pairs_with_overlap.selectExpr(*pair_keys, "shared_products", _JACCARD_EXPR)


def _score_blocks(advertisers: DataFrame, peers: DataFrame, k: int) -> DataFrame:
    """Find each advertiser's top peers on ``products`` only, taking k + 1 to allow for a self-match."""
    catalog_classes = materialize(
        advertisers.groupBy("products", "size").agg(
            F.min("advertiser_id").alias("advertiser_id")
        )
    )
    # Among peers with the same products, those with the smallest catalogs score highest.
    candidate_peers = materialize(
        top_k(peers, ["products"], -F.col("size"), k + 1, "advertiser_id")
    )
    class_top_peers = top_k(
        _top_peers_per_block(catalog_classes, candidate_peers, k + 1),
        ["class"],
        "jaccard",
        k + 1,
        "peer_id",
    )
    class_lookup = catalog_classes.withColumnRenamed("advertiser_id", "class")
    class_members = join_summary(advertisers, class_lookup, ["products", "size"]).drop(
        "products"
    )
    scores = join_summary(class_members, class_top_peers, ["class"]).where(
        "advertiser_id != peer_id"
    )
    return scores.select("advertiser_id", "peer_id", "shared_products", "jaccard")


def _top_peers_per_block(
    catalog_classes: DataFrame, peers: DataFrame, num_peers: int
) -> DataFrame:
    """Return the top ``num_peers`` peers for each catalog equivalence class in each peer block."""
    output_columns = ["class", "peer_id", "shared_products", "jaccard"]

    def score_block_pair(
        classes_pdf: pd.DataFrame, peers_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        peers_pdf = peers_pdf.sort_values("advertiser_id")
        peer_ids = peers_pdf["advertiser_id"].to_numpy()
        peer_sizes = peers_pdf["size"].to_numpy()
        postings: dict[str, list[int]] = {}
        for peer_index, products in enumerate(peers_pdf["products"]):
            for product in products:
                postings.setdefault(product, []).append(peer_index)
        inverted_index = {
            product: np.array(indices) for product, indices in postings.items()
        }
        results = []
        for class_id, size, products in zip(
            classes_pdf["advertiser_id"], classes_pdf["size"], classes_pdf["products"]
        ):
            if matches := [
                inverted_index[product]
                for product in products
                if product in inverted_index
            ]:
                indices, overlaps = np.unique(
                    np.concatenate(matches), return_counts=True
                )
                scores = overlaps / (size + peer_sizes[indices] - overlaps)
                top_indices = np.argsort(-scores, kind="stable")[:num_peers]
                results += zip(
                    [class_id] * num_peers,
                    peer_ids[indices[top_indices]],
                    overlaps[top_indices],
                    scores[top_indices],
                )
        return pd.DataFrame(results, columns=output_columns)

    def count_blocks(df: DataFrame) -> int:
        return (df.agg(F.sum(F.size("products"))).first()[0] or 0) // BLOCK_ENTRIES + 1

    num_blocks = {"row": count_blocks(catalog_classes), "column": count_blocks(peers)}

    def group_by_block_pair(df: DataFrame, hash_axis: str, replicate_axis: str):
        bucketed = df.withColumn(
            hash_axis, F.pmod(F.xxhash64("advertiser_id"), F.lit(num_blocks[hash_axis]))
        )
        replicated = bucketed.withColumn(
            replicate_axis,
            F.expr(f"explode(sequence(0L, {num_blocks[replicate_axis] - 1}L))"),
        )
        return replicated.groupBy(*num_blocks)

    block_pairs = group_by_block_pair(catalog_classes, "row", "column").cogroup(
        group_by_block_pair(peers, "column", "row")
    )
    return block_pairs.applyInPandas(
        score_block_pair,
        "class string, peer_id string, shared_products long, jaccard double",
    )
