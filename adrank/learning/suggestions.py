"""Recommend products missing from an advertiser's catalog using collaborative filtering.

Each preference component (the ``taste`` column) has an advertiser weight (``share``) and a product
weight (``support``). A product's score is the maximum weighted ``share * support`` across the
advertiser's components. There are three component types:

- ``factor``: a non-negative latent factor of implicit ALS (Hu et al., 2008) over all catalogs.
- ``peer``: a nearest neighbour's catalog, which captures detail that a low-rank model loses.
- ``market``: global product popularity, as a fallback for advertisers with no similar peers.

A component ranks its products the same way for every advertiser. All products are therefore
eligible, but only the top few missing from each catalog need scoring, and catalogs are never
replicated.
"""

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.scores import round_score
from adrank.models import LIST_LENGTH
from adrank.operators.rankings import union_all
from adrank.operators.similarity import find_nearest_peers
from adrank.operators.skew import (
    join_summary,
    disable_broadcast,
    top_k,
    with_global_row_number,
)
from adrank.runtime import materialize, scratch_scope
from adrank.schemas import PRODUCT_KEYS

# Advertiser weights (share) and product weights (support) for a set of preference components.
PreferenceFactors = tuple[DataFrame, DataFrame]

NUM_FACTORS = 32
_PREFERENCE_KEY = ["basis", "taste"]
# Half-saturation constants: the shared product count at which a peer's share is 0.5, and the
# advertiser count at which a product's support is 0.5. One shared product is often coincidental.
_HALF_SHARED, _HALF_CARRIERS = 2, 3
# Demand per advertiser at which a product's popularity support is 0.5.
_SUPPORT_HALF_SATURATION = 10
# Weight of the indirect signals (ALS and popularity) relative to peers. In holdout evaluation,
# larger weights displace better suggestions.
_INDIRECT_WEIGHT = 0.1
# Rank ranges are split into chunks of this size so that large ones are exploded in parallel.
_RANKS_PER_ROW = 1000


def suggest_products(
    traffic: DataFrame, model_dir: str, k: int = LIST_LENGTH, factors: int = NUM_FACTORS
) -> DataFrame:
    """Return each advertiser's top ``k`` products that are not already in its catalog.

    Catalog products are weighted by their views and clicks. ``basis`` is the component type that
    produced a suggestion's ``score``. The ALS model is saved and reloaded for scoring.
    """
    with scratch_scope(traffic.sparkSession) as persist_result:
        interest = F.expr("1 + log1p(sum(views + clicks)) AS interest")
        catalogs = materialize(traffic.groupBy(*PRODUCT_KEYS).agg(interest))
        total_exprs = [
            F.expr("count(*) AS carriers"),
            F.expr("sum(interest) AS demand"),
        ]
        product_stats = materialize(catalogs.groupBy("product_id").agg(*total_exprs))
        interactions = join_summary(catalogs, product_stats, ["product_id"])
        preferences = [
            _compute_popularity_preferences(catalogs, product_stats),
            _compute_peer_preferences(interactions),
        ]
        # Products in only one catalog link no advertisers, so they give ALS no collaborative signal.
        if not product_stats.filter("carriers > 1").isEmpty():
            preferences.append(
                _fit_als_preferences(
                    interactions.filter("carriers > 1"), factors, model_dir
                )
            )
        advertiser_weights, product_weights = map(union_all, zip(*preferences))
        candidates = _get_top_unseen_products(
            catalogs, advertiser_weights, product_weights, k
        )
        basis_weight = F.when(F.col("basis") == "peer", 1.0).otherwise(_INDIRECT_WEIGHT)
        score = round_score(basis_weight * F.col("share") * F.col("support"), 12).alias(
            "score"
        )
        best_scores = candidates.groupBy(*PRODUCT_KEYS).agg(
            F.max(F.struct(score, "basis")).alias("best")
        )
        return persist_result(
            top_k(
                best_scores.select(*PRODUCT_KEYS, "best.*"),
                ["advertiser_id"],
                "score",
                k,
            )
        )


def _compute_popularity_preferences(
    catalogs: DataFrame, product_stats: DataFrame
) -> PreferenceFactors:
    advertisers = catalogs.select("advertiser_id").distinct()
    key_exprs = ["'market' AS basis", "'' AS taste"]
    support = f"demand / (demand + {_SUPPORT_HALF_SATURATION * advertisers.count()}) AS support"
    advertiser_weights = advertisers.selectExpr(
        *key_exprs, "advertiser_id", "1D AS share"
    )
    return advertiser_weights, product_stats.selectExpr(
        *key_exprs, "product_id", support
    )


def _compute_peer_preferences(interactions: DataFrame) -> PreferenceFactors:
    basis = "'peer' AS basis"
    support = f"carriers / (carriers + {_HALF_CARRIERS}) AS support"
    share = f"shared_products / (shared_products + {_HALF_SHARED}) AS share"
    advertiser_weights = find_nearest_peers(interactions).selectExpr(
        basis, "peer_id AS taste", "advertiser_id", share
    )
    return advertiser_weights, interactions.selectExpr(
        basis, "advertiser_id AS taste", "product_id", support
    )


def _fit_als_preferences(
    interactions: DataFrame, factors: int, model_dir: str
) -> PreferenceFactors:
    def build_id_mapping(key: str) -> DataFrame:
        indexed = with_global_row_number(interactions.select(key).distinct(), key)
        return materialize(indexed.selectExpr(key, "int(place) AS id"))

    def explode_factors(
        vectors: DataFrame, id_mapping: DataFrame, output_col: str
    ) -> DataFrame:
        exploded = vectors.join(id_mapping, "id").selectExpr(
            "*", "posexplode(features) AS (taste, value)"
        )
        key_exprs = ["'factor' AS basis", "string(taste) AS taste"]
        positive = exploded.filter("value > 0")
        return positive.selectExpr(
            *key_exprs, id_mapping.columns[0], f"double(value) AS {output_col}"
        )

    advertiser_ids, product_ids = map(build_id_mapping, PRODUCT_KEYS)
    ratings = join_summary(
        interactions, advertiser_ids.withColumnRenamed("id", "user"), ["advertiser_id"]
    )
    ratings = join_summary(
        ratings, product_ids.withColumnRenamed("id", "item"), ["product_id"]
    )
    ratings = materialize(ratings.select("user", "item", "interest"))
    als = ALS(
        rank=factors, implicitPrefs=True, nonnegative=True, ratingCol="interest", seed=0
    )
    path = f"{model_dir}/product_tastes"
    als.setNumBlocks(len(ratings.inputFiles())).fit(ratings).write().overwrite().save(
        path
    )
    model = ALSModel.load(path)
    advertiser_weights = explode_factors(model.userFactors, advertiser_ids, "share")
    return advertiser_weights, explode_factors(
        model.itemFactors, product_ids, "support"
    )


def _get_top_unseen_products(
    catalogs: DataFrame,
    advertiser_weights: DataFrame,
    product_weights: DataFrame,
    k: int,
) -> DataFrame:
    """Return at least the top ``k`` products outside the catalog, per advertiser and component.

    For a catalog of n products, only the component's top n + ``k`` need to be checked.
    """
    ranked = with_global_row_number(
        materialize(product_weights), *_PREFERENCE_KEY, F.desc("support"), "product_id"
    )
    rank_ranges = ranked.groupBy(*_PREFERENCE_KEY).agg(
        F.expr("min(place) AS first"), F.expr("max(place) AS last")
    )
    catalog_sizes = catalogs.groupBy("advertiser_id").agg(F.expr("count(*) AS size"))
    candidate_ranks = (
        join_summary(
            join_summary(advertiser_weights, catalog_sizes, ["advertiser_id"]),
            rank_ranges,
            _PREFERENCE_KEY,
        )
        .withColumn("last", F.expr(f"least(last, first + size + {k - 1})"))
        .withColumn(
            "start", F.expr(f"explode(sequence(first, last, {_RANKS_PER_ROW}))")
        )
        .repartition("advertiser_id", "start")
        .withColumn("end", F.expr(f"least(last, start + {_RANKS_PER_ROW} - 1)"))
        .selectExpr("advertiser_id", "share", "explode(sequence(start, end)) AS place")
    )
    candidates = join_summary(disable_broadcast(candidate_ranks), ranked, ["place"])
    return candidates.join(catalogs, PRODUCT_KEYS, "left_anti")
