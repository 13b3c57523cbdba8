"""Segment advertisers by traffic, catalog size and click-through rate."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.scores import click_through_rate
from adrank.operators.counts import TRAFFIC_COLUMNS, sum_columns
from adrank.runtime import cached, run_concurrently, materialize


def segment_advertisers(
    traffic: DataFrame, model_dir: str, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster advertisers by k-means on standardised features, keeping the best of ``num_runs``.

    The scaler and the cluster centroids are saved as the ``segments`` pipeline.
    """
    catalog_size = F.expr("count(DISTINCT product_id) AS product_count")
    profiles = materialize(
        traffic.groupBy("advertiser_id").agg(
            *sum_columns(*TRAFFIC_COLUMNS), catalog_size
        )
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    vectors = _with_feature_vector(profiles)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        vectors
    )
    if scaler.std.numNonzeros():
        cluster_stage = _fit_best_kmeans(
            scaler.transform(vectors).select("features"), num_segments, num_runs
        )
    else:
        # All feature vectors are identical, and k-means cannot be fitted to a single point.
        cluster_stage = SQLTransformer(
            statement="SELECT *, 0 AS prediction FROM __THIS__"
        )
    model = PipelineModel([scaler, cluster_stage])
    model.write().overwrite().save(f"{model_dir}/segments")
    return assign_segments(profiles, model)


def assign_segments(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the nearest ``segment`` to each advertiser profile using a fitted or reloaded model."""
    predictions = model.transform(_with_feature_vector(profiles))
    return predictions.select(*profiles.columns, F.col("prediction").alias("segment"))


def _fit_best_kmeans(
    vectors: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, maxIter=60, tol=0.01).fit(vectors)

    with cached(vectors):
        models = run_concurrently(vectors.sparkSession, fit_kmeans, range(num_runs))
    return min(models, key=lambda model: model.summary.trainingCost)


def _with_feature_vector(profiles: DataFrame) -> DataFrame:
    features = {
        f"log_{name}": F.log1p(name)
        for name in ("impressions", "views", "product_count")
    }
    features["capped_ctr"] = F.least(click_through_rate(), F.lit(1.0))
    assembler = VectorAssembler(inputCols=list(features), outputCol="raw")
    return assembler.transform(profiles.withColumns(features))
