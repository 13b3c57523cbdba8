"""Tests for the ML models: output rows, holdout accuracy and absence of future data leakage."""

import json
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from adrank import TOP_CTR
from adrank.learning import (
    ctr_prediction,
    fraud,
    ranker,
    segments,
    suggestions,
    view_forecast,
)
from adrank.learning.regression import RegressionSpec
from adrank.operators.counts import TRAFFIC_COLUMNS
from adrank.operators.rankings import rank_counts
from adrank.plans import learning
from adrank.plans.dataset import Dataset
from adrank.runtime import materialize
from adrank.schemas import DAILY_PRODUCT_KEYS, LIST_KEYS, PRODUCT_KEYS
from adrank.sources.parquet import collect_distinct_dates
from tests.comparison import fetch_sql_rows
from tests.rows import row_multiset, list_data_files, failing, may, table

TRAFFIC_SCHEMA = "date date, advertiser_id string, product_id string, impressions long, clicks long, views long"
WEEK_SQL = "(SELECT DATE '2024-05-15' + n::INT AS date FROM range(7) AS days(n))"
CANDIDATES_SQL = f"""
    SELECT date, advertiser_id, product_id, coalesce(clicks, 0) AS clicks, recent_views
    FROM (SELECT week.date, advertiser_id, product_id,
                 count_if(log = 'product_views') AS recent_views
          FROM {WEEK_SQL} AS week JOIN used ON week.date - used.date BETWEEN 1 AND 14 GROUP BY ALL)
    LEFT JOIN clicked USING (date, advertiser_id, product_id)
"""
MOST_VIEWED_SQL = f"""{CANDIDATES_SQL} QUALIFY row_number() OVER (
    PARTITION BY date, advertiser_id ORDER BY recent_views DESC, product_id) <= 20
"""


def to_sorted_tuples(pdf, *columns):
    return sorted(pdf[list(columns)].itertuples(index=False, name=None))


def read_report(output_dir):
    (file,) = list_data_files(output_dir, "report")
    return json.loads(file.read_text())


def test_ctr_model_predicts_probability_for_every_holdout_row_with_impressions(
    spark, odd_dir
):
    expected_sql = f"""
        SELECT date, advertiser_id, product_id, impressions, least(clicks, impressions)
        FROM scores WHERE date IN {WEEK_SQL}
    """
    actual = learning.predict_next_day_ctr(spark, odd_dir).toPandas()
    assert to_sorted_tuples(
        actual, *DAILY_PRODUCT_KEYS, "impressions", "clicks"
    ) == sorted(fetch_sql_rows(expected_sql, odd_dir))
    assert actual.predicted_ctr.between(0, 1, inclusive="neither").all()


def test_ctr_model_beats_constant_baseline(spark, sample_dir, tmp_path):
    predictions = learning.predict_next_day_ctr(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    ctr_expr = "sum(least(clicks, impressions)) / sum(impressions)"
    ((baseline_ctr,),) = fetch_sql_rows(
        f"SELECT {ctr_expr} FROM scores WHERE date < '2024-05-15'", sample_dir
    )

    def log_loss(p):
        log_likelihoods = predictions.clicks * np.log(p) + (
            predictions.impressions - predictions.clicks
        ) * np.log1p(-p)
        return -log_likelihoods.sum() / predictions.impressions.sum()

    losses = {
        "model_log_loss": log_loss(predictions.predicted_ctr),
        "constant_log_loss": log_loss(baseline_ctr),
    }
    assert losses["model_log_loss"] <= 0.99 * losses["constant_log_loss"]
    assert read_report(tmp_path) == pytest.approx(losses)


def test_view_forecast_covers_every_known_product_and_date(spark, odd_dir):
    expected_sql = f"""
        SELECT date, advertiser_id, product_id, coalesce(views, 0)
        FROM (SELECT DISTINCT week.date, advertiser_id, product_id
              FROM {WEEK_SQL} AS week, viewed WHERE viewed.date < '2024-05-15')
        LEFT JOIN viewed USING (date, advertiser_id, product_id)
    """
    actual = learning.forecast_product_views(spark, odd_dir).toPandas()
    assert to_sorted_tuples(actual, *DAILY_PRODUCT_KEYS, "views") == sorted(
        fetch_sql_rows(expected_sql, odd_dir)
    )
    assert actual.forecast.between(0, np.inf, inclusive="left").all()


def test_view_forecast_beats_zero_and_naive_baselines(spark, sample_dir, tmp_path):
    forecasts = learning.forecast_product_views(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    last_day_sql = "SELECT (advertiser_id, product_id), views FROM viewed WHERE date = '2024-05-14'"
    last_views = dict(fetch_sql_rows(last_day_sql, sample_dir))
    naive_forecast = [
        last_views.get(key, 0)
        for key in zip(forecasts.advertiser_id, forecasts.product_id)
    ]
    predictions = {
        "model_error": forecasts.forecast,
        "zero_error": 0,
        "repeat_error": naive_forecast,
    }
    rmsle = {
        name: np.sqrt(np.mean((np.log1p(prediction) - np.log1p(forecasts.views)) ** 2))
        for name, prediction in predictions.items()
    }
    assert rmsle["model_error"] <= 0.9 * min(rmsle["zero_error"], rmsle["repeat_error"])
    assert read_report(tmp_path) == pytest.approx(rmsle)


def test_ranker_returns_up_to_twenty_candidates_ordered_by_score(spark, odd_dir):
    candidates = pd.DataFrame(
        fetch_sql_rows(CANDIDATES_SQL, odd_dir),
        columns=[*DAILY_PRODUCT_KEYS, "clicks", "views"],
    )
    candidate_counts = candidates.groupby(LIST_KEYS).size().to_dict()
    actual = learning.learned_top_products(spark, odd_dir).toPandas()
    assert set(to_sorted_tuples(actual, *DAILY_PRODUCT_KEYS, "clicks")) <= set(
        to_sorted_tuples(candidates, *DAILY_PRODUCT_KEYS, "clicks")
    )
    assert (
        np.isfinite(actual.score).all()
        and not actual.duplicated(DAILY_PRODUCT_KEYS).any()
    )
    rankings = actual.sort_values(
        ["score", "product_id"], ascending=[False, True]
    ).groupby(LIST_KEYS)
    assert rankings.candidate_count.max().to_dict() == candidate_counts
    for key, entries in rankings:
        assert list(entries.list_rank) == list(
            range(1, min(candidate_counts[key], 20) + 1)
        )


def test_ranker_clicks_are_comparable_to_most_viewed_baseline(spark, sample_dir):
    most_viewed = fetch_sql_rows(MOST_VIEWED_SQL, sample_dir)
    actual = learning.learned_top_products(spark, sample_dir).toPandas()
    assert actual.clicks.sum() >= 0.95 * sum(row[3] for row in most_viewed)


@pytest.mark.parametrize(
    "score",
    [
        lambda df, output_dir: ctr_prediction.predict_ctr(
            df, may(15), may(15), output_dir
        ).select(*PRODUCT_KEYS, "predicted_ctr"),
        lambda df, output_dir: view_forecast.forecast_views(
            df, may(14), output_dir, 1
        ).select(*PRODUCT_KEYS, "forecast"),
        lambda df, output_dir: ranker.rank_by_predicted_clicks(
            df, may(15), may(15), output_dir
        ).select(*PRODUCT_KEYS, "score"),
    ],
    ids=["rates", "views", "lists"],
)
def test_scores_have_no_same_day_or_future_data_leakage(
    spark, odd_dir, tmp_path, score
):
    traffic_df = materialize(Dataset(spark, odd_dir).traffic())
    perturbed_df = traffic_df.withColumns(
        {
            column: F.expr(f"{column} * IF(date >= '2024-05-15', {factor}, 1)")
            for factor, column in enumerate(TRAFFIC_COLUMNS, 2)
        }
    )
    before, after = (
        {row[:2]: row[2] for row in score(df, str(tmp_path)).collect()}
        for df in (traffic_df, perturbed_df)
    )
    assert before and after == pytest.approx(before)


@pytest.mark.parametrize(
    "learn",
    [
        lambda df: view_forecast.forecast_views(df, may(29), "unused"),
        lambda df: ranker.rank_by_predicted_clicks(df, may(30), may(31), "unused"),
    ],
    ids=["views", "lists"],
)
def test_training_set_includes_every_date_with_prior_history(spark, monkeypatch, learn):
    traffic_df = table(
        spark, TRAFFIC_SCHEMA, [(may(day), "A", "p", 3, 1, 2) for day in range(1, 32)]
    )
    training_dates = set()
    monkeypatch.setattr(
        RegressionSpec,
        "fit",
        lambda _, train_df, folder: training_dates.update(
            collect_distinct_dates(train_df)
        ),
    )
    with failing(RegressionSpec, "prediction"):
        learn(traffic_df)
    assert training_dates == {may(day) for day in range(2, 30)}


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_segments_are_compact_and_saved_model_reproduces_assignments(
    request, spark, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    segments_df = learning.segment_advertisers(spark, data_dir, str(tmp_path))
    actual = segments_df.toPandas()
    totals_sql = """
        SELECT advertiser_id, sum(impressions), sum(clicks), sum(views), count(DISTINCT product_id)
        FROM traffic GROUP BY ALL
    """
    assert to_sorted_tuples(actual, *actual.columns[:-1]) == sorted(
        fetch_sql_rows(totals_sql, data_dir)
    )
    features = np.log1p(actual[["impressions", "views", "product_count"]])
    features["ctr"] = (
        (actual.clicks / actual.impressions).clip(0, 1).where(actual.impressions > 0, 0)
    )
    scaled_features = ((features - features.mean()) / features.std()).to_numpy()
    centroids = np.array(
        [scaled_features[actual.segment == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(2)
    assert np.mean(squared_distances.argmin(1) == actual.segment) >= 0.95
    assert (
        squared_distances[actual.index, actual.segment].sum()
        <= 0.45 * (scaled_features**2).sum()
    )
    saved_model = PipelineModel.load(str(tmp_path / "models/segments"))
    assert row_multiset(
        segments.assign_segments(segments_df.drop("segment"), saved_model)
    ) == row_multiset(segments_df)


def test_segmentation_handles_fewer_advertisers_than_segments(spark, tmp_path):
    traffic_df = table(spark, TRAFFIC_SCHEMA, [(may(1), "A", "p", 0, 1, 0)])
    assert row_multiset(segments.segment_advertisers(traffic_df, str(tmp_path))) == {
        ("A", 0, 1, 0, 1, 0): 1
    }


def test_suggestions_recover_product_held_out_of_each_catalog(spark, tmp_path):
    rng = np.random.default_rng(7)
    rows = []
    held_out = set()
    for i in range(240):
        held_out_product, *train_products = (
            f"trade{i % 12}-{n}" for n in rng.permutation(8)[:6]
        )
        held_out.add((f"a{i}", held_out_product))
        rows += [
            (may(1), f"a{i}", product, 9, 1, 4)
            for product in [*train_products, f"own{i}"]
        ]
    suggestions_df = suggestions.suggest_products(
        table(spark, TRAFFIC_SCHEMA, rows), str(tmp_path), k=3
    )
    assert len(
        held_out & set(row_multiset(suggestions_df, *PRODUCT_KEYS))
    ) >= 0.95 * len(held_out)


def test_suggestion_recall_beats_popularity_baseline(spark, sample_dir, tmp_path):
    catalogs_df = materialize(Dataset(spark, sample_dir).traffic(by=PRODUCT_KEYS))
    is_held_out = F.pmod(F.xxhash64(*PRODUCT_KEYS), 4) == 0
    train_df = catalogs_df.where(~is_held_out)
    advertiser_counts = Counter(
        product for _, product in row_multiset(train_df, *PRODUCT_KEYS)
    )
    held_out = {
        pair
        for pair in row_multiset(catalogs_df.where(is_held_out), *PRODUCT_KEYS)
        if pair[1] in advertiser_counts
    }
    popular_products = sorted(
        advertiser_counts, key=lambda product: (-advertiser_counts[product], product)
    )[:20]
    hits = held_out & set(
        row_multiset(
            suggestions.suggest_products(train_df, str(tmp_path)), *PRODUCT_KEYS
        )
    )
    assert len(hits) >= max(
        len(held_out) / 4,
        3 * sum(product in popular_products for _, product in held_out),
    )


def test_advertiser_with_all_popular_products_still_gets_k_suggestions(spark, tmp_path):
    catalogs = {"A": "abc", "B": "abc", "C": "x", "D": "y", "E": "z"}
    rows = [
        (may(1), advertiser, product, 1, 0, 1)
        for advertiser, products in catalogs.items()
        for product in products
    ]
    suggestions_df = suggestions.suggest_products(
        table(spark, TRAFFIC_SCHEMA, rows), str(tmp_path), k=2
    )
    assert row_multiset(suggestions_df, "advertiser_id") == {
        (advertiser,): 2 for advertiser in catalogs
    }
    assert set(
        row_multiset(suggestions_df.where("advertiser_id = 'A'"), "product_id")
    ) == {("x",), ("y",)}


def test_suggestions_are_not_limited_to_nearest_peer_catalogs(spark, tmp_path):
    catalogs = {f"twin{i}": "abc" for i in range(25)}
    catalogs |= {f"wider{i}": "abcd" for i in range(40)}
    catalogs |= {f"other{i}": "wxyz" for i in range(60)}
    rows = [
        (may(1), advertiser, product, 1, 0, 1)
        for advertiser, products in catalogs.items()
        for product in products
    ]
    traffic_df = table(spark, TRAFFIC_SCHEMA, rows)
    suggestions_df = suggestions.suggest_products(
        traffic_df, str(tmp_path), k=1, factors=2
    )
    same_catalog_df = suggestions_df.where("advertiser_id LIKE 'twin%'")
    assert row_multiset(same_catalog_df, "product_id", "basis") == {("d", "factor"): 25}


def test_suggestions_are_known_products_not_in_advertiser_catalog(spark, odd_dir):
    existing_pairs = set(
        fetch_sql_rows("SELECT advertiser_id, product_id FROM used", odd_dir)
    )
    suggested_pairs = set(
        row_multiset(learning.suggest_new_products(spark, odd_dir), *PRODUCT_KEYS)
    )
    assert suggested_pairs and not suggested_pairs & existing_pairs
    assert {product for _, product in suggested_pairs} <= {
        product for _, product in existing_pairs
    }


@pytest.fixture(scope="module")
def attack(spark):
    """Return synthetic traffic and the keys of the rows with injected click fraud."""
    rng = np.random.default_rng(8)
    rows = []
    fraud_keys = set()
    for i in range(400):
        ctr = rng.beta(2, 12)
        mean_impressions = rng.integers(5, 300)
        for day in range(10):
            key = (may(1) + timedelta(days=day), f"a{i % 20}", f"p{i}")
            impressions = rng.poisson(mean_impressions)
            clicks = rng.binomial(impressions, ctr)
            views = rng.binomial(clicks, 0.8) + rng.poisson(mean_impressions / 10)
            if rng.random() < 0.01:
                fraud_keys.add(key)
                clicks += 20 + 2 * clicks
            rows.append((*key, impressions, clicks, views))
    return table(spark, TRAFFIC_SCHEMA, rows), fraud_keys


def test_fraud_detection_has_high_precision_and_recall(attack, tmp_path):
    traffic_df, fraud_keys = attack
    flagged_keys = set(
        row_multiset(
            fraud.score_click_fraud(traffic_df, str(tmp_path)).where("suspicious"),
            *DAILY_PRODUCT_KEYS,
        )
    )
    assert len(flagged_keys & fraud_keys) >= 0.9 * max(
        len(flagged_keys), len(fraud_keys)
    )


def test_fraud_filter_removes_most_fraudulent_products_from_top_rank(attack, tmp_path):
    traffic_df, fraud_keys = attack
    unfiltered_keys = set(
        row_multiset(rank_counts(TOP_CTR, traffic_df, k=1), *DAILY_PRODUCT_KEYS)
    )
    filtered_keys = set(
        row_multiset(
            fraud.rank_by_fraud_filtered_ctr(traffic_df, str(tmp_path), k=1),
            *DAILY_PRODUCT_KEYS,
        )
    )
    assert len(filtered_keys & fraud_keys) < 0.2 * len(unfiltered_keys & fraud_keys)


def test_fraud_filter_preserves_ranking_length_and_never_increases_ctr(spark, odd_dir):
    actual = learning.screened_top_ctr(spark, odd_dir).toArrow().to_pandas()
    expected_ranks = fetch_sql_rows(
        "SELECT date, advertiser_id, list_rank FROM ctr_lists", odd_dir
    )
    assert to_sorted_tuples(actual, *LIST_KEYS, "list_rank") == sorted(expected_ranks)
    assert (actual.ctr <= actual.clicks / actual.impressions).all()


def test_every_row_with_clicks_gets_finite_fraud_score(spark, odd_dir):
    actual = learning.detect_click_fraud(spark, odd_dir).toArrow().to_pandas()
    assert to_sorted_tuples(actual, *DAILY_PRODUCT_KEYS, "clicks") == sorted(
        fetch_sql_rows("FROM clicked", odd_dir)
    )
    assert (
        np.isfinite(actual.fraud_score).all()
        and (actual.valid_clicks <= actual.clicks).all()
    )
