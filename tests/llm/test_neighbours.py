import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from adrank.llm.neighbours import (
    CrossPolytopeHash,
    SearchSettings,
    hadamard_transform,
    find_nearest_neighbours,
)
from tests.llm.corpus import with_conflicting_columns
from tests.rows import table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def collect_neighbours(neighbours):
    neighbours_by_query = defaultdict(list)
    for row in sorted(neighbours.collect()):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


@pytest.mark.parametrize("size", [1, 16, 64, 512])
def test_fast_transform_matches_hadamard_matrix(size):
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(size)]
        for row in range(size)
    ]
    np.testing.assert_allclose(
        hadamard_transform(np.eye(size)), np.array(signs) / math.sqrt(size)
    )


def test_query_visits_each_cell_once_and_covers_exactly_the_probed_buckets():
    lsh = CrossPolytopeHash(64, bits=13, tables=4, seed=0)
    vectors = np.random.default_rng(2).normal(size=(20, 64))
    batch = pa.record_batch({"embedding": vectors.tolist()})
    (visit_batch,) = lsh.visit_batches(300, range(1, 3), iter([batch]))
    for visits, probed_buckets in zip(
        visit_batch["visits"].to_pylist(), lsh.buckets(vectors, 300)
    ):
        slot_masks = {visit["cell"]: visit["slots"] for visit in visits}
        buckets = [
            16 * cell + slot
            for cell in slot_masks
            for slot in range(16)
            if slot_masks[cell] >> slot & 1
        ]
        assert buckets == sorted(probed_buckets[1:3].ravel())
        assert len(slot_masks) == len(visits) < len(buckets)


def test_result_is_independent_of_pass_count(spark):
    # Small integers produce many tied scores, which the minimum-score cutoff must not prune.
    vectors = np.random.default_rng(3).integers(-1, 2, size=(600, 7)).astype(float)
    embeddings = table(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    configs = (
        SearchSettings(tables=3, recall=0.7, tables_per_pass=num_tables)
        for num_tables in (2, 3)
    )
    two_pass, single_pass = (
        collect_neighbours(find_nearest_neighbours(embeddings, embeddings, 5, config))
        for config in configs
    )
    assert two_pass == single_pass


def test_probes_start_at_home_bucket_and_cover_all_buckets_and_similar_vectors_collide():
    rng = np.random.default_rng(0)
    lsh = CrossPolytopeHash(64, bits=9, tables=3, seed=0)
    vectors = rng.normal(size=(50, 64))
    home_buckets = lsh.buckets(vectors, 1)
    probed_buckets = lsh.buckets(5 * vectors, 512)
    assert (probed_buckets[:, :, :1] == home_buckets).all()
    assert (np.sort(probed_buckets.reshape(50, -1)) == np.arange(3 * 512)).all()
    perturbed_buckets = lsh.buckets(vectors + 0.1 * rng.normal(size=(50, 64)), 1)
    assert (
        (perturbed_buckets == home_buckets).mean()
        > 0.5
        > 10 * (np.roll(home_buckets, 1, axis=0) == home_buckets).mean()
    )


@pytest.mark.parametrize("spread", [0.3, 100])
def test_meets_recall_target_on_held_out_queries(spark, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 48))[rng.integers(30, size=3000)]
    vectors += spread * rng.normal(size=vectors.shape)
    vectors[::3] = vectors[0] + 0.05 * spread * rng.normal(size=(1000, 48))
    embeddings = table(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    settings = SearchSettings(tables=4, bucket_size=200, tuning_queries=100)
    neighbours = collect_neighbours(
        find_nearest_neighbours(
            embeddings.filter("vec_id % 5 = 0"), embeddings, 5, settings
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in range(0, 3000, 5):
        similarities = unit_vectors @ unit_vectors[query_id]
        ids, scores = map(list, zip(*neighbours[query_id]))
        assert len(set(ids) - {query_id}) == 5 and scores == sorted(
            scores, reverse=True
        )
        np.testing.assert_allclose(scores, similarities[ids], rtol=1e-12)
        hits += len(set(ids) & set(np.argsort(-similarities)[1:6]))
    assert hits >= 0.9 * 5 * 600


def test_handles_edge_case_vectors_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        *((vec_id, [3.0, 4.0]) for vec_id in [*range(10, 60), 10]),
        (7, [3 * 2.0**600, 4 * 2.0**600, 0.0]),
        (8, [-1.0]),
        (8, [3.0, 4.0]),
    ]
    embeddings = with_conflicting_columns(table(spark, EMBEDDINGS_SCHEMA, rows))
    neighbours = collect_neighbours(
        find_nearest_neighbours(embeddings, embeddings, 3, SearchSettings(recall=0.5))
    )
    assert neighbours.keys() == {7, 8, *range(10, 60)}
    assert neighbours[10] == [(7, 1.0), (11, 1.0), (12, 1.0)]
    assert neighbours[59] == [(7, 1.0), (10, 1.0), (11, 1.0)]
    assert neighbours[8] == [(7, -0.6), (10, -0.6), (11, -0.6)]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_other_vectors_when_fewer_than_k(spark, count):
    embeddings = table(
        spark, EMBEDDINGS_SCHEMA, [(n, [1.0, n - 1.0]) for n in range(count)]
    )
    neighbours = find_nearest_neighbours(
        embeddings, embeddings, 5, SearchSettings(tables=1)
    )
    assert neighbours.schema.simpleString() == (
        "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert neighbours.count() == count * (count - 1)
