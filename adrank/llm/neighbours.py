"""Approximate cosine nearest neighbour search using cross-polytope LSH (Andoni et al., 2015).

Each vector is pseudo-randomly rotated and hashed to the nearest signed axis. Every hash table uses
its own rotations. In each table, a query probes its own bucket and the next most likely ones, and
all candidates found there are ranked by exact cosine similarity.

The number of probes needed for a target recall depends on the data, so it is tuned empirically:
a bounded sample of queries is searched by brute force, and the probe count is increased until
enough of the true neighbours are retrieved.

Tables are searched in passes, so only a few copies of the vectors are on disk at a time, and each
pass emits only candidates that can still enter a query's top k. Adjacent buckets are grouped into
cells, and a query is shuffled to a cell once, regardless of how many of its buckets it probes.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adrank.llm.tiles import TILE_COLUMNS, assign_tiles
from adrank.llm.workers import Batches, map_batches
from adrank.operators.skew import disable_broadcast, top_k, window_by
from adrank.runtime import materialize, scratch_scope

_ROTATION_ROUNDS = 3
_MIN_DIMENSION = 64
_MIN_HASH_BITS = 7
_MAX_CELL_BITS = 4
# Six butterfly stages of the Walsh-Hadamard transform, fused into one matrix.
_HADAMARD_MATRIX = reduce(np.kron, [np.array([[1.0, 1.0], [1.0, -1.0]])] * 6)
# Limit the array sizes used in a single hashing or scoring step.
_VALUES_PER_BLOCK = 1 << 21
_QUERIES_PER_BLOCK = 64
# Well above the rounding error of a matrix product of unit vectors.
_ROUNDING_TOLERANCE = 1e-12
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for an LSH search over ``tables`` hash tables.

    Buckets hold up to roughly ``bucket_size`` vectors; larger ones are split into tiles. The probe
    count is tuned to reach ``recall`` on a sample of ``tuning_queries`` queries. Each pass shuffles
    ``tables_per_pass`` copies of the vectors; that setting does not affect the result.
    """

    tables: int = 8
    bucket_size: int = 1024
    recall: float = 0.97
    tuning_queries: int = 256
    seed: int = 0
    tables_per_pass: int = 2


@dataclass(frozen=True)
class CrossPolytopeHash:
    """A family of ``tables`` hash functions, each mapping vectors to ``2 ** bits`` buckets.

    ``dimension`` must be a power of two.
    """

    dimension: int
    bits: int
    tables: int
    seed: int

    @property
    def cell_bits(self) -> int:
        """Number of low-order bits identifying a bucket within a cell; fewer in high dimensions."""
        doublings = (self.dimension // _MIN_DIMENSION).bit_length() - 1
        return max(0, min(self.bits // 3, _MAX_CELL_BITS - doublings))

    def buckets(
        self, vectors: np.ndarray, probes: int, tables: Sequence[int] | None = None
    ) -> np.ndarray:
        """Return the most likely buckets, indexed by vector, table and probe.

        The first probe is the vector's own bucket.
        """
        normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        table_ids = tables or range(self.tables)
        return np.stack(
            [self._probe(normalized, table, probes) for table in table_ids], axis=1
        )

    def hash_batches(self, probes: int, batches: Batches) -> Batches:
        """Add a ``buckets`` column with each row's bucket ids across all tables."""
        for batch, buckets in self._in_slices(batches, probes, range(self.tables)):
            offsets = np.arange(0, buckets.size + 1, buckets.shape[1], dtype=np.int32)
            yield batch.append_column(
                "buckets", pa.ListArray.from_arrays(offsets, buckets.ravel())
            )

    def visit_batches(
        self, probes: int, tables: Sequence[int], batches: Batches
    ) -> Batches:
        """Add ``visits``: each probed ``cell``, with a ``slots`` bitmask of its probed buckets."""
        for batch, buckets in self._in_slices(batches, probes, tables):
            cells, slots = np.divmod(np.sort(buckets), 1 << self.cell_bits)
            is_first = np.diff(cells, prepend=-1) > 0
            masks = np.bitwise_or.reduceat(1 << slots.ravel(), np.flatnonzero(is_first))
            cell_probes = pa.StructArray.from_arrays(
                [cells[is_first], masks], ["cell", "slots"]
            )
            offsets = np.append(0, is_first.sum(1).cumsum()).astype(np.int32)
            yield batch.append_column(
                "visits", pa.ListArray.from_arrays(offsets, cell_probes)
            )

    def _in_slices(
        self, batches: Batches, probes: int, tables: Sequence[int]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield batch slices and their buckets, sized by probe count to limit memory use."""
        slice_size = max(1, _VALUES_PER_BLOCK // (probes * 2 * self.dimension))
        for batch in batches:
            for rows in (
                batch.slice(start, slice_size)
                for start in range(0, batch.num_rows, slice_size)
            ):
                buckets = self.buckets(
                    _to_scaled_matrix(rows["embedding"], self.dimension), probes, tables
                )
                yield rows, buckets.reshape(rows.num_rows, -1)

    def _probe(self, normalized: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Return each vector's top ``probes`` buckets in one table.

        A bucket combines one axis from each rotation and is scored by the sum of their coordinates.
        """
        rng = np.random.default_rng([self.seed, table])
        buckets = np.full((len(normalized), 1), table)
        scores = np.zeros((len(normalized), 1))
        axis_bits = self.dimension.bit_length()
        for used_bits in range(0, self.bits, axis_bits):
            rotated = normalized
            for signs in rng.choice([-1.0, 1.0], (_ROTATION_ROUNDS, self.dimension)):
                rotated = hadamard_transform(rotated * signs)
            # The last rotation may contribute fewer bits, using only a subset of its axes.
            bits = min(axis_bits, self.bits - used_bits)
            axes = rotated[:, : 1 << (bits - 1)]
            sums = (scores[:, :, None] + np.hstack([axes, -axes])[:, None]).reshape(
                len(normalized), -1
            )
            best = (
                sums.argmax(1)[:, None]
                if probes == 1
                else np.argsort(-sums, kind="stable")
            )
            best = best[:, :probes]
            buckets = (np.take_along_axis(buckets, best >> bits, 1) << bits) + best % (
                1 << bits
            )
            scores = np.take_along_axis(sums, best, 1)
        return buckets


def hadamard_transform(rows: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform to each row, scaled to preserve its L2 norm."""
    num_rows, dim = rows.shape
    remaining_dim = dim
    while remaining_dim > 1:
        radix = min(remaining_dim, len(_HADAMARD_MATRIX))
        transformed = rows.reshape(-1, radix) @ _HADAMARD_MATRIX[:radix, :radix]
        rows = (
            transformed.reshape(num_rows, -1, radix)
            .swapaxes(1, 2)
            .reshape(num_rows, dim)
        )
        remaining_dim //= radix
    return rows / math.sqrt(dim)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``, the exact cosine similarity in double precision. Ranks start at 1, with ties broken
    by ascending id. A query never matches its own id, and returns fewer than ``k`` rows only if
    there are not enough vectors.

    Rows are ignored if their id is null, or if their vector is null, all zeros, or contains a null
    or non-finite value. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = vectors.sparkSession
    with scratch_scope(spark) as persist:
        pending, result = materialize(_clean_vectors(queries)), _empty_neighbours_df(
            spark
        )
        with scratch_scope(spark) as persist_index:
            vectors = materialize(_limit_duplicate_vectors(_clean_vectors(vectors), k))
            (num_queries, query_dim), (num_vectors, vector_dim) = (
                df.agg(F.count("*"), F.max(F.size("embedding"))).first()
                for df in (pending, vectors)
            )
            if not num_queries or not num_vectors:
                return result
            family = CrossPolytopeHash(
                1 << (max(vector_dim, query_dim, _MIN_DIMENSION) - 1).bit_length(),
                max(_MIN_HASH_BITS, (num_vectors // settings.bucket_size).bit_length()),
                settings.tables,
                settings.seed,
            )
            schema = _schema_with_column(vectors, "buckets", "array<long>")
            index = persist_index(
                map_batches(vectors, partial(family.hash_batches, 1), schema)
            )
        probes = _tune_probes(pending, index, family, k, settings)
        # Retry queries with fewer than k matches using more probes, up to an exhaustive search.
        while not pending.isEmpty():
            neighbours = _MultiProbeSearch(index, family, probes, k, settings).run(
                pending
            )
            if probes >= 2**family.bits:
                return persist(result.unionByName(neighbours))
            completed_ids = neighbours.filter(F.col("rank") == k).select("query_id")
            result = result.unionByName(
                neighbours.join(completed_ids, "query_id", "left_semi")
            )
            pending = pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            probes *= 8
        return persist(result)


@dataclass(frozen=True)
class _MultiProbeSearch:
    """A search over all tables of an ``index``, with a fixed number of ``probes`` per table."""

    index: DataFrame
    family: CrossPolytopeHash
    probes: int
    k: int
    settings: SearchSettings

    def run(self, queries: DataFrame) -> DataFrame:
        """Return the ranked neighbours of each query.

        Once a query has k matches, its k-th score is the minimum score (``floor``) in the next pass.
        """
        spark = queries.sparkSession
        step = self.settings.tables_per_pass
        neighbours = _empty_neighbours_df(spark)
        tables = range(self.family.tables)
        # Duplicate matches across tables share a dense rank, so the top-k limit can be applied
        # before the shuffle.
        rank = F.dense_rank().over(
            window_by("query_id").orderBy(F.desc("score"), "vec_id")
        )
        for start in tables[::step]:
            with scratch_scope(spark) as persist:
                kth_neighbours = neighbours.filter(F.col("rank") == self.k)
                min_scores = kth_neighbours.selectExpr(
                    "query_id AS vec_id", "score AS floor"
                )
                with_min_scores = queries.join(
                    disable_broadcast(min_scores), "vec_id", "left"
                )
                matches = self._matches(with_min_scores, tables[start : start + step])
                ranked = matches.unionByName(neighbours.drop("rank")).withColumn(
                    "rank", rank
                )
                neighbours = persist(ranked.filter(F.col("rank") <= self.k).distinct())
        return neighbours

    def _matches(self, queries: DataFrame, tables: range) -> DataFrame:
        schema = _schema_with_column(
            queries, "visits", "array<struct<cell: long, slots: long>>"
        )
        plan_probes = partial(self.family.visit_batches, self.probes, tables)
        probe_plan = materialize(map_batches(queries, plan_probes, schema))
        query_cells = probe_plan.select(
            "vec_id", "embedding", "floor", F.inline("visits")
        )
        bits = self.family.cell_bits
        bucket = F.explode(F.slice("buckets", tables.start + 1, len(tables)))
        candidate_cells = self.index.withColumn("bucket", bucket).selectExpr(
            "vec_id",
            "embedding",
            f"bucket >> {bits} AS cell",
            f"bucket % {1 << bits} AS slot",
        )
        tiles = assign_tiles(
            query_cells,
            candidate_cells,
            "cell",
            "vec_id",
            self.settings.bucket_size << bits,
        )
        query_groups, candidate_groups = (
            df.groupBy("cell", *TILE_COLUMNS) for df in tiles
        )
        k = self.k
        return query_groups.cogroup(candidate_groups).applyInArrow(
            lambda a, b: _search_cell(a, b, k), _MATCH_SCHEMA
        )


def _empty_neighbours_df(spark: SparkSession) -> DataFrame:
    columns = "id AS query_id", "int(id) AS rank", "id AS vec_id", "double(id) AS score"
    return spark.range(0).selectExpr(*columns).filter(F.lit(False))


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid = df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    by_id = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids for each distinct vector.

    No other duplicate can appear in a result. The extra id allows for excluding the query's own.
    """
    row_number = F.row_number().over(
        window_by("embedding", F.xxhash64("embedding")).orderBy("vec_id")
    )
    return (
        vectors.withColumn("copy", row_number)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )


def _schema_with_column(df: DataFrame, name: str, data_type: str) -> StructType:
    return df.withColumn(name, F.lit(None).cast(data_type)).schema


def _tune_probes(
    queries: DataFrame,
    index: DataFrame,
    family: CrossPolytopeHash,
    k: int,
    settings: SearchSettings,
) -> int:
    """Find a per-table probe count that reaches the target recall on a sample of queries."""
    sample = (
        queries.orderBy(F.xxhash64("vec_id")).limit(settings.tuning_queries).toArrow()
    )
    matches = map_batches(
        index,
        partial(_brute_force_search, sample, k),
        f"{_MATCH_SCHEMA}, buckets array<long>",
    )
    neighbour_buckets = defaultdict(list)
    for row in top_k(matches, ["query_id"], "score", k, "vec_id").collect():
        neighbour_buckets[row.query_id].append(set(row.buckets))

    def count_hits(probes: int) -> int:
        return sum(
            not buckets.isdisjoint(query["buckets"])
            for batch in family.hash_batches(probes, iter(sample.to_batches()))
            for query in batch.select(["vec_id", "buckets"]).to_pylist()
            for buckets in neighbour_buckets[query["vec_id"]]
        )

    probes, required_hits = 1, settings.recall * sum(
        map(len, neighbour_buckets.values())
    )
    while probes < 2 ** family.bits and count_hits(probes) < required_hits:
        probes += 1 + probes // 8
    return probes


def _brute_force_search(queries: pa.Table, k: int, batches: Batches) -> Batches:
    queries = queries.append_column("floor", pa.nulls(queries.num_rows, pa.float64()))
    for batch in batches:
        all_pairs = [(np.arange(queries.num_rows), np.arange(batch.num_rows))]
        yield from _find_nearest_candidates(
            queries, pa.table(batch), all_pairs, k, "buckets"
        ).to_batches()


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    probe_masks = queries["slots"].to_numpy()
    slots = candidates["slot"].to_numpy()
    comparison_groups = (
        (np.flatnonzero(probe_masks & (1 << slot)), np.flatnonzero(slots == slot))
        for slot in np.unique(slots)
    )
    return _find_nearest_candidates(queries, candidates, comparison_groups, k)


def _find_nearest_candidates(
    queries: pa.Table,
    candidates: pa.Table,
    comparison_groups: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
    *passthrough_cols: str,
) -> pa.Table:
    """Return each query's top ``k`` candidates that meet its ``floor``, with ``passthrough_cols``.

    Each comparison group holds the query and candidate row indices to compare with each other.
    A candidate must not appear in more than one group.
    """
    parts = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if queries.num_rows and candidates.num_rows:
        query_ids, candidate_ids = (
            table["vec_id"].to_numpy() for table in (queries, candidates)
        )
        embeddings = [
            table["embedding"].combine_chunks() for table in (queries, candidates)
        ]
        dim = max(vectors.value_lengths().to_numpy().max() for vectors in embeddings)
        query_matrix, candidate_matrix = (
            _to_scaled_matrix(vectors, dim) for vectors in embeddings
        )
        query_norms, candidate_norms = (
            np.sqrt(_rowwise_dot_products(vectors, vectors))
            for vectors in (query_matrix, candidate_matrix)
        )
        min_scores = queries["floor"].fill_null(-math.inf).to_numpy().copy()
        for query_rows, candidate_rows in comparison_groups:
            unit_candidates = (
                candidate_matrix[candidate_rows] / candidate_norms[candidate_rows, None]
            ).T
            for start in range(0, len(query_rows), _QUERIES_PER_BLOCK):
                block = query_rows[start : start + _QUERIES_PER_BLOCK]
                approx_scores = (
                    query_matrix[block] / query_norms[block, None] @ unit_candidates
                )
                approx_scores[
                    query_ids[block, None] == candidate_ids[candidate_rows]
                ] = -np.inf
                exceeds_k = (
                    np.count_nonzero(approx_scores > min_scores[block, None], axis=1)
                    > k
                )
                if exceeds_k.any():
                    min_scores[block[exceeds_k]] = np.partition(
                        approx_scores[exceeds_k], -k
                    )[:, -k]
                query_idx, candidate_idx = np.nonzero(
                    approx_scores > min_scores[block, None] - _ROUNDING_TOLERANCE
                )
                query_idx = block[query_idx]
                candidate_idx = candidate_rows[candidate_idx]
                # Rescore pairwise: unlike the matrix product, this rounds the same in every bucket.
                products = _paired_dot_products(
                    query_matrix, query_idx, candidate_matrix, candidate_idx
                )
                scores = products / (
                    query_norms[query_idx] * candidate_norms[candidate_idx]
                )
                best = _top_k_indices(
                    query_idx, scores, candidate_ids[candidate_idx], k
                )
                parts.append((query_idx[best], candidate_idx[best], scores[best]))
    query_idx, candidate_idx, scores = map(np.concatenate, zip(*parts))
    matches = (
        candidates.select(["vec_id", *passthrough_cols])
        .take(candidate_idx)
        .add_column(1, "score", [scores])
    )
    best = _top_k_indices(query_idx, scores, matches["vec_id"].to_numpy(), k)
    return matches.add_column(0, "query_id", queries["vec_id"].take(query_idx)).take(
        best
    )


def _top_k_indices(
    queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` scores, breaking ties by ascending id."""
    order = np.lexsort((ids, -scores, queries))
    sorted_queries = queries[order]
    return order[
        np.arange(len(order)) - sorted_queries.searchsorted(sorted_queries) < k
    ]


def _paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows.

    Works in slices to limit memory use, since parallel vectors can produce any number of ties.
    """
    num_slices = 1 + len(left_rows) * left.shape[1] // _VALUES_PER_BLOCK
    pairs = zip(
        np.array_split(left_rows, num_slices), np.array_split(right_rows, num_slices)
    )
    return np.concatenate(
        [
            _rowwise_dot_products(left[left_idx], right[right_idx])
            for left_idx, right_idx in pairs
        ]
    )


def _rowwise_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing sequentially so padding cannot affect rounding."""
    return np.cumsum(left * right, axis=1)[:, -1].copy()


def _to_scaled_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix.

    Each row is scaled by a power of two so its squared norm cannot overflow or underflow.
    """
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
