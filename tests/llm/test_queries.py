"""Compare full-table query results with SQL or Python reference implementations."""

import html
import re
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pytest

from adrank.llm import queries
from tests.llm.corpus import reference_token_ids
from tests.rows import row_multiset


def read_sample_rows(sample_dir, table_name):
    return duckdb.sql(f"FROM '{sample_dir}/{table_name}.parquet' ORDER BY 1").fetchall()


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.near_duplicate_groups,
        queries.quality_verdicts,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.expected_sql(query.__name__))
        actual_df = query(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())


def test_page_texts_match_article_elements(spark, sample_dir):
    expected = Counter()
    for page_id, url, markup in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id, url, text, len(text)] += 1
    assert row_multiset(queries.page_texts(spark, sample_dir)) == expected


def test_embedding_neighbours_meet_recall_target(spark, sample_dir):
    ids, vectors, *_ = map(np.array, zip(*read_sample_rows(sample_dir, "embeddings")))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_indices = np.flatnonzero(ids % 50 == 0)
    expected = {
        (ids[i], ids[j])
        for i in query_indices
        for j in np.argsort(-unit_vectors @ unit_vectors[i])[1:6]
    }
    actual = row_multiset(
        queries.embedding_neighbours(spark, sample_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & actual.keys()) >= 0.9 * len(
        expected
    )


def test_shards_contain_all_documents_and_are_balanced_by_size(spark, sample_dir):
    texts = {
        row[0]: row[1].encode() for row in read_sample_rows(sample_dir, "documents")
    }
    assignments = queries.balanced_shards(spark, sample_dir).collect()
    shard_sizes = Counter()
    for row in assignments:
        shard_sizes[row.shard] += row.size
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in assignments) == expected
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) < 1.05 * shard_sizes.total() / 8
    )


def test_token_file_index_covers_all_documents(spark, sample_dir):
    ids_by_doc = {
        row[0]: reference_token_ids(row[1]) + [0]
        for row in read_sample_rows(sample_dir, "documents")
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = Counter(
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, token_ids), start in zip(ids_by_doc.items(), starts)
    )
    assert row_multiset(queries.token_file_index(spark, sample_dir)) == expected
