from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adrank.llm import tokenizer
from adrank.llm.prefix_sums import with_prefix_sums
from adrank.llm.tiles import TILE_COLUMNS, assign_tiles
from adrank.llm.tokenizer import shared_encoder, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, generate_text
from tests.rows import row_multiset

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r\x0b\x1c\x85\xa0   　'stab1.é—日あ🙂ก", max_size=30
)


def encode_to_lists(texts, tokenizer_name="byte_bpe_50k.json"):
    column = pa.array(["skipped", *texts], pa.string()).slice(1)
    token_ids, offsets = shared_encoder(get_tokenizer_path(tokenizer_name)).encode(
        column, end_id=7
    )
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), min_size=1, max_size=4))
@settings(max_examples=400, deadline=None)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert encode_to_lists(texts) == [reference_token_ids(text) + [7] for text in texts]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", 2000)
    for text in [generate_text(seed % 3, 40) for seed in range(9)]:
        assert encode_to_lists([text]) == [reference_token_ids(text) + [7]]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    texts = EDGE_CASE_TEXTS[1:]
    tokenizer_name = "word_bpe_49k.json"
    assert encode_to_lists(texts, tokenizer_name) == [
        reference_token_ids(text, tokenizer_name) + [7] for text in texts
    ]


@pytest.fixture
def partitioned(spark):
    """Return a session with AQE coalescing disabled, so tiny tables keep multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_prefix_sums_span_range_partitions_with_skewed_key(partitioned):
    df = partitioned.range(900).selectExpr(
        "IF(id % 3 = 0, 400, id) AS row_id", "'x' AS range"
    )
    key = F.col("row_id")
    result = with_prefix_sums(df, [key], before=key, place=F.lit(1))
    sorted_keys = sorted(400 if i % 3 == 0 else i for i in range(900))
    expected = Counter(zip(sorted_keys, accumulate(sorted_keys, initial=0), range(900)))
    assert row_multiset(result, "row_id", "before", "place") == expected
    assert len(result.inputFiles()) == 7


def test_tiled_join_on_skewed_key_emits_each_pair_once_and_bounds_tile_size(spark):
    left = spark.range(90).selectExpr("int(id > 2) AS key", "id")
    right = spark.range(200).selectExpr("int(id > 1) + int(id > 198) AS key", "id")
    left, right = assign_tiles(left, right, "key", "id", tile_size=20)
    pair_counts = row_multiset(
        left.alias("l").join(right.alias("r"), ["key", *TILE_COLUMNS]), "l.id", "r.id"
    )
    assert len(pair_counts) == 3 * 2 + 87 * 197 and set(pair_counts.values()) == {1}
    assert max(row_multiset(right, "key", *TILE_COLUMNS).values()) < 40
