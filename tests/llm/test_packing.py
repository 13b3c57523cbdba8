from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from adrank.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    shortest_pack_first,
)
from adrank.llm.queries import packed_pieces
from adrank.llm.tokenizer import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import table


def unpack_token_ids(row):
    return tuple(np.frombuffer(row.ids, "<u4").tolist())


@given(st.lists(st.integers(1, 24), max_size=120))
def test_shortest_pack_first_matches_greedy_reference(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        fits = pack_sizes and min(pack_sizes) + length <= 24
        pack_sizes.append(
            length + (pack_sizes.pop(pack_sizes.index(min(pack_sizes))) if fits else 0)
        )
    packs = [
        p
        for p, count in shortest_pack_first(Counter(lengths), 24)
        for _ in range(count)
    ]
    assert sorted(map(sum, packs)) == sorted(pack_sizes)
    assert sorted(length for pack in packs for length in pack) == sorted(lengths)


def test_pattern_count_is_bounded_for_large_histograms():
    patterns = shortest_pack_first(
        {length: 10**12 // length for length in range(1, 1025)}, 1024
    )
    assert len(patterns) <= 3 * 1024


def test_packing_preserves_tokens_for_edge_case_duplicate_and_long_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 20_000),
        "a" + " a" * 46,
        *(generate_text(n, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (3, "one"), *[(None, "no id", None, None)] * 30]
    docs_df = with_conflicting_columns(documents(spark, rows))
    chunks_df = chunk_documents(docs_df, get_tokenizer_path(), 48, end_id=9)
    packed_df = pack_chunks(with_conflicting_columns(chunks_df), 48)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = (*reference_token_ids(text), 9)
        expected.update(
            (doc_id, start, ids[start : start + 48], len(ids))
            for start in range(0, len(ids), 48)
        )
    chunks = packed_df.collect()
    assert (
        Counter((c.doc_id, c.start, unpack_token_ids(c), c.doc_tokens) for c in chunks)
        == expected
    )
    ids_by_position = {
        (chunk.sequence_id, chunk.offset): unpack_token_ids(chunk) for chunk in chunks
    }
    sequences = assemble_sequences(packed_df, 48, pad_id=70_000).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert (
        len(ids_by_position)
        == len(chunks)
        == sum(len(row.lengths) for row in sequences)
    )
    for row in sequences:
        *offsets, num_tokens = accumulate(row.lengths, initial=0)
        unpadded_ids = sum(
            (ids_by_position[row.sequence_id, offset] for offset in offsets), ()
        )
        assert num_tokens <= 48
        assert unpack_token_ids(row) == unpadded_ids + (70_000,) * (48 - num_tokens) * (
            num_tokens.bit_count() > 1
        )


def test_empty_input_produces_no_sequences(spark):
    assert pack_chunks(
        chunk_documents(documents(spark, []), get_tokenizer_path(), 8), 8
    ).isEmpty()


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(table(spark, "length int", [(9,), (0,), (None,), (8,)]), 8)


def test_packing_efficiency_exceeds_98_percent_on_sample_corpus(spark, sample_dir):
    avg_length_df = packed_pieces(spark, sample_dir).selectExpr(
        "sum(length) / (max(sequence_id) + 1)"
    )
    assert 0.98 * 1024 < avg_length_df.first()[0] <= 1024
