from collections import Counter
from random import Random

import pytest

from adrank.llm.token_counts import apply_edits, count_tokens, with_edits
from adrank.llm.tokenizer import get_tokenizer_path
from adrank.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import row_multiset, table

EDITS_SCHEMA = "doc_id bigint, step int, start int, length int, replacement string"


def run_edits(spark, counts_df, edits, tokenizer_name="byte_bpe_50k.json"):
    return apply_edits(
        with_edits(counts_df, table(spark, EDITS_SCHEMA, edits)),
        get_tokenizer_path(tokenizer_name),
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_incremental_counts_match_full_recount_after_each_edit_batch(spark, name):
    rng = Random(1)
    texts = [
        generate_text(n, rng.randrange(150)).replace("a", " \n", 5) for n in range(120)
    ]
    counts_df = count_tokens(
        documents(spark, list(enumerate(texts))), get_tokenizer_path(name)
    )
    replacements = [
        "",
        "",
        " ",
        "  ",
        "\n",
        "'s",
        " ",
        "🙂",
        "x",
        generate_text("long", 90),
    ]
    for _ in range(3):
        edits = []
        for step in range(900):
            doc_id = rng.randrange(len(texts))
            text, replacement = texts[doc_id], rng.choice(replacements)
            start = rng.randint(0, len(text))
            length = rng.choice([0, 0, 1, 2, 9, 400])
            texts[doc_id] = text[:start] + replacement + text[start + length :]
            edits.append((doc_id, step, start, length, replacement))
        counts_df = materialize(run_edits(spark, counts_df, edits[::-1], name))
        expected = Counter(
            (n, text, len(reference_token_ids(text, name)))
            for n, text in enumerate(texts)
        )
        assert row_multiset(counts_df, "doc_id", "text", "n_tokens") == expected
    for row in counts_df.collect():
        assert row.tree.chars[1] == len(row.text)
        for sums in row.tree:
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )


def test_edit_to_long_document_retokenizes_only_nearby_text(spark):
    text = generate_text("long", 100_000)
    counts_df = count_tokens(
        documents(spark, [(1, text), (2, "left alone")]), get_tokenizer_path()
    )
    edited_row, unedited_row = (
        run_edits(spark, counts_df, [(1, 0, 300_000, 3, "new words")])
        .sort("doc_id")
        .collect()
    )
    assert edited_row.n_tokens == len(
        reference_token_ids(text[:300_000] + "new words" + text[300_003:])
    )
    assert 0 < edited_row.encoded_chars < 300 and unedited_row.encoded_chars == 0


def test_handles_edge_case_rows_and_edits(spark):
    rows = (
        [(None, text, None, None) for text in EDGE_CASE_TEXTS]
        + [(1, "ab cd")] * 2
        + [(2, None)]
    )
    edits = [
        (1, 0, None, 2, "ignored"),
        (1, 1, 99, 5, "!"),
        (1, 2, -2, 3, None),
        (1, 3, 1, -4, "x"),
        (1, 3, 0, None, "y"),
        (2, None, 0, 0, "from nothing"),
        (None, 0, 0, 0, "ignored"),
        (7, 0, 0, 0, "ignored"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), get_tokenizer_path()
    )
    expected_texts = (
        [text or "" for text in EDGE_CASE_TEXTS] + ["yxb cd!"] * 2 + ["from nothing"]
    )
    expected = Counter(
        (text, len(reference_token_ids(text)), "my row") for text in expected_texts
    )
    assert (
        row_multiset(run_edits(spark, counts_df, edits), "text", "n_tokens", "row")
        == expected
    )


def test_empty_input_produces_no_counts(spark):
    assert run_edits(
        spark, count_tokens(documents(spark, []), get_tokenizer_path()), []
    ).isEmpty()
