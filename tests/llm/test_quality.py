from collections import Counter

import pytest

from adrank.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from adrank.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)
from tests.rows import row_multiset, get_executed_plan

QUALITY_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def generate_text_with_symbols(seed):
    return generate_text(seed, 80).replace(" ", " | ", 40)


def test_metrics_match_reference_for_edge_case_duplicate_and_long_rows(spark):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c\n\n \n \na b c x a b c\r\na b c x a b c",
        generate_text(3, 49),
        generate_text(3, 50),
        half_repeated,
        half_repeated.replace(generate_text(2, 50), generate_text(2, 49)),
        "\n".join(generate_text(i % 900, 100) for i in range(1000)),
    ]
    rows = [*enumerate(texts), (1, texts[-2]), (1, texts[-2]), (None, None, None, None)]
    quality_df = evaluate_quality(with_conflicting_columns(documents(spark, rows)))
    expected = Counter((row[0], *reference_counts(row[1]), "my size") for row in rows)
    assert row_multiset(quality_df, "doc_id", *QUALITY_COLUMNS, "size") == expected
    assert row_multiset(quality_df.filter("base_failed"), "kept").keys() == {(False,)}
    assert "Python" not in get_executed_plan(quality_df)


@pytest.fixture(scope="module")
def kept_ids(spark):
    rows = [(n, generate_text(n, 80), "en", "news") for n in range(100)]
    rows += [
        (100 + n, generate_text_with_symbols(n), "en", "tables") for n in range(20)
    ]
    rows += [
        (200 + n, generate_text(n, 160).replace(" ", "", 80), None, None)
        for n in range(20)
    ]
    rows += [
        (300, generate_text_with_symbols("a"), "en", "news"),
        (301, generate_text("b", 160).replace(" ", "", 80), "en", "news"),
        (302, generate_text("c", 80) + " & more", "en", "news"),
        (303, generate_text_with_symbols("d"), "en", "small"),
        (304, generate_text_with_symbols("e"), "small", "small"),
        (305, generate_text("f", 80), "small", "small"),
        (306, generate_text("g", 80), None, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = drop_low_quality(docs_df, QualityRules(min_documents=20))
    assert filtered_df.dtypes == docs_df.dtypes and row_multiset(
        filtered_df
    ) <= row_multiset(docs_df)
    return {doc_id for (doc_id,) in row_multiset(filtered_df, "doc_id")}


def test_keeps_documents_within_group_thresholds(kept_ids):
    assert {*range(120), *range(200, 220), 302} <= kept_ids


def test_drops_outliers_relative_to_their_group(kept_ids):
    assert not {300, 301, 306} & kept_ids


def test_small_sources_and_languages_use_fallback_thresholds(kept_ids):
    assert {303, 304, 305} & kept_ids == {305}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_keeps_no_rows_when_no_document_is_valid(spark, rows):
    assert row_multiset(evaluate_quality(documents(spark, rows)), "kept") == Counter(
        [(False,)] * len(rows)
    )


def test_quality_filter_agrees_with_held_out_labels(spark, sample_dir):
    labelled_df = quality_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = row_multiset(
        labelled_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert (
        confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
        and confusion_matrix[0, False]
    )
