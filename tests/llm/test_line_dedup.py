from collections import Counter
from random import Random

import pytest

from adrank.llm import line_dedup
from adrank.llm.line_dedup import remove_repeated_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)
from tests.rows import row_multiset, get_executed_plan


def reference_dedup(texts, min_lines, min_words):
    """Deduplicate by brute force, checking every run of lines against all earlier runs."""
    seen_runs = set()
    for text in texts:
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if split_into_words(line)]
        removed_indices = set()
        for start in range(len(nonblank_indices)):
            for end in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(
                    tuple(split_into_words(lines[i]))
                    for i in nonblank_indices[start:end]
                )
                if run in seen_runs and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_words
                ):
                    removed_indices.update(nonblank_indices[start:end])
                seen_runs.add(run)
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 12), (5, 1000)])
def test_line_dedup_matches_brute_force_reference(spark, min_lines, min_words):
    rng = Random(min_lines)
    line_pool = [
        "",
        " ",
        *(generate_text(size, size) for size in (1, 2, 2, 3, 5, 7, 12)),
        generate_text(1, 1) + "\r",
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 25))) for _ in range(80)]
    deduplicated = remove_repeated_runs(
        documents(spark, list(enumerate(texts))), min_lines, min_words
    )
    expected = list(reference_dedup(texts, min_lines, min_words))
    assert row_multiset(deduplicated, "doc_id", "text") == Counter(enumerate(expected))
    assert expected != texts and "Python" not in get_executed_plan(deduplicated)


def test_handles_edge_case_rows(spark):
    run = "a\nb\nc"
    long_line = generate_text("long", 50)
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    cases = [
        *((100 + i, text, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        *[(1, run, run)] * 2,
        *[(2, f"x\n{run}\ny", "x\ny")] * 2,
        (None, f"{run}\n\nz", "\nz"),
        (3, "a\nb\nother", "a\nb\nother"),
        (4, f"{long_line}\nbetween\n{long_line}", f"{long_line}\nbetween"),
        (5, "again\n" * 9 + "again", "again"),
        (6, long_text, long_text),
        (7, f"{long_text}\nmore", "more"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(*case[:2], None, None) for case in cases])
    )
    deduplicated = remove_repeated_runs(docs)
    assert deduplicated.columns == [*docs.columns, "removed_lines"]
    expected = Counter((doc_id, text, "my removed") for doc_id, _, text in cases)
    assert row_multiset(deduplicated, "doc_id", "text", "removed") == expected
    assert deduplicated.filter("doc_id = 2").first().removed_lines == [1, 2, 3]


def test_winnowing_covers_every_window_at_expected_density(spark):
    docs = documents(spark, [(1, "\n".join(map(str, range(3000))))])
    fingerprints = line_dedup._winnow(
        line_dedup._hash_lines(docs), line_dedup._RunLengthThreshold(9, 50)
    )
    positions = {position for (position,) in row_multiset(fingerprints, "position")}
    assert all(positions & set(range(start, start + 9)) for start in range(2992))
    assert len(positions) == pytest.approx(3000 * 2 / 10, rel=0.1)


def test_handles_empty_input_and_rejects_zero_min_lines(spark):
    assert remove_repeated_runs(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        remove_repeated_runs(documents(spark, []), min_lines=0)
