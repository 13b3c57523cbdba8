from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from adrank.llm import jaccard_join
from adrank.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)
from tests.rows import row_multiset


def reference_shingles(text, width):
    words = split_into_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_jaccard_pairs(shingle_sets, threshold):
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right):
            yield left_id, right_id, len(left & right) / len(left | right)


def generate_near_duplicates(seed):
    """Generate texts by successive small edits, so similarities fall on both sides of a threshold."""
    rng, texts = Random(seed), []
    for size in (4, 12, 30, 60, 60, 150):
        variants = [
            f"{generate_text('shared', size // 3)} {generate_text(rng.random(), size)}".split()
        ]
        for _ in range(35):
            words = list(rng.choice(variants))
            position = rng.randrange(size)
            replacement = rng.choices(
                ["the", "The", "of", generate_text(rng.random(), 1)], k=2
            )
            words[position : position + rng.randrange(3)] = replacement[
                : rng.randrange(3)
            ]
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8)])
def test_groups_match_brute_force_reference(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard_join, "_TILE_SIZE", 5)
    monkeypatch.setattr(jaccard_join, "_FIRST_PART", 3)
    texts = (
        generate_near_duplicates(width) + EDGE_CASE_TEXTS * 2 + ["É b", "é B", "É B"]
    )
    shingle_sets = [reference_shingles(text, width) for text in texts]
    component_ids = list(range(len(shingle_sets)))
    for left_id, right_id, _ in reference_jaccard_pairs(shingle_sets, threshold):
        low, high = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = [low if label == high else label for label in component_ids]
    expected = Counter(
        (
            doc_id,
            len(shingles),
            component_ids[doc_id],
            shingle_sets.index(shingles) if shingles else doc_id,
        )
        for doc_id, shingles in enumerate(shingle_sets)
    )
    docs = documents(spark, list(enumerate(texts)))
    assert row_multiset(find_similar_groups(docs, width, threshold)) == expected


def test_finds_all_pairs_of_distinct_sets_at_or_above_threshold(spark):
    texts = [
        generate_text("tie", 7),
        generate_text("tie", 10),
        generate_text("tie", 6),
        *generate_near_duplicates(0),
    ]
    shingle_sets = [reference_shingles(text, 1) for text in texts]
    canonical_ids = {shingle_sets.index(shingles) for shingles in shingle_sets}
    expected = Counter(
        pair
        for pair in reference_jaccard_pairs(shingle_sets, 0.7)
        if canonical_ids >= set(pair[:2])
    )
    assert (0, 1, 0.7) in expected and (1, 2, 0.6) not in expected
    assert (
        row_multiset(
            find_similar_pairs(documents(spark, list(enumerate(texts))), 1, 0.7)
        )
        == expected
    )


@pytest.mark.parametrize(
    "size", [400, 60], ids=["all alike", "alike if edited close by"]
)
def test_large_near_duplicate_cluster_generates_few_candidate_pairs(
    spark, monkeypatch, size
):
    words = generate_text("family", size).split()
    pair_counts = []
    texts = [
        " ".join([*words[: n % size], str(n), *words[n % size + 1 :]])
        for n in range(1500)
    ]
    original_links = jaccard_join._FragmentJoin.links

    def links_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_links(join, pairs)

    monkeypatch.setattr(jaccard_join._FragmentJoin, "links", links_spy)
    groups = find_similar_groups(documents(spark, list(enumerate(texts))))
    assert row_multiset(groups, "component_id") == {(0,): 1500}
    assert sum(pair_counts) < 20 * 1500


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = generate_text("long", 60_000)
    short_text = generate_text("other", 30)
    expected_rows = [(1, long_text), (2, short_text), (2, "same id"), (None, "no id")]
    expected_rows += [(3, None), (4, None), (5, "")]
    duplicate_rows = [
        (6, long_text + " more"),
        (2, short_text),
        (None, short_text.replace(" ", "\n")),
        (None, "no id"),
    ]
    rows = [(*row, None, None) for row in duplicate_rows + expected_rows]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert row_multiset(deduplicated, "doc_id", "text", "node") == Counter(
        (*row, "my node") for row in expected_rows
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_similar_groups(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        find_similar_groups(documents(spark, []), threshold=0)
