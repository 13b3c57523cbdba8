from collections import Counter, defaultdict

import pytest

from adrank.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)
from tests.rows import row_multiset, get_executed_plan, table

DOC_COUNTS_BY_SOURCE = {"": 3, "B": 40, "a": 400, "b": 25, "é": 60, "🙂": 8, None: 30}
ROWS = [
    (doc_id, generate_text((source, doc_id), 5 + doc_id % 13), "en", source)
    for source, count in DOC_COUNTS_BY_SOURCE.items()
    for doc_id in range(count)
]
ROWS += [(None, text, None, "b") for text in EDGE_CASE_TEXTS] + [
    (1, None, None, "wordless"),
    ROWS[9],
]


def reference_targets(source_sizes, weights):
    """Allocate targets by weight, capping sources at three epochs and redistributing the excess."""
    capped_targets = {}
    while True:
        uncapped = source_sizes.keys() - capped_targets.keys()
        scale = (source_sizes.total() - sum(capped_targets.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: 3 * source_sizes[s]
            for s in uncapped
            if scale * weights[s] > 3 * source_sizes[s]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weights[source] for source in uncapped
            }
        capped_targets |= newly_capped


def make_weights_df(spark, **weights):
    return table(spark, "source string, weight double", list(weights.items()))


@pytest.fixture(scope="module")
def weights(spark):
    return assign_cyclic_weights(documents(spark, ROWS), (1, 2, 3))


@pytest.fixture(scope="module")
def plan(spark, weights):
    return plan_mix(with_conflicting_columns(documents(spark, ROWS)), weights)


def test_weights_cycle_in_code_point_order_with_nulls_last(weights):
    sources = ["", "B", "a", "b", "wordless", "é", "🙂", None]
    assert dict(weights.collect()) == dict(zip(sources, [1, 2, 3, 1, 2, 3, 1, 2]))


def test_each_source_meets_target_with_balanced_epochs(plan, weights):
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source in ROWS:
        source_sizes[source] += len(split_into_words(text))
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    targets = reference_targets(source_sizes, dict(weights.collect()))
    assert sum(map(len, rows_by_source.values())) == len(
        ROWS
    ) and "Python" not in get_executed_plan(plan)
    assert (
        1
        < sum(targets[source] == 3 * source_sizes[source] for source in source_sizes)
        < len(source_sizes) - 1
    )
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {source_sizes[source]}
        assert [row.target for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        assert sum(row.taken for row in rows) == pytest.approx(
            targets[source], abs=0.5001
        )
        epochs = [row.taken / row.size for row in rows if row.size] or [0]
        assert max(epochs) <= min(3, min(epochs) + 1)
        assert sum(epoch % 1 > 0 for epoch in epochs) <= 1


def test_mix_depends_on_seed_but_not_row_order(spark, plan, weights):
    shuffled = documents(spark, ROWS[::-1]).repartition(5)
    assert (
        row_multiset(plan_mix(shuffled, weights))
        == row_multiset(plan)
        != row_multiset(plan_mix(shuffled, weights, seed=1))
    )


def test_repeats_rows_per_epoch_and_truncates_last_at_word_boundary(spark):
    long_text = generate_text("long", 99_996)
    rows = [
        (1, " a  b\nc d ", None, "small"),
        (2, long_text, None, "large"),
        (3, None, None, "small"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mixed = mix_sources(
        docs, make_weights_df(spark, small=11.0, large=49_989.0, absent=5.0), share=0.5
    )
    assert mixed.columns == docs.columns
    assert row_multiset(mixed, "doc_id", "text", "epoch", "taken") == {
        (1, " a  b\nc d ", 0, "my taken"): 1,
        (1, " a  b\nc d ", 1, "my taken"): 1,
        (1, " a  b\nc", 2, "my taken"): 1,
        (2, generate_text("long", 49_989), 0, "my taken"): 1,
    }


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_empty_input_or_zero_weights_return_no_rows(spark, rows):
    assert mix_sources(
        documents(spark, rows), make_weights_df(spark, web=0.0)
    ).isEmpty()
