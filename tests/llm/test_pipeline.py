import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adrank.runtime import materialize
from adrank.sources.ledger import Ledger
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)
from tests.rows import row_multiset

PASSAGE = generate_text("passage", 60)
ROWS = [
    *(
        (doc_id, generate_text(doc_id, 100), "en", "ab"[doc_id % 2])
        for doc_id in range(10)
    ),
    (10, "too short", "en", "a"),
    (11, generate_text(11, 100).replace(" ", " ### "), "en", "a"),
    (12, f"{generate_text(12, 40)}\n{PASSAGE}", "en", "a"),
    (13, f"{PASSAGE}\n{generate_text(13, 100)}", "en", "b"),
    (14, generate_text(0, 100), "en", "b"),
    (15, generate_text(1, 101), "en", "a"),
]


def make_corpus_df(spark, rows):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return with_conflicting_columns(docs_df)


def test_each_stage_processes_previous_stage_output(spark):
    stage_dfs = [make_corpus_df(spark, ROWS)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    docs_df, filtered_df, line_deduped_df, near_deduped_df, mixed_df, packed_df = (
        stage_dfs
    )
    for stage_df in stage_dfs[1:-1]:
        assert stage_df.dtypes == docs_df.dtypes
        assert row_multiset(stage_df, "n_chars = length(text)", "epoch").keys() == {
            (True, "my epoch")
        }
    expected_texts = {
        doc_id: text for doc_id, text, *_ in ROWS if doc_id not in (10, 11)
    }
    assert row_multiset(filtered_df, "doc_id", "text") == Counter(
        expected_texts.items()
    )
    expected_texts[13] = generate_text(13, 100)
    del expected_texts[14]
    assert row_multiset(line_deduped_df, "doc_id", "text") == Counter(
        expected_texts.items()
    )
    del expected_texts[15]
    assert row_multiset(near_deduped_df, "doc_id", "text") == Counter(
        expected_texts.items()
    )
    words_per_source = Counter()
    expected_chunks = Counter()
    for row in mixed_df.collect():
        assert expected_texts[row.doc_id].startswith(row.text)
        words_per_source[row.source] += len(split_into_words(row.text))
        expected_chunks[
            row.doc_id, zlib.crc32(np.array([*reference_token_ids(row.text), 0], "<u4"))
        ] += 1
    assert words_per_source == {"a": 400, "b": 800}
    assert (
        row_multiset(packed_df, "doc_id", "ids_crc32")
        == row_multiset(packed_df, "doc_id", "crc32(ids)")
        == expected_chunks
    )


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    [
        ("quality_rules", 2),
        ("line_dedup", 9),
        ("jaccard_join", 8),
        ("source_mixing", 5),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, stage, rows_left):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        *[(None, generate_text("long", 30_000))] * 2,
    ]
    docs_df = make_corpus_df(spark, [(*row, None, None) for row in rows])
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, "")
    assert row_multiset(result_df).total() == rows_left and row_multiset(
        result_df
    ) <= row_multiset(docs_df)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    input_counts, original_add = [], Ledger.add

    def drop_first_document(spark, docs_df, sf_dir):
        input_counts.append(docs_df.count())
        return docs_df.orderBy("doc_id").offset(1)

    def fail_on_second_stage_commit(ledger, attempt):
        if len(input_counts) == 2:
            raise InterruptedError
        original_add(ledger, attempt)

    stages = [
        ("one", drop_first_document),
        ("two", drop_first_document),
        ("packing", corpus_pipeline.pack),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    monkeypatch.setattr(Ledger, "add", fail_on_second_stage_commit)
    input_dir, other_input_dir, output_dir = (
        str(tmp_path / name) for name in ("data", "other", "output")
    )
    for directory in (input_dir, other_input_dir):
        make_corpus_df(spark, ROWS[:5]).write.parquet(f"{directory}/documents.parquet")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_and_write_stages(spark, input_dir, output_dir)
    stage_dirs = corpus_pipeline.run_and_write_stages(spark, input_dir, output_dir)
    assert (
        corpus_pipeline.run_and_write_stages(spark, input_dir, output_dir) == stage_dirs
    )
    assert input_counts == [5, 4, 4]
    lengths_df = spark.read.parquet(stage_dirs["sequences"]).select(
        F.explode("lengths")
    )
    assert row_multiset(lengths_df) == Counter(
        (len(reference_token_ids(text)) + 1,) for _, text, *_ in ROWS[2:5]
    )
    with pytest.raises(ValueError, match="holds the results of"):
        corpus_pipeline.run_and_write_stages(spark, other_input_dir, output_dir)
