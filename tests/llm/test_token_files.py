from itertools import accumulate

import numpy as np
import pytest

from adrank.llm.token_files import read_token_files, write_token_files
from adrank.llm.tokenizer import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)

# The long text has more tokens than fit in a single reader batch.
TEXTS = [
    *EDGE_CASE_TEXTS,
    "\x01" * 1_100_000,
    *(generate_text(n, n) for n in range(30)),
]
ROWS = [
    *enumerate(TEXTS, -3),
    *[(2**62, "twice")] * 2,
    *[(None, "no id", None, None)] * 2,
]


@pytest.fixture(scope="module")
def expected():
    return [(row[0], reference_token_ids(row[1]) + [0]) for row in ROWS]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    session = spark.newSession()
    output_dir = tmp_path_factory.mktemp("tokens") / "a corpus"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = with_conflicting_columns(documents(session, ROWS[::-1]))
    write_token_files(docs_df, str(output_dir), get_tokenizer_path())
    return output_dir


def test_reads_documents_in_order_and_ignores_orphan_files(spark, folder, expected):
    # Simulate an orphan file left by a task that failed mid-write.
    (folder / "000001-lost.tokens").write_bytes(b"\x01\x02\x03")
    rows = read_token_files(spark, str(folder)).orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == expected
    lengths = [len(ids) for _, ids in expected]
    starts = accumulate(lengths, initial=0)
    assert [(row.start, row.n_tokens) for row in rows] == list(zip(starts, lengths))


def test_part_files_are_raw_arrays_with_contiguous_base_offsets(
    spark, folder, expected
):
    parts = spark.read.parquet(str(folder / "manifest")).orderBy("part").collect()
    tokens, end_offsets = [], []
    for part in parts:
        assert (part.token_base, part.document_base, part.id_width) == (
            len(tokens),
            len(end_offsets),
            2,
        )
        offsets = np.memmap(folder / f"{part.name}.offsets", "<u8", "r")
        end_offsets += (offsets[1:] + part.token_base).tolist()
        tokens += np.memmap(folder / f"{part.name}.tokens", "<u2", "r").tolist()
    assert len(parts) > 1 and tokens == [token for _, ids in expected for token in ids]
    assert end_offsets == list(accumulate(len(ids) for _, ids in expected))


def test_write_raises_if_completed_output_exists(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(folder), get_tokenizer_path())


@pytest.mark.parametrize("rows", [[], [(1, "wide ids")]])
def test_round_trips_empty_input_and_ids_wider_than_16_bits(spark, tmp_path, rows):
    write_token_files(
        documents(spark, rows), str(tmp_path), get_tokenizer_path(), end_id=2**31
    )
    stored_rows = read_token_files(spark, str(tmp_path)).collect()
    actual = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    assert actual == [reference_token_ids(text) + [2**31] for _, text in rows]
