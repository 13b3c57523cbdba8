"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to the shared directory
and read back as the next stage's ``docs``. Every stage except the last preserves its input columns
and keeps ``n_chars`` consistent with the text. All stages accept empty input.

When run as a script, it persists each stage's output and the padded sequences, and resumes after
an interruption.
"""

import argparse
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank import build_session
from adrank.llm.jaccard_join import drop_near_duplicates
from adrank.llm.line_dedup import remove_repeated_runs
from adrank.llm.mixing import mix_sources, assign_cyclic_weights
from adrank.llm.packing import assemble_sequences, pack_chunks
from adrank.llm.quality import drop_low_quality
from adrank.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    chunk_with_checksums,
    read_table,
)
from adrank.llm.text import has_word, row_with_fields, row_struct
from adrank.runtime import scratch_scope
from adrank.sources import storage
from adrank.sources.ledger import Ledger


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and outliers within their group."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first. Drop documents that lose all their words."""
    deduplicated = remove_repeated_runs(
        docs.select("doc_id", "text", _row_without_text())
    )
    return _with_updated_text(
        deduplicated.filter((F.size("removed_lines") == 0) | has_word("text"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its weight. Repeated documents keep their ID."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    projected_docs = docs.select("doc_id", "text", "source", _row_without_text())
    return _with_updated_text(mix_sources(projected_docs, weights))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. Repeated rows are packed once per occurrence."""
    return pack_chunks(chunk_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks with their IDs."""

    def run_stages(num_stages: int) -> DataFrame:
        """Materialize the first ``num_stages`` stages, freeing each input after the stage's write."""
        if num_stages == 0:
            return read_table(spark, sf_dir)
        _, stage = STAGES[num_stages - 1]
        with scratch_scope(spark) as materialize:
            return materialize(stage(spark, run_stages(num_stages - 1), sf_dir))

    return run_stages(len(STAGES))


def run_and_write_stages(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, str]:
    """Write each stage's output and the padded ``sequences``, and return their paths by stage.

    A rerun resumes after the last completed stage. Each attempt writes to a new directory that is
    committed to the ledger on success, so partial output is never read. ``output`` is bound to one
    input directory, whose documents must not change; any other input raises ``ValueError``.
    """
    docs = read_table(spark, sf_dir)
    input_path = storage.qualify_path(spark, sf_dir)
    if not storage.exists(spark, f"{output}/_input"):
        storage.write_bytes(spark, f"{output}/_input", input_path.encode())
    if (
        recorded_path := storage.read_bytes(spark, f"{output}/_input").decode()
    ) != input_path:
        raise ValueError(
            f"{output} holds the results of {recorded_path!r}, not of {input_path!r}"
        )
    stage_paths = {}
    for name, stage in [*STAGES, ("sequences", _assemble)]:
        ledger = Ledger(spark, f"{output}/{name}/_finished")
        if not ledger.names():
            attempt_id = uuid.uuid4().hex
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    f"{output}/{name}/{attempt_id}"
                )
            ledger.add(attempt_id)
        stage_paths[name] = f"{output}/{name}/{ledger.names()[0]}"
        docs = spark.read.parquet(stage_paths[name])
    return stage_paths


def main() -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="the folder for the results")
    args = parser.parse_args()
    spark = build_session()
    for name, path in run_and_write_stages(spark, args.data, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


def _assemble(spark: SparkSession, pieces: DataFrame, sf_dir: str) -> DataFrame:
    return assemble_sequences(pieces, SEQUENCE_TOKENS)


def _row_without_text() -> Column:
    """Return a ``row`` struct with blank text, so operator columns cannot overwrite the input's."""
    return row_struct().withField("text", F.lit("")).alias("row")


def _with_updated_text(df: DataFrame) -> DataFrame:
    """Restore the original columns from ``row``, with updated ``text`` and ``n_chars``."""
    updated_row = row_with_fields(
        text=F.col("text"), n_chars=F.length("text").cast("long")
    )
    return df.select(updated_row).select("row.*")


if __name__ == "__main__":
    main()
