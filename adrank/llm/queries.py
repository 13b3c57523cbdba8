"""Queries that run each operator on a full table in a data directory, with production settings.

For queries expressible in SQL, ``sql/<name>.sql`` is an independent reference query for DuckDB.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.html_extraction import extract_main_text
from adrank.llm.jaccard_join import find_similar_groups
from adrank.llm.line_dedup import remove_repeated_runs
from adrank.llm.mixing import plan_mix, assign_cyclic_weights
from adrank.llm.neighbours import find_nearest_neighbours
from adrank.llm.packing import chunk_documents, pack_chunks
from adrank.llm.quality import evaluate_quality
from adrank.llm.sharding import assign_shards
from adrank.llm.text import null_to_empty
from adrank.llm.token_files import read_token_files, write_token_files
from adrank.llm.tokenizer import get_tokenizer_path
from adrank.runtime import create_scratch_dir

SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENS = 1024
NUM_SHARDS = 8


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def expected_sql(name: str) -> str | None:
    """Load a query's reference SQL, or return None if it has none. The SQL reads tables by name."""
    file = resources.files(__package__) / "sql" / f"{name}.sql"
    return file.read_text("utf-8") if file.is_file() else None


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of 3 lines or 50 words from each text, and report the removed lines."""
    return remove_repeated_runs(read_table(spark, data_dir).select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by Jaccard similarity >= 0.9 on 3-word shingles."""
    return find_similar_groups(
        read_table(spark, data_dir), width=3, threshold=0.9
    ).drop("set_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 5 nearest to each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its (language, source) thresholds."""
    evaluated = evaluate_quality(read_table(spark, data_dir), carry=["doc_id"])
    return evaluated.drop("n_lines").withColumn(
        "outliers", F.array_join("outliers", ",")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample per document for a corpus-sized mix of up to 3 epochs."""
    docs = read_table(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and co-locating duplicates.

    ``grown_shard`` is null because changing the shard count requires a full reshard.
    """
    checksum = F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32")
    sharded = assign_shards(
        read_table(spark, data_dir), NUM_SHARDS, carry=["doc_id", checksum]
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return pack_chunks(
        chunk_with_checksums(read_table(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def chunk_with_checksums(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Split documents into chunks, each with its token ``ids`` and their checksum."""
    chunks = chunk_documents(docs, tokenizer or get_tokenizer_path(), SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def token_file_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them back and return one row per document."""
    output_dir = output or create_scratch_dir(spark, "tokens")
    write_token_files(read_table(spark, data_dir), output_dir, get_tokenizer_path())
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
