"""Small test corpora. All text is synthetic."""

import re
from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adrank.llm.tokenizer import get_tokenizer_path
from tests.rows import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " two words   apart　\n\n",
    "It's  naïve — 日本語 🙂🙂 \r\n<|endoftext|> 12345's\n \n x\x00y\x85 z",
]
# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row doc size words lines kind kept n_words removed range rank offset group origin epoch "
    "row_id key_hash digest node host wrapper tree buckets shard taken count"
).split()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` rows; the last two are optional."""
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def generate_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` seeded random words, which are unlikely to repeat."""
    rng = Random(str(seed))
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Return the token IDs from encoding the whole text in one call."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer
