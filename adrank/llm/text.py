"""Column expressions for word splitting, n-gram hashing and document keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{_WHITESPACE_CHARS}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text."""
    return F.size(words(text)).cast("long")


def has_word(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return null_to_empty(text).rlike(WORD_PATTERN)


def lines(text: Column | str) -> Column:
    """Split the text on line feeds."""
    return F.split(null_to_empty(text), "\n")


def first_words(text: Column | str, num_words: Column) -> Column:
    """Truncate the text after ``num_words`` words, preserving its whitespace."""
    segments = F.split(text, f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])")
    return F.array_join(F.slice(segments, 1, num_words.cast("int")), "")


def window_hashes(array_col: str, window_size: int) -> Column:
    """Return a 64-bit hash of each sliding window of ``window_size`` array elements, in order."""
    items = F.col(array_col)
    return F.transform(
        F.slice(items, window_size, F.size(items)),
        lambda _, start: F.xxhash64(
            *(items[start + offset] for offset in range(window_size))
        ),
    )


def document_key() -> Column:
    """Build the ``doc`` key: sorts by id, nulls last, with a text hash to disambiguate shared ids."""
    fields = (
        F.isnull("doc_id").alias("unnumbered"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )
    return F.struct(*fields).alias("doc")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def row_with_fields(**fields: Column) -> Column:
    """Add fields to the ``row`` struct, replacing any with the same name."""
    row = F.col("row")
    for name, value in fields.items():
        row = row.withField(name, value)
    return row.alias("row")
