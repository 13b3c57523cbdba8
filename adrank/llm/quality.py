"""Quality filtering with adaptive thresholds per language and source.

Fixed cutoffs on word length or symbol ratio do not generalize across languages and text types.
Instead, a quantile sketch estimates the quartiles of every signal per (language, source) group,
and a document is rejected if it is an outlier within its group.

The sketch is DDSketch (Masson, Rim and Lee, 2019), a histogram with geometrically growing bucket
widths. Sketches merge by summing their counts, both across tasks and when rolling sources up to
languages, so the thresholds do not depend on partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.llm.text import (
    document_key,
    has_word,
    lines,
    null_to_empty,
    row_with_fields,
    row_struct,
    window_hashes,
    words,
)
from adrank.operators.skew import join_summary, disable_broadcast, window_by
from adrank.runtime import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)


@dataclass(frozen=True)
class QualitySignal:
    """A quality metric defined as the ratio of two ``COUNT_COLUMNS``.

    Most documents have no symbols or repetition, so the interquartile range (IQR) can be zero.
    ``least_spread`` sets a minimum IQR, so a single symbol does not get a document rejected.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    can_be_too_low: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or null if the text has no words."""
        return F.try_divide(self.part, self.whole)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the global base rules and the adaptive thresholds.

    Thresholds are Tukey fences, ``fence`` times the IQR beyond the quartiles. A (language, source)
    group with fewer than ``min_documents`` falls back to language-level thresholds, and a language
    below that size to corpus-level ones. Quartiles are accurate to within ``relative_error``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_documents: int = 100
    relative_error: float = 0.005
    signals: Sequence[QualitySignal] = (
        QualitySignal("word_length", "word_chars", "n_words", 0.5, can_be_too_low=True),
        QualitySignal("symbols", "n_symbols", "word_chars", 0.01),
        QualitySignal("dup_lines", "n_dup_lines", "n_lines", 0.125),
        QualitySignal("repeats", "n_repeat_words", "n_words", 0.125),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    carry: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return the ``carry`` columns, ``COUNT_COLUMNS`` and quality check results for each row.

    - ``word_chars``: code points in words. ``n_symbols``: characters matching ``SYMBOL_PATTERN``.
    - ``n_lines``: lines containing a word. ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    - ``base_failed``: too few words, or too many repeated. Such rows do not affect the thresholds.
    - ``outliers``: the signals outside their thresholds. A value equal to a threshold passes.
    - ``kept``: true if ``base_failed`` is false and there are no outliers.

    Null or empty text has counts of 0 and fails. A null language or source forms its own group.
    Ids are ignored, and duplicate rows are counted individually and get the same result.
    """
    result_cols = (*COUNT_COLUMNS, "base_failed", "kept", "outliers")
    output_row = row_with_fields(**{name: F.col(name) for name in result_cols})
    return _apply_quality_rules(docs, rules, carry).select(output_row).select("row.*")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    evaluated = _apply_quality_rules(docs, rules, [document_key()])
    rejected = evaluated.filter("NOT kept").select("row.doc", "kind").distinct()
    keyed_docs = docs.select(document_key(), _language_source_key(), row_struct())
    return join_summary(
        keyed_docs, disable_broadcast(rejected), ["doc", "kind"], "anti"
    ).select("row.*")


def _language_source_key() -> Column:
    """Build a null-safe join key from the language and source."""
    fields = (F.col(name).cast("string").alias(name) for name in ("lang", "source"))
    return F.struct(*fields).alias("kind")


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, carry: Sequence[Column | str]
) -> DataFrame:
    too_short = F.col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    doc_stats = materialize(_count(docs, carry)).withColumn(
        "base_failed", too_short | too_repetitive
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        bounds = F.col("thresholds")[signal.name]
        in_bounds = signal.value.between(bounds["low"], bounds["high"])
        return F.when(~F.col("base_failed") & ~in_bounds, signal.name)

    return (
        join_summary(
            doc_stats,
            materialize(_compute_thresholds(doc_stats, rules)),
            ["kind"],
            "left",
        )
        .withColumn(
            "outliers", F.array_compact(F.array(*map(flag_outlier, rules.signals)))
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(outliers) = 0"))
    )


def _count(docs: DataFrame, carry: Sequence[Column | str]) -> DataFrame:
    tokenized = docs.select(
        F.struct(*carry).alias("row"),
        _language_source_key(),
        words("text").alias("words"),
        F.filter(lines("text"), has_word).alias("lines"),
        F.regexp_count(null_to_empty("text"), F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    ngrams = F.transform(
        window_hashes("words", REPEAT_NGRAM_SIZE),
        lambda digest, start: F.struct(digest.alias("digest"), start.alias("start")),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    doc_stats = tokenized.withColumn("windows", F.sort_array(ngrams)).withColumns(
        counts
    )
    return doc_stats.select(
        "row", "kind", *(F.col(name).cast("long") for name in COUNT_COLUMNS)
    )


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams. ``ngrams`` must be sorted by digest."""

    def is_repeated(ngram: Column, index: Column) -> Column:
        adjacent_digests = (
            F.get(ngrams, index + offset)["digest"] for offset in (-1, 1)
        )
        return ngram["digest"].isin(*adjacent_digests)

    starts = F.filter(ngrams, is_repeated)["start"]
    covered = F.transform(
        starts, lambda start: F.sequence(start, start + REPEAT_NGRAM_SIZE - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _build_signal_histograms(valid_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Count rows per ``kind``, ``signal`` and bucket, keyed by its representative ``value``."""
    gamma = (1 + rules.relative_error) / (1 - rules.relative_error)

    def bucketize(signal: QualitySignal) -> Column:
        upper_bound = F.pow(gamma, F.ceil(F.log(gamma, signal.value)))
        return F.when(
            signal.value > 0, (1 - rules.relative_error) * upper_bound
        ).otherwise(0.0)

    buckets = F.posexplode(F.array(*map(bucketize, rules.signals))).alias(
        "signal", "value"
    )
    return valid_docs.select("kind", buckets).groupBy("kind", "signal", "value").count()


def _compute_thresholds(doc_stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute thresholds per (language, source) from the finest rollup level with enough rows."""
    rollup_keys = F.expr(
        "explode(array(array(kind.lang, kind.source), array(kind.lang), array()))"
    )
    sketches = materialize(
        _build_signal_histograms(doc_stats.filter("NOT base_failed"), rules)
    )
    window = window_by("pool", "signal")
    merged = (
        sketches.withColumn("pool", rollup_keys)
        .groupBy("pool", "signal", "value")
        .agg(F.sum("count").alias("count"))
        .withColumn("size", F.sum("count").over(window))
        .withColumn(
            "share", F.sum("count").over(window.orderBy("value")) / F.col("size")
        )
        .filter((F.col("size") >= rules.min_documents) | (F.size("pool") == 0))
    )

    def compute_bounds(index: int, signal: QualitySignal) -> Column:
        q1, q3 = (
            F.min(
                F.when(
                    (F.col("signal") == index) & (F.col("share") >= quantile),
                    F.col("value"),
                )
            )
            for quantile in (0.25, 0.75)
        )
        margin = rules.fence * F.greatest(q3 - q1, F.lit(signal.least_spread))
        low = q1 - margin if signal.can_be_too_low else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(
            signal.name
        )

    thresholds = F.struct(*starmap(compute_bounds, enumerate(rules.signals))).alias(
        "thresholds"
    )
    candidates = sketches.select("kind").distinct().withColumn("pool", rollup_keys)
    eligible = join_summary(
        candidates, merged.groupBy("pool").agg(thresholds), ["pool"]
    )
    return eligible.groupBy("kind").agg(
        F.max_by("thresholds", F.size("pool")).alias("thresholds")
    )
