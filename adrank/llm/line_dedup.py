"""Deduplicate runs of consecutive lines across a corpus using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) slides a window over a document's line hashes and
selects each window's minimum as a fingerprint. Here, each window is the shortest run that meets the
length threshold. Identical windows select the same line, so all copies of such a run are guaranteed
to share a fingerprint, and only the positions of shared fingerprints need to be checked.

Each of these positions is extended in both directions to the runs that contain it. Identical runs
are then grouped rather than compared pairwise, so a passage with a million copies costs a million
rows. Longer matches are covered by overlapping runs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.llm.text import document_key, lines, row_with_fields, row_struct, words
from adrank.operators.skew import join_summary, disable_broadcast
from adrank.runtime import materialize, scratch_scope


@dataclass(frozen=True)
class _RunLengthThreshold:
    min_lines: int
    min_words: int

    def choices(self) -> Column:
        """Return the candidate run lengths. Any longer run is a union of runs of these lengths."""
        return F.lit(list(range(1, self.min_lines + 1)))

    def suffices(self, start: Column, length: Column) -> Column:
        """Return whether the run meets the threshold, or null if it extends outside the document."""
        positions = F.sequence(start, start + length - 1)
        word_count = F.aggregate(
            positions, F.lit(0), lambda acc, i: acc + F.get("sizes", i)
        )
        return word_count >= F.when(length < self.min_lines, self.min_words).otherwise(
            0
        )


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines or ``min_words`` words.

    Returns every row with its updated ``text`` and ``removed_lines``, the zero-based numbers of the
    removed lines. The first occurrence of every line is always kept. Occurrences are ordered by
    ``doc_id`` (nulls last) and then by line number, so duplicates within a document are removed too.
    Lines are compared by a 64-bit hash of their words. Lines without words do not count toward or
    interrupt a run, and are never removed.

    Null and empty texts are unchanged. Different texts with the same ID are ordered by hash. Rows
    with the same ID and text are treated as one document and all get the same result.
    """
    if min_lines < 1:
        raise ValueError(f"min_lines must be at least 1, not {min_lines}")
    threshold = _RunLengthThreshold(min_lines, min_words)
    with scratch_scope(docs.sparkSession) as keep:
        hashed_docs = materialize(_hash_lines(docs))
        matches = _find_shared_positions(_winnow(hashed_docs, threshold))
        runs = materialize(
            _extend_matches(join_summary(hashed_docs, matches, ["doc"]), threshold)
        )
        removals = keep(_find_duplicate_lines(runs))
    return _remove_lines(docs, removals)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return line ``numbers``, ``hashes`` and word counts (``sizes``) for each document.

    Lines without words are skipped.
    """

    def build_line_struct(line: Column, line_number: Column) -> Column:
        digest = F.xxhash64(line).alias("hashes")
        size = F.size(line).alias("sizes")
        return F.struct(line_number.alias("numbers"), digest, size)

    line_structs = F.transform(F.transform(lines("text"), words), build_line_struct)
    non_empty_lines = F.filter(line_structs, lambda line: line["sizes"] > 0).alias(
        "lines"
    )
    hashed_docs = docs.select(document_key(), non_empty_lines)
    return hashed_docs.select("doc", "lines.numbers", "lines.hashes", "lines.sizes")


def _winnow(hashed_docs: DataFrame, threshold: _RunLengthThreshold) -> DataFrame:
    """Return the ``position`` and ``fingerprint`` of each window's leftmost minimum hash."""

    def find_min_position(_: Column, start: Column) -> Column:
        width = F.get(
            F.filter(
                threshold.choices(), lambda length: threshold.suffices(start, length)
            ),
            0,
        )
        window = F.slice("hashes", start + 1, width)
        return start + F.array_position(window, F.array_min(window)).cast("int") - 1

    def get_fingerprint(position: Column) -> Column:
        return F.struct(
            position.alias("position"), F.get("hashes", position).alias("fingerprint")
        )

    positions = F.array_distinct(
        F.array_compact(F.transform("hashes", find_min_position))
    )
    return disable_broadcast(
        hashed_docs.select("doc", F.inline(F.transform(positions, get_fingerprint)))
    )


def _find_shared_positions(fingerprints: DataFrame) -> DataFrame:
    """Return each document's ``positions`` whose fingerprint occurs more than once in the corpus."""
    shared = (
        fingerprints.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    matches = join_summary(fingerprints, shared, ["fingerprint"])
    return matches.groupBy("doc").agg(F.collect_set("position").alias("positions"))


def _extend_matches(matches: DataFrame, threshold: _RunLengthThreshold) -> DataFrame:
    """Extend the matched positions in both directions into runs that meet the threshold."""
    extents = F.array(
        *(
            F.struct(F.lit(offset).alias("back"), F.lit(size).alias("size"))
            for size in range(1, threshold.min_lines + 1)
            for offset in range(size)
        )
    )

    def get_covering_spans(position: Column) -> Column:
        return F.transform(
            extents,
            lambda extent: F.struct(
                (position - extent["back"]).alias("start"), extent["size"].alias("size")
            ),
        )

    def build_run_struct(span: Column) -> Column:
        hashes, sizes, line_numbers = (
            F.slice(name, span["start"] + 1, span["size"])
            for name in ("hashes", "sizes", "numbers")
        )
        return F.struct(
            F.xxhash64(hashes, sizes).alias("run"), line_numbers.alias("numbers")
        )

    spans = F.filter(
        F.flatten(F.transform("positions", get_covering_spans)),
        lambda span: threshold.suffices(span["start"], span["size"]),
    )
    return matches.select("doc", F.inline(F.transform(spans, build_run_struct)))


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    """Return each document's ``removed`` line numbers: those in runs with an earlier occurrence."""
    occurrences = runs.withColumn(
        "place", F.struct("doc", F.col("numbers")[0].alias("line"))
    )
    first_seen = (
        occurrences.groupBy("run")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .filter(F.col("first") < F.col("last"))
        .drop("last")
    )
    duplicates = join_summary(occurrences, first_seen, ["run"]).filter(
        F.col("place") > F.col("first")
    )
    duplicate_lines = duplicates.select("doc", F.explode("numbers").alias("number"))
    return duplicate_lines.groupBy("doc").agg(
        F.sort_array(F.collect_set("number")).alias("removed")
    )


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    # Disable broadcast: the removals table grows with the corpus.
    rows = docs.select(document_key(), row_struct())
    joined = join_summary(rows, disable_broadcast(removals), ["doc"], "left")
    has_removals = F.isnotnull("removed")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )
    updated_row = row_with_fields(
        text=F.when(has_removals, deduped_text).otherwise(F.col("row.text")),
        removed_lines=F.coalesce("removed", F.array().cast("array<int>")),
    )
    with_lines = joined.withColumn("lines", F.when(has_removals, lines("row.text")))
    return with_lines.select(updated_row).select("row.*")
