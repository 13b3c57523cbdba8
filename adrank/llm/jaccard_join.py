"""Exact Jaccard similarity join on word n-gram sets, using vertical partitioning.

N-grams are ordered globally, rarest first, and the ordering is partitioned into fragments (Rong et
al., 2017). This splits each set into segments, one per fragment. The overlap of two sets is computed
per fragment, and the partial overlaps are summed per pair.

Four filters prune the candidate pairs without introducing false negatives:

- Deduplication: identical sets are joined as a single node.
- Prefilter: a set with too many n-grams unique to it cannot match. For most sets, a slice of the
  hash range is enough to prove this, so their remaining n-grams are never shuffled.
- Prefix filter: the first shared n-gram must come early enough in both sets for them to reach the
  required overlap.
- Parity filter: two sets differ in every hash bucket where exactly one has an odd n-gram count.

N-grams are compared by their 64-bit hashes.
"""

import string
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.llm.text import document_key, row_struct, window_hashes, words
from adrank.llm.tiles import TILE_COLUMNS, assign_tiles
from adrank.operators.components import connected_components
from adrank.operators.skew import join_summary, disable_broadcast, with_group_totals
from adrank.runtime import materialize, scratch_scope, with_row_ids

# The prefilter covers (1 - threshold) of the hash range, the fraction of a matching set's n-grams
# that may be unshared, plus this margin.
_PREFILTER_MARGIN = Fraction(15, 100)
# Number of hash bits used to split each n-gram frequency class into fragments.
_FRAGMENT_BITS = 1
# Size of the parity bitmap in 64-bit words.
_PARITY_WORDS = 4
# Posting lists are paired within buckets: the initial bucket size, and its growth factor per round.
_FIRST_PART, _PART_GROWTH = 32, 128
_TILE_SIZE = 500
_INDEX_ENTRY_COLUMNS = ["node", "size", "reach", "alone", "parity"]


def find_similar_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id`` for each row.

    Each document is represented by its set of ``width``-word n-grams, with A-Z lowercased. A shorter
    text forms a single n-gram. Two documents match if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the smallest ID in the document's connected component, and
    ``set_id`` is the smallest ID with an identical set; either may be the document's own ID.

    Null texts and texts without words have an empty set and match nothing. All rows are returned,
    including duplicates. Rows with a null ID match as usual, but a non-null ID always takes
    precedence as the group's ID.
    """
    groups = _group_documents(docs, width, threshold)
    return groups.select(
        "doc.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("group_first.doc_id").alias("component_id"),
        F.col("set_first.doc_id").alias("set_id"),
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return all matching pairs of distinct sets as ``set_id``, ``other_set_id``, ``similarity``.

    ``set_id`` is the earlier of the two. Sets and matches are defined as in ``find_similar_groups``.
    A cluster of mutual near-duplicates has quadratically many pairs, which that function avoids
    enumerating.
    """
    with scratch_scope(docs.sparkSession) as keep:
        join = _FragmentJoin(docs, width, threshold)
        singleton_cols = {"component": F.col("node"), "is_usual": F.lit(False)}
        links = join.links(
            join.pairs_across_components(join.prefixes.withColumns(singleton_cols))
        )
        for side in ("a", "b"):
            doc_keys = join.sets.select(
                F.col("node").alias(side), F.col("doc").alias(f"doc_{side}")
            )
            links = join_summary(links, doc_keys, [side])
        return keep(
            links.select(
                F.least("doc_a", "doc_b")["doc_id"].alias("set_id"),
                F.greatest("doc_a", "doc_b")["doc_id"].alias("other_set_id"),
                (F.col("overlap") / F.col("union")).alias("similarity"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-ID row of each ``find_similar_groups`` group, breaking ties by hash."""
    groups = _group_documents(docs, width, threshold)
    canonical_docs = (
        groups.filter(F.col("doc") == F.col("group_first")).select("doc").distinct()
    )
    canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
        "row"
    )
    rows = docs.select(document_key(), row_struct()).groupBy("doc").agg(canonical_row)
    return rows.join(canonical_docs, "doc", "left_semi").select("row.*")


class _FragmentJoin:
    """Materialized tables for one similarity join. A ``node`` identifies a distinct non-empty set.

    - ``profiles``: each row's ``doc``, and the ``size`` and ``digest`` of its set.
    - ``sets``: each node's ``digest``, ``size`` and first ``doc``.
    - ``segments``: the shared ``grams`` of a node in one ``fragment``.
    - ``prefixes``: the prefix index, with each ``gram`` that could be the first one a node shares
      with a matching set. ``reach`` is the maximum size of that set, ``alone`` counts the n-grams
      unique to the node, and ``parity`` has one bit per hash bucket of its shared n-grams.
    """

    def __init__(self, docs: DataFrame, width: int, threshold: float) -> None:
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        if width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        texts = docs.select(document_key(), "text")
        self.profiles = with_row_ids(self._profile(_with_ngram_hashes(texts, width)))
        self.sets = materialize(self._per_set(F.min("doc").alias("doc")))
        # Disable broadcast: the number of sets that pass the prefilter grows with the corpus.
        candidates = join_summary(
            texts, disable_broadcast(materialize(self._screen())), ["doc"]
        )
        candidates = candidates.select("node", "size", "text").dropDuplicates(["node"])
        self.segments = materialize(
            self._cut(materialize(_with_ngram_hashes(candidates, width)))
        )
        self.prefixes = materialize(self._prefixes())

    def links(self, pairs: DataFrame) -> DataFrame:
        """Verify distinct candidate pairs ``a``, ``b`` and return the matches with their overlap."""

        def select_segments(side: str) -> DataFrame:
            renames = {"node": side, "size": f"size_{side}", "grams": f"grams_{side}"}
            return self.segments.select("fragment", *renames).withColumnsRenamed(
                renames
            )

        partial_overlap = F.size(F.array_intersect("grams_a", "grams_b"))
        return (
            disable_broadcast(pairs.join(select_segments("a"), "a"))
            .join(select_segments("b"), ["b", "fragment"])
            .groupBy("a", "b", "size_a", "size_b")
            .agg(F.sum(partial_overlap).alias("overlap"))
            .select(
                "a", "b", "overlap", F.expr("size_a + size_b - overlap").alias("union")
            )
            .filter(self._suffices(F.col("overlap"), F.col("union")))
        )

    def pairs_across_components(self, entries: DataFrame) -> DataFrame:
        """Return candidate pairs ``a``, ``b`` from different components that share a prefix n-gram.

        Entries in their n-gram's most common component (``is_usual``) are never paired together.
        """
        left, right = assign_tiles(
            entries.filter("NOT is_usual"), entries, "gram", "node", _TILE_SIZE
        )
        return (
            disable_broadcast(left.alias("l"))
            .join(right.alias("r"), ["gram", *TILE_COLUMNS])
            .filter(
                F.expr("r.is_usual OR l.component < r.component")
                & self._may_link("l.", "r.")
            )
            .selectExpr("least(l.node, r.node) AS a", "greatest(l.node, r.node) AS b")
            .distinct()
        )

    def components(self) -> DataFrame:
        """Return the ``component`` of each matched ``node``, except each component's smallest node.

        Only pairs that are still in different components can change the result. Each set is
        therefore compared first with the best candidate for each of its prefix n-grams, then within
        small random buckets of their posting lists, and finally within the full lists. Dense
        clusters merge early, so few of their edges are enumerated (Karger, Klein and Tarjan, 1995).
        """
        priority = F.struct(F.col("reach") - F.col("size"), *_INDEX_ENTRY_COLUMNS)
        gram_stats = self.prefixes.groupBy("gram").agg(
            F.max(priority).alias("lead"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        entries = materialize(
            join_summary(self.prefixes, gram_stats, ["gram"])
            .filter("node != lead.node AND reach >= least_size AND size <= most_reach")
            .withColumn("lead", F.when(self._may_link("", "lead."), F.col("lead.node")))
            .select("gram", *_INDEX_ENTRY_COLUMNS, "lead")
        )
        seed_pairs = (
            entries.filter("lead IS NOT NULL")
            .selectExpr("node AS a", "lead AS b")
            .distinct()
        )
        components = connected_components(self.links(seed_pairs).select("a", "b"))
        bucket_size = _FIRST_PART
        while True:
            entries = materialize(
                _filter_cross_component_entries(
                    entries.select("gram", *_INDEX_ENTRY_COLUMNS), components
                )
            )
            bucket = F.pmod(
                F.xxhash64("gram", "node"), F.ceil(F.col("listed") / bucket_size)
            )
            bucketed = entries.withColumn("gram", F.xxhash64("gram", bucket))
            new_edges = materialize(
                self.links(self.pairs_across_components(bucketed)).select("a", "b")
            )
            if not new_edges.isEmpty():
                components = connected_components(
                    components.union(
                        _filter_cross_component_edges(new_edges, components)
                    )
                )
            if entries.filter(F.col("listed") > bucket_size).isEmpty():
                return components
            bucket_size *= _PART_GROWTH

    def _may_link(self, this: str, other: str) -> Column:
        """Apply the prefix and parity filters to two index entries, given their column qualifiers."""
        a, b = (
            {name: F.col(prefix + name) for name in _INDEX_ENTRY_COLUMNS}
            for prefix in (this, other)
        )
        parity_diffs = (
            a["parity"][i].bitwiseXOR(b["parity"][i]) for i in range(_PARITY_WORDS)
        )
        min_distance = sum(map(F.bit_count, parity_diffs), a["alone"] + b["alone"])
        total_size = a["size"] + b["size"]
        sizes_compatible = (a["size"] <= b["reach"]) & (b["size"] <= a["reach"])
        return sizes_compatible & self._suffices(
            total_size - min_distance, total_size + min_distance
        )

    def _suffices(self, part: Column, total: Column) -> Column:
        return self.threshold.denominator * part >= self.threshold.numerator * total

    def _profile(self, sets: DataFrame) -> DataFrame:
        prefilter_fraction = min(1, 1 - self.threshold + _PREFILTER_MARGIN)
        max_prefilter_hash = int(prefilter_fraction * 2**64) - 2**63 - 1
        digest_halves = (
            F.xxhash64(F.lit(half), "grams").alias(half) for half in ("high", "low")
        )
        return sets.select(
            "doc",
            F.size("grams").cast("long").alias("size"),
            F.struct(*digest_halves).alias("digest"),
            F.filter("grams", lambda gram: gram <= max_prefilter_hash).alias(
                "screened"
            ),
        )

    def _per_set(self, agg_expr: Column) -> DataFrame:
        grouped = self.profiles.filter("size > 0").groupBy("size", "digest")
        return grouped.agg(F.min("row_id").alias("node"), agg_expr)

    def _screen(self) -> DataFrame:
        """Return the sets that can still match after excluding sampled n-grams unique to them."""
        unique_counts = (
            self._per_set(F.first("screened").alias("screened"))
            .select("node", F.explode("screened").alias("gram"))
            .groupBy("gram")
            .agg(F.min("node").alias("node"), F.count("*").alias("sets"))
            .filter("sets = 1")
            .groupBy("node")
            .agg(F.count("*").alias("alone"))
        )
        max_overlap = F.col("size") - F.coalesce("alone", F.lit(0))
        joined = self.sets.join(unique_counts, "node", "left")
        return joined.filter(self._suffices(max_overlap, F.col("size"))).select(
            "node", "size", "doc"
        )

    def _cut(self, sets: DataFrame) -> DataFrame:
        """Split sets into segments; ``rest`` counts shared n-grams in this and later fragments."""
        postings = disable_broadcast(
            sets.select("node", "size", F.explode("grams").alias("gram"))
        )
        frequency_class = F.shiftleft(F.floor(F.log2("count")), _FRAGMENT_BITS)
        fragment = frequency_class + F.shiftright("gram", 64 - _FRAGMENT_BITS)
        shared_grams = postings.groupBy("gram").count().filter("count > 1")
        gram_fragments = shared_grams.select(
            "gram", fragment.cast("int").alias("fragment")
        )
        word = f"pmod(shiftright(gram, 6), {_PARITY_WORDS})"
        bit = "shiftleft(1L, int(gram & 63))"
        parity = ", ".join(
            f"bit_xor(IF({word} = {n}, {bit}, 0))" for n in range(_PARITY_WORDS)
        )
        suffix_window = Window.partitionBy("node").orderBy(F.desc("fragment"))
        node_window = suffix_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        parity_words = (
            F.bit_xor(F.col("parity")[n]).over(node_window)
            for n in range(_PARITY_WORDS)
        )
        totals = {
            "rest": F.sum(F.size("grams")).over(suffix_window),
            "alone": F.col("size") - F.sum(F.size("grams")).over(node_window),
            "parity": F.array(*parity_words),
        }
        return (
            join_summary(postings, gram_fragments, ["gram"])
            .repartition("node")
            .groupBy("node", "size", "fragment")
            .agg(
                F.expr("sort_array(collect_list(gram)) grams"),
                F.expr(f"array({parity}) parity"),
            )
            .withColumns(totals)
        )

    def _prefixes(self) -> DataFrame:
        numerator, denominator = self.threshold.as_integer_ratio()
        in_prefix = self._suffices(F.col("rest"), F.col("size"))
        max_match_size = F.expr(
            f"{numerator + denominator} * rest div {numerator} - size"
        )
        return (
            self.segments.filter(in_prefix)
            .select("*", F.posexplode("grams").alias("place", "gram"))
            .withColumn("rest", F.col("rest") - F.col("place"))
            .filter(in_prefix)
            .withColumn("reach", max_match_size)
            .select("gram", *_INDEX_ENTRY_COLUMNS)
        )


def _with_ngram_hashes(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``grams``, the sorted hashes of its distinct n-grams."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    is_short = F.size("words").between(1, width - 1)
    grams = F.when(is_short, F.array(F.xxhash64("words"))).otherwise(
        window_hashes("words", width)
    )
    tokenized = texts.withColumn("words", words(lowercased))
    return tokenized.withColumn("grams", F.sort_array(F.array_distinct(grams))).drop(
        "text", "words"
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_summary(nodes, components, ["node"], "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _filter_cross_component_edges(links: DataFrame, components: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        labeled = _with_component(links.withColumnRenamed(side, "node"), components)
        links = labeled.drop("node").withColumnRenamed("component", side)
    return links


def _filter_cross_component_entries(
    entries: DataFrame, components: DataFrame
) -> DataFrame:
    """Keep entries whose n-gram spans multiple components; ``listed`` is its posting list size."""
    entries = _with_component(entries, components)
    cross_component_grams = (
        entries.groupBy("gram", "component")
        .count()
        .groupBy("gram")
        .agg(
            F.max(F.struct("count", "component")).alias("usual"),
            F.sum("count").alias("listed"),
        )
        .filter("usual.count < listed")
    )
    joined = join_summary(entries, cross_component_grams, ["gram"])
    return joined.withColumn("is_usual", F.expr("component = usual.component")).drop(
        "usual"
    )


def _group_documents(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each row's ``doc`` and ``size``, plus the canonical documents of its set and group."""
    with scratch_scope(docs.sparkSession) as keep:
        join = _FragmentJoin(docs, width, threshold)
        sets = _with_component(join.sets, join.components())
        canonical_docs = with_group_totals(
            sets, ["component"], F.min("doc").alias("group_first")
        )
        canonical_docs = canonical_docs.select(
            "digest", "group_first", F.col("doc").alias("set_first")
        )
        rows = join_summary(join.profiles, canonical_docs, ["digest"], "left")
        canonical_cols = (
            F.coalesce(name, "doc").alias(name) for name in ("group_first", "set_first")
        )
        return keep(rows.select("doc", "size", *canonical_cols))
