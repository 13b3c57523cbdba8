"""Weighted source mixing, where each source contributes its target share of the words.

Each source's documents are shuffled deterministically by hash. An epoch is one pass over them.
A source contributes as many full epochs as fit its word budget, followed by a partial epoch that
takes documents in shuffled order until the prefix sum of their sizes exactly meets the budget.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.llm.prefix_sums import with_prefix_sums
from adrank.llm.text import (
    document_key,
    first_words,
    row_with_fields,
    row_struct,
    word_count,
)
from adrank.operators.skew import join_summary, disable_broadcast
from adrank.runtime import materialize, scratch_scope


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    order = [F.isnull("source"), F.col("source")]
    sources = with_prefix_sums(docs.select("source").distinct(), order, place=F.lit(1))
    weights = F.lit([float(weight) for weight in cycle])
    return sources.select(
        "source", weights[F.col("place") % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of words to sample from each row.

    The total budget is ``share`` of all words, allocated by ``weights`` (``source``, ``weight``).
    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed
    to the other sources by weight. Returns ``doc_id``, ``size``, ``source_size``, ``target``,
    ``taken`` and ``source``. A source's ``taken`` sums to its rounded target, so one of its
    documents may be truncated.

    Null or empty text has size 0. A null source is treated as a regular source. Sources without a
    positive weight contribute nothing, and duplicate weight entries are summed. Rows with null or
    duplicate ids are counted individually. The result depends on ``seed``, but not on row order
    or partitioning.
    """
    plan = _build_mix_plan(docs, weights, share, max_epochs, seed)
    return plan.select(
        "doc.doc_id", "size", "source_size", "target", "taken", "origin.source"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply the ``plan_mix`` plan, emitting each row once per zero-based ``epoch`` that samples it.

    Partially sampled text is truncated after the last sampled word. Rows without words are
    dropped. Duplicate rows split their word allocation evenly, rounded down.
    """
    allocations = (
        _build_mix_plan(docs, weights, share, max_epochs, seed)
        .groupBy("doc", "origin", "size")
        .agg(F.expr("sum(taken) div count(*) AS taken"))
        .filter("taken > 0")
    )
    keyed_docs = docs.select(document_key(), _source_join_key(), row_struct())
    epochs = F.expr("explode(sequence(0, int((taken - 1) div size)))")
    remaining = F.col("taken") - F.col("epoch") * F.col("size")
    text = F.when(
        remaining < F.col("size"), first_words("row.text", remaining)
    ).otherwise(F.col("row.text"))
    # The allocations table grows with the corpus, so it must not be broadcast.
    sampled = join_summary(
        keyed_docs, disable_broadcast(allocations), ["doc", "origin"]
    )
    exploded = sampled.withColumn("epoch", epochs)
    return exploded.select(row_with_fields(text=text, epoch=F.col("epoch"))).select(
        "row.*"
    )


def _source_join_key() -> Column:
    """Build a null-safe join key from the source."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: int, seed: int
) -> DataFrame:
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    with scratch_scope(docs.sparkSession) as persist:
        doc_sizes = docs.select(
            document_key(), _source_join_key(), word_count("text").alias("size")
        )
        order = [
            F.col("origin.source"),
            F.xxhash64(F.lit(seed), "doc"),
            F.col("doc.doc_id"),
        ]
        doc_offsets = with_prefix_sums(doc_sizes, order, before=F.col("size"))
        sources = doc_offsets.groupBy("origin").agg(
            F.sum("size").alias("source_size"), F.min("before").alias("source_start")
        )
        targets = materialize(_with_targets(sources, weights, share, max_epochs))
        full_epochs = F.expr("size * (budget div source_size)")
        cutoff = F.expr("source_start + budget % source_size")
        last_epoch = F.least("size", F.greatest(cutoff - F.col("before"), F.lit(0)))
        return persist(
            join_summary(doc_offsets, targets, ["origin"])
            .withColumn("budget", F.floor(F.col("target") + 0.5))
            .withColumn(
                "taken",
                F.when(F.col("size") > 0, full_epochs + last_epoch).otherwise(0),
            )
            .select("doc", "origin", "size", "source_size", "target", "taken")
        )


def _with_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add ``target``: the source's weight times a common scale factor, capped at its limit.

    Uses water-filling: sources saturate in order of limit / weight. Assuming that a prefix of them
    is saturated gives a candidate scale factor for the rest, and the largest candidate is correct.
    """
    positive_weights = weights.filter("weight > 0").groupBy(_source_join_key())
    weighted = materialize(
        sources.join(
            positive_weights.agg(F.expr("double(sum(weight)) AS weight")),
            "origin",
            "left",
        )
        .fillna({"weight": 0.0})
        .withColumn("limit", F.col("source_size") * max_epochs)
    )
    total_words, total_weight = weighted.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    ranked = with_prefix_sums(
        weighted.filter("weight > 0"),
        [F.col("limit") / F.col("weight"), F.col("origin.source")],
        words_before=F.col("limit"),
        weight_before=F.col("weight"),
    )
    remaining_words = share * (total_words or 0) - F.col("words_before")
    remaining_weight = F.greatest(
        (total_weight or 0) - F.col("weight_before"), "weight"
    )
    scale = ranked.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return weighted.withColumn(
        "target", F.least(scale * F.col("weight"), F.col("limit"))
    )
