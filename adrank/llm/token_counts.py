"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree. Its leaves are short runs of whole pre-tokens, and every node
stores the character and token counts of its subtree. An edit finds the affected leaves by character
offset, including one character of context on either side, because a leaf boundary depends on both
adjacent characters. Only those leaves are re-encoded, and their ancestors' sums are updated.

The trees are stored in a regular column, so the output can be saved and edited by a later job.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adrank.llm.text import row_with_fields, row_struct
from adrank.llm.tokenizer import (
    Encoder,
    split_into_chunks,
    encodable_text,
    sizes_to_offsets,
    shared_encoder,
)
from adrank.llm.workers import Batches, map_batches
from adrank.operators.skew import join_summary

# Character counts and token counts of consecutive leaves.
Leaves = tuple[list[int], list[int]]

# Initial number of words per leaf. A leaf is split once edits grow it beyond twice this size.
WORDS_PER_LEAF = 16

_TREE_TYPE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_RESULT_SCHEMA = (
    "text string, tree struct<chars: array<int>, tokens: array<int>>,"
    " n_tokens long, encoded_chars long"
)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``tree``, ``n_tokens`` and ``encoded_chars`` (the number of characters encoded).

    ``tokenizer`` is a file path that executors can read. Null text becomes an empty string with
    zero tokens. Ids are not used, so rows with null or duplicate ids are counted normally.
    """
    return _apply_batch_function(docs, partial(_count, tokenizer))


def apply_edits(counts_df: DataFrame, tokenizer: str) -> DataFrame:
    """Apply each row's ``edits`` to the output of ``count_tokens`` or a previous ``apply_edits``.

    ``edits`` is an array of (``start``, ``length``, ``replacement``) and is dropped from the
    output. Edits are applied sequentially: each replaces ``length`` code points at the zero-based
    offset ``start`` in the result of the previous edits. ``text``, ``tree``, ``n_tokens`` and
    ``encoded_chars`` are updated.

    Spans are clamped to the text bounds. A null or negative length is treated as 0, and a null
    replacement as an empty string. Null arrays, null edits and edits with a null start are no-ops.
    """
    return _apply_batch_function(
        counts_df, partial(_apply_edits_to_batches, tokenizer), "tree", "edits"
    ).drop("edits")


def with_edits(counts_df: DataFrame, edits: DataFrame) -> DataFrame:
    """Group edits by ``doc_id`` and left join them to the documents as an ``edits`` array.

    Edits are sorted by ``step``, then ``start``, ``length`` and ``replacement``. Edits with a null
    or unmatched id are ignored. Rows that share an id all receive its edits. A document's edits
    are applied sequentially, so they must fit in one task together with its text.
    """
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("step", "start", "length", "replacement"))
    )
    edits_by_doc = (
        edits.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(sorted_edits.alias("edits"))
    )
    joined_df = join_summary(
        counts_df.select("doc_id", row_struct()), edits_by_doc, ["doc_id"], "left"
    )
    return joined_df.select(row_with_fields(edits=F.col("edits"))).select("row.*")


class CountTree:
    """A segment tree backed by two lists. Node 1 is the root; node n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens
        self._stale: set[int] = set()

    @classmethod
    def over(cls, leaves: Leaves) -> "CountTree":
        """Build a tree from leaf counts."""
        return cls(*map(_subtree_sums, leaves))

    def splice(self, start: int, end: int, inserted_chars: int) -> None:
        """Merge the leaves around a replaced span into one leaf and mark its token count stale."""
        first = self._leaf_at(start - 1)
        last = self._leaf_at(end)
        chars = sum(self.chars[first : last + 1]) + inserted_chars - (end - start)
        for leaf in range(first, last + 1):
            self._set(leaf, chars if leaf == first else 0, 0)
            self._stale.discard(leaf)
        self._stale.add(first)

    def stale_spans(self) -> list[slice]:
        """Return the spans of the edited text that need re-encoding, in order."""
        starts = {leaf: self._chars_before(leaf) for leaf in sorted(self._stale)}
        return [
            slice(start, start + self.chars[leaf]) for leaf, start in starts.items()
        ]

    def refresh(self, leaves_per_span: Sequence[Leaves]) -> None:
        """Replace stale leaves with re-encoded ones, rebuilding the tree if they do not fit."""
        updates = list(zip(sorted(self._stale), leaves_per_span))
        self._stale.clear()
        if all(self._has_room(leaf, len(chars)) for leaf, (chars, _) in updates):
            for leaf, new_leaves in updates:
                for node, (chars, tokens) in enumerate(zip(*new_leaves), leaf):
                    self._set(node, chars, tokens)
            return
        first_leaf = len(self.chars) // 2
        for leaf, new_leaves in reversed(updates):
            self.chars[leaf : leaf + 1], self.tokens[leaf : leaf + 1] = new_leaves
        nonempty_leaves = [
            leaf for leaf in range(first_leaf, len(self.chars)) if self.chars[leaf]
        ]
        self.chars, self.tokens = (
            _subtree_sums([sums[leaf] for leaf in nonempty_leaves])
            for sums in (self.chars, self.tokens)
        )

    def _leaf_at(self, position: int) -> int:
        """Return the leaf containing a character position, clamped to the text bounds."""
        node, position = 1, max(position, 0)
        while 2 * node < len(self.chars):
            node *= 2
            if position >= self.chars[node] and self.chars[node + 1]:
                position -= self.chars[node]
                node += 1
        return node

    def _chars_before(self, node: int) -> int:
        offset = 0
        while node > 1:
            offset += self.chars[node - 1] if node % 2 else 0
            node //= 2
        return offset

    def _has_room(self, leaf: int, leaves: int) -> bool:
        return leaf + leaves <= len(self.chars) and not any(
            self.chars[leaf + 1 : leaf + leaves]
        )

    def _set(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


def _subtree_sums(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = level = leaves + [0] * (width - len(leaves))
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


def _encode_leaves(
    encoder: Encoder, texts: pa.Array, words_per_leaf: int
) -> list[Leaves]:
    words, word_offsets = encoder.split(texts)
    bounds, leaf_counts = split_into_chunks(word_offsets, words_per_leaf)
    chars = np.diff(sizes_to_offsets(pc.utf8_length(words).to_numpy())[bounds]).tolist()
    tokens = np.diff(encoder.word_ids(words).offsets.to_numpy()[bounds]).tolist()
    return [
        (chars[a:b], tokens[a:b])
        for a, b in pairwise(sizes_to_offsets(leaf_counts).tolist())
    ]


def _count(tokenizer: str, batches: Batches) -> Batches:
    for batch in batches:
        texts = batch["text"]
        leaves = _encode_leaves(shared_encoder(tokenizer), texts, WORDS_PER_LEAF)
        trees = [CountTree.over(doc_leaves) for doc_leaves in leaves]
        yield _build_result_batch(
            batch, texts, trees, [tree.chars[1] for tree in trees]
        )


def _apply_edits_to_batches(tokenizer: str, batches: Batches) -> Batches:
    for batch in batches:
        trees = [CountTree(**tree) for tree in batch["tree"].to_pylist()]
        texts = list(
            map(
                _edit_text, batch["text"].to_pylist(), batch["edits"].to_pylist(), trees
            )
        )
        stale_spans = [
            [text[span] for span in tree.stale_spans()]
            for text, tree in zip(texts, trees)
        ]
        span_texts = pa.array(
            [span for doc_spans in stale_spans for span in doc_spans], pa.large_string()
        )
        leaves = iter(
            _encode_leaves(shared_encoder(tokenizer), span_texts, 2 * WORDS_PER_LEAF)
        )
        for tree, doc_spans in zip(trees, stale_spans):
            tree.refresh([next(leaves) for _ in doc_spans])
        encoded_chars = [sum(map(len, doc_spans)) for doc_spans in stale_spans]
        yield _build_result_batch(
            batch, pa.array(texts, batch["text"].type), trees, encoded_chars
        )


def _edit_text(text: str, edits: list[dict | None] | None, tree: CountTree) -> str:
    for edit in edits or ():
        if edit and edit["start"] is not None:
            span = edit["start"], edit["start"] + max(edit["length"] or 0, 0)
            start, end = (min(max(offset, 0), len(text)) for offset in span)
            replacement = edit["replacement"] or ""
            tree.splice(start, end, len(replacement))
            text = text[:start] + replacement + text[end:]
    return text


def _build_result_batch(
    batch: pa.RecordBatch,
    texts: pa.Array,
    trees: list[CountTree],
    encoded_chars: list[int],
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "row": batch["row"],
            "text": texts,
            "tree": pa.array([(tree.chars, tree.tokens) for tree in trees], _TREE_TYPE),
            "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
            "encoded_chars": pa.array(encoded_chars, pa.int64()),
        }
    )


def _apply_batch_function(
    df: DataFrame, batch_fn: Callable[[Batches], Batches], *input_cols: str
) -> DataFrame:
    """Run ``batch_fn`` on ``text`` and ``input_cols``, and merge its results into each row."""
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough = F.struct("*")
    for name in ("text", *input_cols):
        passthrough = passthrough.withField(name, F.lit(False))
    input_df = df.select(passthrough.alias("row"), encodable_text(), *input_cols)
    result_df = map_batches(
        input_df, batch_fn, StructType([input_df.schema["row"], *result_schema])
    )
    return result_df.select(
        row_with_fields(**{name: F.col(name) for name in result_schema.names})
    ).select("row.*")
