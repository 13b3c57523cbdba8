"""Wrapper induction: infer a union-free regular expression from a site's HTML token streams.

The method follows Crescenzi, Mecca and Merialdo (2001). The wrapper is initialised from one page.
Each subsequent page is aligned with it, and every mismatch generalises it: differing text becomes
a slot, a subsequence found on only one side becomes optional, and an optional subsequence adjacent
to a similar one becomes a repeated group.

Wrappers and pages are trees of the same node type, and adjacent ``repeated`` nodes form one group.
Two wrappers merge in the same way as a wrapper and a page, so a site can be split across tasks.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import fields
from heapq import heappop, heappush
from itertools import accumulate, count, groupby, pairwise

from adrank.llm.html_tokens import ROOT, TEXT, Node

# Text is part of the site template once it appears unchanged with this many distinct articles.
MIN_TEMPLATE_ARTICLES = 3
# Larger wrappers have their least frequent nodes pruned. The corresponding page sections are then
# classified using only the page itself.
MAX_NODES = 1000
# Maximum number of sibling nodes in one repetition of a newly detected repeated group.
_MAX_PERIOD = 4
_NODE_FIELDS = [field.name for field in fields(Node)]


def generalise(wrapper: Node | None, other: Node) -> Node:
    """Merge a page or another wrapper into ``wrapper``. Mutates both inputs; do not reuse them."""
    other = _prune_wrapper(other)
    if wrapper is None:
        return other
    _merge_node(wrapper, other)
    return _prune_wrapper(wrapper)


def align(pattern: list[Node], stream: list[Node]) -> list[int | None]:
    """Return each ``stream`` node's ``pattern`` index in the best alignment (None if unmatched)."""
    if len(pattern) == len(stream) == 1:
        return [0 if _node_similarity(pattern[0], stream[0]) else None]
    # After a match, resume at the next node or anywhere in the matched node's repeated group.
    resume_at: list[int] = []
    for pos, node in enumerate(pattern):
        continues_group = pos and node.repeated and pattern[pos - 1].repeated
        resume_at.append(
            resume_at[-1] if continues_group else pos + (not node.repeated)
        )
    # Dynamic programming state: the best score and backpointer for resuming at each position.
    best: list[tuple] = [(0.0, None)] * (len(pattern) + 1)
    for index, item in enumerate(stream):
        next_best = best.copy()
        for pos, node in enumerate(pattern):
            if node.tag == item.tag and (similarity := _node_similarity(node, item)):
                score, backpointer = best[pos]
                if score + similarity > next_best[resume_at[pos]][0]:
                    next_best[resume_at[pos]] = score + similarity, (
                        index,
                        pos,
                        backpointer,
                    )
        best = list(accumulate(next_best, lambda acc, x: x if x[0] > acc[0] else acc))
    alignment: list[int | None] = [None] * len(stream)
    backpointer = best[-1][1]
    while backpointer:
        index, alignment[index], backpointer = backpointer
    return alignment


def is_template(node: Node) -> bool:
    """Check whether a wrapper node's text is identical across enough distinct articles."""
    return node.digest is not None and len(node.articles) >= MIN_TEMPLATE_ARTICLES


def expression(node: Node) -> str:
    """Render a wrapper as a regular expression over tags, ``#text`` slots and ``#fixed`` text."""
    if node.tag == TEXT:
        return "#fixed" if is_template(node) else "#text"
    parts = []
    for repeated, members in _groups(node.children):
        if repeated and len(members) == 1:
            parts.append(f"({expression(members[0])})*")
            continue
        body = "".join(
            (
                f"({expression(member)})?"
                if repeated or member.optional
                else expression(member)
            )
            for member in members
        )
        parts.append(f"({body})*" if repeated else body)
    inner_expr = "".join(parts)
    return inner_expr if node.tag == ROOT else f"<{node.tag}>{inner_expr}</{node.tag}>"


def to_json(wrapper: Node) -> str:
    """Serialize a wrapper to JSON as nested lists of node field values."""

    def to_list(value: Node | frozenset) -> list:
        is_node = isinstance(value, Node)
        return (
            [getattr(value, name) for name in _NODE_FIELDS]
            if is_node
            else sorted(value)
        )

    return json.dumps(wrapper, default=to_list, separators=(",", ":"))


def from_json(text: str) -> Node:
    """Deserialize a wrapper written by ``to_json``."""

    def build_node(values: list) -> Node:
        node = Node(*values)
        node.children = [build_node(child) for child in node.children]
        for name in ("names", "inner_tags", "articles"):
            setattr(node, name, frozenset(getattr(node, name)))
        return node

    return build_node(json.loads(text))


def _jaccard_similarity(left: frozenset, right: frozenset) -> float:
    return 1.0 if left == right else len(left & right) / len(left | right)


def _node_similarity(node: Node, other: Node) -> float:
    """Score two nodes by structural similarity, weighted by text length; 0 means a mismatch.

    The weighting lets one strong article match outweigh several weak matches of nearby containers.
    """
    name_similarity = _jaccard_similarity(node.names, other.names)
    if node.tag != other.tag or node.role != other.role or not name_similarity:
        return 0.0
    text_weight = math.sqrt(1 + min(node.chars / node.count, other.chars / other.count))
    content_similarity = 0.1 + _jaccard_similarity(node.inner_tags, other.inner_tags)
    if ("h1" in node.inner_tags) != ("h1" in other.inner_tags):
        content_similarity /= 4
    if {child.tag for child in node.children}.isdisjoint(
        child.tag for child in other.children
    ):
        content_similarity /= 4
    if node.digest is not None and node.digest == other.digest:
        content_similarity *= 2
    return name_similarity * content_similarity * text_weight


def _are_repetitions(node: Node, other: Node) -> bool:
    """Check whether two siblings are similar enough to be repetitions of the same pattern."""
    if (
        not _node_similarity(node, other)
        or _jaccard_similarity(node.inner_tags, other.inner_tags) <= 0.5
    ):
        return False
    if node.tag != "div" or node.names:
        return True
    # An unnamed div is a generic container, so require an exact match of its child sequence.
    signature, other_signature = (
        [(c.tag, c.repeated) for c in div.children] for div in (node, other)
    )
    return signature == other_signature and node.is_links == other.is_links


def _merge_node(node: Node, other: Node) -> None:
    node.count += other.count
    node.chars += other.chars
    node.link_chars += other.link_chars
    node.optional |= other.optional
    node.repeated |= other.repeated
    if node.digest != other.digest:
        node.digest, node.articles = None, frozenset()
    elif len(node.articles) < MIN_TEMPLATE_ARTICLES:
        node.articles |= other.articles
    if node.tag != TEXT:
        node.names &= other.names
        node.inner_tags |= other.inner_tags
        _set_children(node, _merge_sequences(node.children, other.children))


def _merge_sequences(pattern: list[Node], stream: list[Node]) -> list[Node]:
    """Merge two node sequences into a pattern that matches both."""
    alignment = align(pattern, stream)
    insertions: list[list[Node]] = [[] for _ in range(len(pattern) + 1)]
    # Each pair of nodes, and every node between them, must end up in the same repeated group.
    repeat_spans = [(a, b) for a, b in pairwise(pattern) if a.repeated and b.repeated]
    targets, insert_at = [], 0
    for item, pos in zip(stream, alignment):
        targets.append(item if pos is None else pattern[pos])
        if pos is None:
            item.optional = True
            insertions[insert_at].append(item)
        else:
            _merge_node(pattern[pos], item)
            insert_at = pos + 1
    if alignment == list(range(len(pattern))):
        return pattern
    merged, matched = insertions[0], set(alignment)
    for pos, node in enumerate(pattern):
        node.optional |= pos not in matched
        merged += [node, *insertions[pos + 1]]
    positions = {node: pos for pos, node in enumerate(merged)}
    for (item, a), (next_item, b) in pairwise(zip(stream, targets)):
        if positions[b] < positions[a] or (item.repeated and next_item.repeated):
            repeat_spans.append((a, b))
    for span in repeat_spans:
        first, last = sorted(positions[node] for node in span)
        for node in merged[first : last + 1]:
            node.repeated = True
    return _collapse_repeats(merged, everywhere=False)


def _collapse_repeats(nodes: list[Node], everywhere: bool) -> list[Node]:
    """Collapse consecutive repetitions into groups, only at mismatches unless ``everywhere``."""
    for period in range(1, min(_MAX_PERIOD, len(nodes) // 2) + 1):
        start = 0
        for is_repetition, run in groupby(map(_are_repetitions, nodes, nodes[period:])):
            length = len(list(run))
            run_nodes = nodes[start : start + length + period]
            start += length
            can_collapse = everywhere or any(
                node.optional or node.repeated for node in run_nodes
            )
            if is_repetition and length >= period and can_collapse:
                for node in run_nodes:
                    node.repeated = True
    collapsed: list[Node] = []
    for repeated, members in _groups(nodes):
        distinct: list[Node] = []
        for node in members:
            match = repeated and next(
                (seen for seen in distinct if _are_repetitions(seen, node)), None
            )
            if match:
                _merge_node(match, node)
            else:
                distinct.append(node)
        collapsed += distinct
    return collapsed


def _groups(nodes: list[Node]) -> Iterator[tuple[bool, list[Node]]]:
    return (
        (repeated, list(run))
        for repeated, run in groupby(nodes, lambda node: node.repeated)
    )


def _set_children(node: Node, children: list[Node]) -> None:
    node.children = children
    node.size = 1 + sum(child.size for child in children)


def _iter_postorder(node: Node) -> Iterator[Node]:
    for child in node.children:
        yield from _iter_postorder(child)
    yield node


def _prune_wrapper(wrapper: Node) -> Node:
    """Collapse an oversized wrapper's repeats, then prune infrequent nodes if still too large."""
    if wrapper.size > MAX_NODES:
        for node in _iter_postorder(wrapper):
            _set_children(node, _collapse_repeats(node.children, everywhere=True))
    if wrapper.size > MAX_NODES:
        retained_nodes = set()
        tiebreaker = count(1)
        frontier = [(0, 0, wrapper)]
        while len(retained_nodes) < MAX_NODES // 2:
            retained_nodes.add(node := heappop(frontier)[2])
            for child in node.children:
                heappush(frontier, (-child.count, next(tiebreaker), child))
        for node in _iter_postorder(wrapper):
            _set_children(
                node, [child for child in node.children if child in retained_nodes]
            )
    return wrapper
