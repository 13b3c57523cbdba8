"""Extract the main text of web pages using per-host wrapper induction.

Each task induces a partial wrapper per host from its input pages. Only these partial wrappers are
shuffled, and they are merged in stages, so no task sees all of a large host's pages or wrappers.

A wrapper captures statistics that a single page cannot provide: which text is constant, which nodes
contain links, and where the host's pages put their prose. Each page is aligned with its host's
wrapper, and those statistics determine which text is extracted.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adrank.llm import wrappers
from adrank.llm.html_tokens import (
    ARTICLE,
    DOUBTFUL,
    FURNITURE,
    HEADING_TAGS,
    TEXT,
    Node,
    tokenize,
)
from adrank.llm.text import null_to_empty
from adrank.llm.workers import Batches, map_batches
from adrank.operators.skew import join_summary
from adrank.runtime import materialize

_HOST_PATTERN = r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:\s]*)"
_WRAPPER_SCHEMA = "host string, pages long, expression string, wrapper string"
# Number of buckets per host at each stage of merging the partial wrappers.
_MERGE_BUCKET_COUNTS = (512, 1)
# A task flushes its partial wrappers once their total node count exceeds this limit.
_MAX_BUFFERED_NODES = 100_000
# Tags that make up body text.
_PROSE_TAGS = HEADING_TAGS | {
    TEXT,
    "blockquote",
    "dl",
    "figure",
    "ol",
    "p",
    "pre",
    "ul",
}
# Score multipliers for containers that are marked as an article or contain the headline.
_ARTICLE_BONUS, _HEADLINE_BONUS = 4, 2


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Learn one ``wrapper`` per ``host`` and return it with its ``expression`` and ``pages`` count.

    Uses every page that has a host and at least one text block.
    """
    host_pages = pages.select(_host_column(), _html_column()).filter("host IS NOT NULL")
    partials = map_batches(host_pages, _learn_partial_wrappers, _WRAPPER_SCHEMA)
    for num_buckets in _MERGE_BUCKET_COUNTS:
        # A retried task may infer a slightly different wrapper, but sends it to the same bucket.
        bucket = (F.spark_partition_id() % num_buckets).alias("share")
        shuffled = partials.select("host", "wrapper", bucket).repartition(
            "host", "share"
        )
        partials = map_batches(
            shuffled.sortWithinPartitions("host", "wrapper"),
            _merge_partial_wrappers,
            _WRAPPER_SCHEMA,
        )
    return materialize(partials)


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted article ``text`` for each row.

    Character references are decoded, whitespace is collapsed, and text blocks are joined with spaces
    in document order. If ``host_wrappers`` is omitted, wrappers are learned from ``pages``.

    Null pages, empty pages and pages without an article yield an empty string. Pages without a host
    or wrapper fall back to their own statistics, as do subtrees missing from the wrapper. IDs do not
    affect extraction. Duplicate rows are preserved, and duplicates of an article never cause it to
    be classified as template text.
    """
    if host_wrappers is None:
        host_wrappers = learn_wrappers(pages)
    rows = pages.select("page_id", "url", _host_column(), _html_column())
    joined = join_summary(
        rows, host_wrappers.select("host", "wrapper"), ["host"], "left"
    )
    schema = StructType(
        [*rows.select("page_id", "url").schema, StructField("text", StringType())]
    )
    return map_batches(joined.drop("host"), _extract_text_batches, schema)


def _host_column() -> Column:
    return F.nullif(
        F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit("")
    ).alias("host")


def _html_column() -> Column:
    return F.make_valid_utf8(null_to_empty("html")).alias("html")


def _learn_partial_wrappers(batches: Batches) -> Batches:
    wrappers_by_host: dict[str, Node] = {}
    for batch in batches:
        for host, markup in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page, blocks = tokenize(markup)
            if blocks:
                # Pages with the same headline and longest block count as the same article.
                key_nodes = [
                    max(blocks, key=lambda block: block.chars),
                    *_find_by_tag([page], "h1"),
                ]
                article_ids = frozenset(
                    [hash(tuple(node.digest for node in key_nodes))]
                )
                for block in blocks:
                    block.articles = article_ids
                wrappers_by_host[host] = wrappers.generalise(
                    wrappers_by_host.get(host), page
                )
        if (
            sum(wrapper.size for wrapper in wrappers_by_host.values())
            > _MAX_BUFFERED_NODES
        ):
            yield from _to_wrapper_batches(wrappers_by_host.items())
            wrappers_by_host = {}
    yield from _to_wrapper_batches(wrappers_by_host.items())


def _merge_partial_wrappers(batches: Batches) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    yield from _to_wrapper_batches(
        (
            host,
            reduce(
                wrappers.generalise,
                (wrappers.from_json(row["wrapper"]) for row in group),
            ),
        )
        for host, group in groupby(rows, itemgetter("host"))
    )


def _to_wrapper_batches(host_wrappers: Iterable[tuple[str, Node]]) -> Batches:
    for _, chunk in groupby(enumerate(host_wrappers), lambda item: item[0] // 256):
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "host": host,
                    "pages": wrapper.count,
                    "expression": wrappers.expression(wrapper),
                    "wrapper": wrappers.to_json(wrapper),
                }
                for _, (host, wrapper) in chunk
            ]
        )


def _extract_text_batches(batches: Batches) -> Batches:
    parse_wrapper = lru_cache(maxsize=128)(wrappers.from_json)
    for batch in batches:
        texts = []
        for markup, wrapper in zip(
            batch["html"].to_pylist(), batch["wrapper"].to_pylist()
        ):
            page, blocks = tokenize(markup)
            selected = _AlignedPage(
                page, parse_wrapper(wrapper) if wrapper else page
            ).article_blocks()
            texts.append(
                " ".join(text for block, text in blocks.items() if block in selected)
            )
        column = pa.array(texts, batch["html"].type)
        yield batch.select(["page_id", "url"]).append_column("text", column)


class _AlignedPage:
    """A page tree aligned with a wrapper and pruned of boilerplate."""

    def __init__(self, page: Node, wrapper: Node) -> None:
        self._page = page
        # Maps each page node to its wrapper node, or to itself if the wrapper has no match.
        self._model = {page: wrapper}
        self._clear(page, in_article=False)

    def article_blocks(self) -> set[Node]:
        """Return the text blocks of the top-scoring container, expanded to the whole article."""
        path = max(self._containers([self._page]), key=self._score)
        for node in reversed(path):
            if node.role == ARTICLE and (node.tag != "main" or node is path[-1]):
                # In HTML, a nested <article> represents a comment on the outer article.
                return set(_find_by_tag([node], TEXT)) - set(
                    _find_by_tag(_find_by_tag(node.children, "article"), TEXT)
                )
        parts = [self._without_boxes(path[-1])]
        for child, parent in pairwise(reversed(path)):
            parts += self._other_parts(child, parent.children, parts)
        return set(_find_by_tag(parts, TEXT))

    def _without_boxes(self, container: Node) -> Node:
        """Drop child record lists, and also non-repeated divs if the container is the page root."""
        container.children = [
            child
            for child in container.children
            if not _is_record_list(self._model[child])
            and (
                container is not self._page
                or child.tag != "div"
                or self._model[child].repeated
            )
        ]
        return container

    def _other_parts(
        self, node: Node, siblings: list[Node], parts: list[Node]
    ) -> list[Node]:
        """Return siblings that continue ``node``, any missing headline, and the prose in between."""
        indices = [
            index
            for index, sibling in enumerate(siblings)
            if sibling is node
            or self._continues(node, sibling, is_innermost=node is parts[0])
        ]
        extra_parts, start = [
            siblings[i] for i in indices if siblings[i] is not node
        ], indices[0]
        if not any(map(_has_headline, parts + extra_parts)):
            headlines = [
                (index, headline)
                for index, sibling in enumerate(siblings[:start])
                for headline in _find_by_tag([sibling], "h1")
                if self._model[headline].digest is None
                or self._model[headline].count == 1
            ]
            if headlines:
                start, headline = headlines[-1]
                extra_parts.append(headline)
        return extra_parts + [
            other for other in siblings[start : indices[-1]] if other.tag in _PROSE_TAGS
        ]

    def _continues(self, node: Node, sibling: Node, is_innermost: bool) -> bool:
        if (sibling.tag, sibling.names) != (node.tag, node.names):
            return False
        wrapper_node = self._model[node]
        if node.tag == "section" or self._model[sibling] is wrapper_node:
            return True
        # No repetition in the wrapper: all pages have the same number of parts, or there is one page.
        are_named_parts = node.names and sibling.inner_tags & _PROSE_TAGS > {TEXT}
        are_paragraphs = (
            wrapper_node.count == 1
            and node.size == sibling.size
            and _has_single_text_block(node)
        )
        return is_innermost and bool(are_named_parts or are_paragraphs)

    def _clear(self, node: Node, in_article: bool) -> None:
        wrapper_node = self._model[node]
        alignment = (
            wrappers.align(wrapper_node.children, node.children)
            if wrapper_node is not node
            else ()
        )
        self._model.update((child, child) for child in node.children)
        for child, index in zip(node.children, alignment):
            if index is not None:
                self._model[child] = wrapper_node.children[index]
        node.children = [
            child
            for child in node.children
            if self._is_content(child, node, in_article)
        ]
        for child in node.children:
            if child.tag != TEXT:
                self._clear(child, in_article or child.role == ARTICLE)

    def _is_content(self, node: Node, parent: Node, in_article: bool) -> bool:
        wrapper_node = self._model[node]
        if node.tag == TEXT:
            is_link = wrapper_node.is_links and parent.tag != "p"
            return parent.tag in HEADING_TAGS or not (
                is_link or wrappers.is_template(wrapper_node)
            )
        if node.role not in (FURNITURE, DOUBTFUL) or "main" in node.inner_tags:
            return True
        # Keep the article's own header, and a form or "with-sidebar" element enclosing the content.
        is_page_container = (
            2 * wrapper_node.chars > self._model[self._page].chars
            and node.tag != "header"
        )
        if _has_headline(node):
            return in_article or is_page_container or node.role == DOUBTFUL
        return is_page_container and node.role == DOUBTFUL

    def _containers(self, path: list[Node]) -> Iterator[list[Node]]:
        yield path
        for child in path[-1].children:
            if child.tag not in _PROSE_TAGS:
                yield from self._containers([*path, child])

    def _score(self, path: list[Node]) -> float:
        """Score a container by its direct prose length, averaged over its occurrences on the host."""
        wrapper_node = self._model[path[-1]]
        score = sum(
            _count_prose_chars(child)
            for child in wrapper_node.children
            if child.tag in _PROSE_TAGS
            or (child.repeated and _has_single_text_block(child))
        )
        if any(node.role == ARTICLE for node in path):
            score *= _ARTICLE_BONUS
        return (
            score
            / wrapper_node.count
            * (_HEADLINE_BONUS if _has_headline(wrapper_node) else 1)
        )


def _find_by_tag(nodes: Iterable[Node], tag: str) -> Iterator[Node]:
    """Yield every node with the given tag from ``nodes`` and their descendants."""
    for node in nodes:
        if node.tag == tag:
            yield node
        if tag in node.inner_tags:
            yield from _find_by_tag(node.children, tag)


def _has_single_text_block(node: Node) -> bool:
    return len(list(_find_by_tag([node], TEXT))) == 1


def _has_headline(node: Node) -> bool:
    return node.tag == "h1" or "h1" in node.inner_tags


def _is_record_list(wrapper_node: Node) -> bool:
    """Return whether the node is a div of repeated multi-block records, e.g. comments or teasers."""
    records = [
        child
        for child in wrapper_node.children
        if child.repeated and child.tag == "div"
    ]
    return (
        wrapper_node.tag == "div"
        and bool(records)
        and not any(map(_has_single_text_block, records))
    )


def _count_prose_chars(node: Node) -> int:
    if node.tag == TEXT:
        return 0 if wrappers.is_template(node) else node.chars - node.link_chars
    return 0 if node.role == FURNITURE else sum(map(_count_prose_chars, node.children))
