"""Parse possibly malformed HTML into a well-formed tree of block elements and text blocks."""

import html
import re
import zlib
from dataclasses import dataclass, field
from functools import lru_cache

TEXT, ROOT = "#text", "#page"
# Roles inferred from an element's own markup: article content, boilerplate, or ambiguous.
ARTICLE = "article"
FURNITURE = "furniture"
DOUBTFUL = "doubtful"

# Block tags start a new text block; void tags have no content.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open tags that each start tag implicitly closes. See _is_closed_by for paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that indicate boilerplate around the article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Keywords that make a boilerplate match ambiguous, as in "content-with-sidebar".
_CONTENT_WORDS = frozenset("article body content entry main page post story".split())
# Tags nested beyond this depth only separate text blocks, which bounds recursion over the tree.
_MAX_DEPTH = 100

_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_SUFFIX_RE = re.compile(r"[-_]\d{3,}")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Node:
    """A text block, or an HTML element and its descendants.

    In a wrapper, a node aggregates ``count`` page nodes and stores their totals. Its ``digest``
    holds the hash of their text only if that text is identical in all of them.
    """

    tag: str
    role: str = ""
    names: frozenset[str] = frozenset()
    children: list["Node"] = field(default_factory=list)
    inner_tags: frozenset[str] = frozenset()
    size: int = 1
    chars: int = 0
    link_chars: int = 0
    digest: int | None = 0
    count: int = 1
    articles: frozenset[int] = frozenset()
    optional: bool = False
    repeated: bool = False

    @property
    def is_links(self) -> bool:
        """Whether more than half of the text is link text."""
        return 2 * self.link_chars > self.chars


def tokenize(markup: str) -> tuple[Node, dict[Node, str]]:
    """Return the page's root node and each block's decoded, whitespace-normalized text.

    Scripts, styles, comments and inline tags produce no nodes. Missing end tags are inferred.
    """
    stack, blocks = [Node(ROOT)], {}
    text_parts: list[str] = []
    link_parts: list[str] = []
    in_link = False

    def flush_block() -> None:
        if text_parts and (text := " ".join("".join(text_parts).split())):
            link_chars = min(len(text), sum(len(part.strip()) for part in link_parts))
            block = Node(TEXT, chars=len(text), link_chars=link_chars)
            block.digest = zlib.crc32(text.encode())
            stack[-1].children.append(block)
            blocks[block] = text
        text_parts.clear()
        link_parts.clear()

    def close_to_depth(depth: int) -> None:
        flush_block()
        while len(stack) > depth:
            node = _compute_subtree_stats(stack.pop())
            if node.children or node.names or node.role == ARTICLE:
                stack[-1].children.append(node)

    parts = [*_MARKUP_RE.split(markup), None, None, None, None]
    for text, is_end_tag, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            text_parts.append(html.unescape(text))
            if in_link:
                link_parts.append(text_parts[-1])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            text_parts.append(" ")
        elif is_end_tag:
            if depth := _find_open_tag_depth(tag, stack):
                close_to_depth(depth)
                in_link = False
            elif tag in _BLOCK_TAGS:
                flush_block()
        elif (label := _classify_tag(tag, attributes)) and (
            tag in _BLOCK_TAGS or stack[-1].tag != "pre"
        ):
            flush_block()
            while tag in _BLOCK_TAGS and _is_closed_by(stack[-1].tag, tag):
                close_to_depth(len(stack) - 1)
            if len(stack) < _MAX_DEPTH:
                stack.append(Node(tag, *label))
    close_to_depth(1)
    return _compute_subtree_stats(stack[0]), blocks


def _find_open_tag_depth(tag: str, stack: list[Node]) -> int:
    """Return the depth of the innermost open element with this tag, or 0 if there is none."""
    depth = len(stack) - 1
    while depth and stack[depth].tag != tag:
        depth -= 1
    return depth


def _is_closed_by(open_tag: str, block_tag: str) -> bool:
    if open_tag in HEADING_TAGS:
        return block_tag == "p" or block_tag in HEADING_TAGS
    return open_tag == "p" or open_tag in _IMPLIED_END_TAGS.get(block_tag, ())


def _compute_subtree_stats(node: Node) -> Node:
    inner_tags = set()
    for child in node.children:
        node.size += child.size
        node.chars += child.chars
        node.link_chars += child.link_chars
        node.digest = hash((node.digest, child.digest))
        inner_tags.add(child.tag)
        inner_tags |= child.inner_tags
    node.inner_tags = frozenset(inner_tags)
    return node


@lru_cache(maxsize=4096)
def _classify_tag(tag: str, attributes: str) -> tuple[str, frozenset[str]] | None:
    """Return a start tag's inferred role and class/role/id names, or None if it produces no node."""
    if tag in _VOID_TAGS or tag in ("html", "head", "body"):
        return None
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    element_id = attrs.get("id", "")
    # Ignore page-specific IDs: those that contain a digit or are derived from a section title.
    if any(map(str.isdigit, element_id)) or (tag == "section" and "-" in element_id):
        element_id = ""
    name_text = _NUMERIC_SUFFIX_RE.sub(
        "", f"{attrs.get('class', '')} {attrs.get('role', '')} {element_id}"
    )
    if tag in HEADING_TAGS:
        name_text = ""
    names = frozenset(name_text.split())
    words = set(map(str.lower, _NAME_WORD_RE.findall(name_text)))
    is_article = tag in ("article", "main") or "articleBody" in attrs.get(
        "itemprop", ""
    )
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    if tag in _BOILERPLATE_TAGS or is_hidden or words & _COMMENT_WORDS:
        return None if attributes.endswith("/") else (FURNITURE, names)
    if words & _BOILERPLATE_WORDS and not is_article:
        return (DOUBTFUL if words & _CONTENT_WORDS else FURNITURE), names
    return (ARTICLE if is_article else "", names) if tag in _BLOCK_TAGS else None
