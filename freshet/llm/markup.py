"""Parse an HTML page into text blocks and hashes of the element subtrees that contain them.

Like a browser, the parser tolerates malformed markup. It runs in linear time at any nesting depth.
"""

import re
from collections import Counter
from collections.abc import Container
from html import unescape

from xxhash import xxh3_64_intdigest

# Matches a tag (capturing its slash, name and attributes), a comment or a declaration.
_TOKEN_PATTERN = re.compile(
    r"<(/?)([a-zA-Z][^\s/>]*+)"
    r"""((?:[^>=]++|=\s*+(?:"[^"<]*+"|'[^'<]*+'|"[^"]*+"(?=[\s/>]))?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Tags grouped by how they are parsed.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    """aside audio button canvas datalist dialog footer menu nav object select svg template
    video""".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright foot footer masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_KEYWORDS = {"article", "articlebody", "main"}


class Element:
    """An HTML element spanning the page's text blocks from ``first`` to ``last`` (exclusive)."""

    __slots__ = (
        "tag",
        "kind",
        "first",
        "last",
        "digest",
        "has_title",
        "in_article",
        "muted",
    )

    def __init__(
        self, tag: str, kind: str | None, first: int, parent: "Element | None"
    ):
        self.tag = tag
        self.kind = kind
        self.first = first
        self.last = first
        self.digest = 0
        self.has_title = tag in ("h1", "main", "article")
        self.in_article = kind == "article" or bool(parent and parent.in_article)
        is_inline_boilerplate = kind == "suspect" and tag not in _BLOCK_TAGS
        self.muted = (
            kind == "hidden" or is_inline_boilerplate or bool(parent and parent.muted)
        )

    def absorb(self, content: str) -> None:
        """Update the subtree's 63-bit hash with the next text block or child."""
        self.digest = (
            xxh3_64_intdigest(content.encode(errors="replace"), self.digest) >> 1
        )


class Page:
    """A parsed page: ordered text ``blocks`` and the block-level ``subtrees`` that contain text."""

    def __init__(self, html: str | None):
        self.blocks: list[str] = []
        self.subtrees: list[Element] = []
        self._mostly_links: set[int] = set()
        self._open = [Element("", None, 0, None)]
        self._open_blocks = self._open[:]
        self._depth: Counter[str] = Counter()
        self._pending: list[str] = []
        self._linked = 0
        self._read(html or "")
        self.digest = self._open[0].digest

    def main_text(self, template_digests: Container[int]) -> str:
        """Return the text blocks outside template subtrees and boilerplate, one per line.

        If the page marks an article, only its blocks are returned. Otherwise, blocks with high
        link density are dropped as navigation.
        """
        excluded = self._inside(
            [x for x in self.subtrees if x.digest in template_digests]
        )
        excluded |= self._furniture(excluded)
        article = (
            self._inside([x for x in self.subtrees if x.kind == "article"]) - excluded
        )
        included = (
            article or set(range(len(self.blocks))) - excluded - self._mostly_links
        )
        return "\n".join(self.blocks[i] for i in sorted(included))

    def _furniture(self, template_blocks: set[int]) -> set[int]:
        """Return the indices of boilerplate blocks.

        A ``suspect`` element is exempt if it contains the title and most of the non-template text.
        """
        offsets = [0]
        for i, block in enumerate(self.blocks):
            offsets.append(offsets[-1] + len(block) * (i not in template_blocks))
        boilerplate, headers, headings = [], [], []
        for x in self.subtrees:
            wraps_content = (
                x.has_title and 2 * (offsets[x.last] - offsets[x.first]) > offsets[-1]
            )
            if x.kind == "furniture" or x.kind == "suspect" and not wraps_content:
                boilerplate.append(x)
            elif x.kind == "header":
                headers.append(x)
            if x.tag in _HEADING_TAGS and x.in_article:
                headings.append(x)
        return self._inside(boilerplate) | self._inside(headers) - self._inside(
            headings
        )

    def _inside(self, elements: list[Element]) -> set[int]:
        block_indices, max_end = set(), 0
        for start, end in sorted((x.first, x.last) for x in elements):
            block_indices.update(range(max(start, max_end), end))
            max_end = max(max_end, end)
        return block_indices

    def _read(self, html: str) -> None:
        pos = 0
        while token := _TOKEN_PATTERN.search(html, pos):
            if token.start() > pos:
                self._add_text(html[pos : token.start()])
            pos = token.end()
            closing, tag, attributes = token.groups("")
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[pos:])
        while len(self._open) > 1:
            self._close()
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._open[-1].muted:
            self._pending.append(unescape(text))
            self._linked += len(text) if self._depth["a"] else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
            self._end_block()
        if tag == "br":
            self._pending.append(" ")
        elif tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            element = Element(
                tag,
                _classify_element(tag, attributes),
                len(self.blocks),
                self._open[-1],
            )
            self._open.append(element)
            self._depth[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        if self._depth[tag]:
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def _close(self) -> str:
        element = self._open.pop()
        self._depth[element.tag] -= 1
        if element.tag in _BLOCK_TAGS:
            self._end_block()
            self._open_blocks.pop()
            element.last = len(self.blocks)
            if element.last > element.first:
                element.absorb(f"<{element.tag} {element.in_article}>")
                self.subtrees.append(element)
                self._open_blocks[-1].absorb(str(element.digest))
                self._open_blocks[-1].has_title |= element.has_title
        return element.tag

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            if (
                2 * self._linked > len(text)
                and self._open_blocks[-1].tag not in _HEADING_TAGS
            ):
                self._mostly_links.add(len(self.blocks))
            self.blocks.append(text)
            self._open_blocks[-1].absorb(text)
        self._pending, self._linked = [], 0


def _classify_element(tag: str, attributes: str) -> str | None:
    """Classify an element by its tag and attributes.

    Returns ``hidden``, ``furniture`` (boilerplate), ``suspect`` (likely boilerplate), ``header``,
    ``article`` or None.
    """
    if tag in _BOILERPLATE_TAGS:
        return "furniture" if tag in _BLOCK_TAGS else "hidden"
    words, roles = set(), {tag}
    if attributes and tag not in ("html", "body"):
        attr_map = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if (
            "hidden" in attr_map
            or "display:none" in attr_map.get("style", "").replace(" ", "").lower()
        ):
            return "hidden"
        names = " ".join(attr_map.get(key, "") for key in ("class", "id", "role"))
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)}
        roles |= {attr_map.get(key, "").lower() for key in ("role", "itemprop")}
    if (
        words & {"comment", "comments"}
        and not words & {"has", "with"}
        and tag in _BLOCK_TAGS
    ):
        return "furniture"
    if roles & _ARTICLE_KEYWORDS:
        return "article"
    if tag == "form" or words & _BOILERPLATE_KEYWORDS:
        return "suspect"
    return "header" if tag == "header" or "header" in words else None
