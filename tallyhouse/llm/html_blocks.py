"""Parse possibly malformed HTML into a flat list of text blocks with per-block features."""

from __future__ import annotations

import html
import re
from collections import Counter

BLOCK_SCHEMA = (
    "struct<text: string, words: int, link_words: int, zone: string, kind: string>"
)

_TOKEN_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    r"|<(/?)([a-z][^\s/>]*+)((?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Python raises when parsing integers with thousands of digits. Eight digits already exceed the largest code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Standard HTML tag names, grouped by how the parser handles them.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("blockquote p pre".split())
_BLOCK_LEVEL_TAGS = (
    _HEADING_TAGS
    | _PROSE_TAGS
    | frozenset(
        "address article aside body caption center dd details dialog div dl dt fieldset figcaption figure footer "
        "form header hgroup hr html legend li main menu nav ol section summary table td th tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Names containing one of these, such as `has-sidebar`, describe an element's context rather than the element itself.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())


def _extract_attribute_words(attributes: str) -> set[str]:
    """Return the words in an element's class, id and role, plus `<hidden>` if the element is hidden."""
    keywords = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for label in value.split():
                words = {word.lower() for word in _NAME_WORD_PATTERN.findall(label)}
                keywords |= set() if words & _MODIFIER_WORDS else words
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            keywords.add("<hidden>")
    return keywords


def _classify_zone(tag: str, attributes: str, parent_zone: str) -> str:
    """Classify an element by its markup as `article`, `content`, `furniture` (boilerplate), `form` or `plain`."""
    keywords = (
        _extract_attribute_words(attributes)
        if attributes and tag not in ("html", "body", "main")
        else set()
    )
    if tag == "main":
        return "article" if parent_zone == "article" else "content"
    if (
        parent_zone == "furniture"
        or tag in _BOILERPLATE_TAGS
        or "<hidden>" in keywords
        or keywords & _BOILERPLATE_WORDS
    ):
        return "furniture"
    if tag in ("article", "form"):
        return tag
    if parent_zone == "plain" and keywords & _CONTENT_WORDS:
        return "content"
    return (
        "furniture"
        if parent_zone == "plain" and (tag == "header" or "header" in keywords)
        else parent_zone
    )


class _BlockParser:
    """Tracks the stack of open elements and ends the current text block at each block-level tag."""

    def __init__(self):
        self.blocks: list[dict] = []
        self._open = [("", "plain", "other")]
        self._depth: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_words = 0

    def add_text(self, text: str) -> None:
        if self._open[-1][2] != "inset":
            self._texts.append(
                html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._link_words += len(self._texts[-1].split()) if self._depth["a"] else 0

    def end_block(self) -> None:
        if words := "".join(self._texts).split():
            _, zone, kind = next(
                element for element in reversed(self._open) if element[2] != "inset"
            )
            word_counts = {
                "words": len(words),
                "link_words": min(self._link_words, len(words)),
            }
            self.blocks.append(
                {"text": " ".join(words), **word_counts, "zone": zone, "kind": kind}
            )
        self._texts, self._link_words = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self.end("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1][0] == tag:
            self.end(tag)
        if tag == "br":
            self.add_text(" ")
        is_placeholder_link = tag == "a" and "href" not in attributes.lower()
        if (
            tag in _VOID_TAGS
            or is_placeholder_link
            or tag == "svg"
            and attributes.endswith("/")
        ):
            return
        _, parent_zone, kind = self._open[-1]
        zone = _classify_zone(tag, attributes, parent_zone)
        if tag in _BLOCK_LEVEL_TAGS:
            kind = (
                "heading"
                if tag in _HEADING_TAGS
                else "prose" if tag in _PROSE_TAGS else "other"
            )
        elif zone == "furniture" != parent_zone:
            # Drop inline boilerplate, such as a button, without splitting the surrounding block.
            kind = "inset"
        self._open.append((tag, zone, kind))
        self._depth[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self.end_block()
        target_depth = self._depth[tag] - 1
        while self._depth[tag] > max(target_depth, 0):
            self._depth[self._open.pop()[0]] -= 1


def text_blocks(page: str) -> list[dict]:
    """Return the non-empty text blocks of a page in document order; see `BLOCK_SCHEMA`.

    Character references are decoded and whitespace is collapsed.
    """
    parser, position = _BlockParser(), 0
    for token in _TOKEN_PATTERN.finditer(page):
        if token.start() > position:
            parser.add_text(page[position : token.start()])
        position = token.end()
        _, closing_slash, tag, attributes = token.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks
