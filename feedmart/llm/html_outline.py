"""Parse possibly malformed HTML into an outline: a tree of container elements and their text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

# HTML tags grouped by their role in a page.
_CONTAINER_TAGS = set(
    "article center details div fieldset main section table td".split()
)
_LIST_AND_FIGURE_TAGS = set("dl figure ol ul".split())
_PARAGRAPH_TAGS = set(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary th tr".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTROL_TAGS = set(
    "audio button canvas label object select svg template video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS | _LIST_AND_FIGURE_TAGS | _PARAGRAPH_TAGS | _BOILERPLATE_TAGS
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in class, id and role attributes that indicate boilerplate or article content.
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe""".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_MAIN_WORDS = _ARTICLE_WORDS | {"content", "main"}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Container roles inferred from markup: paragraph, list or figure; generic container; main content; article.
PART, BOX, MAIN, ARTICLE = range(4)


class ContainerElement(NamedTuple):
    """An element that groups text. Parents precede their children, and the page root has index 0.

    `node` hashes the host and the element's path, so it is equal across pages of a site that share a layout.
    `look` hashes the element's selector: its tag plus the words in its class, id and role.
    """

    parent: int
    node: int
    look: int
    role: int


class TextBlock(NamedTuple):
    branch: int
    chars: int
    link_chars: int
    is_title: bool


class NodeObservation(NamedTuple):
    """A value observed at a node: a text hash and its length, or a style hash (child selectors) with length 0."""

    node: int
    value: int
    chars: int


class Outline(NamedTuple):
    branches: list[ContainerElement]
    blocks: list[TextBlock]
    texts: list[str]
    sightings: list[NodeObservation]


def read_outline(host: str, page: str) -> Outline:
    """Parse a page into an outline, dropping scripts, controls, hidden elements and boilerplate identified by markup."""
    parser = _OutlineParser(host)
    parts = _MARKUP.split(page)
    parser.text(parts[0])
    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if tag and tag[0] == "/":
            parser.close(tag[1:].lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.text(text)
    return parser.outline()


class _ContainerBuilder:
    """Mutable state of a container element during parsing."""

    def __init__(
        self,
        parent: _ContainerBuilder | None,
        tag: str,
        selector: str,
        is_boilerplate: bool,
        role: int,
    ):
        self.parent = parent
        self.tag = tag
        self.look = selector
        self.is_furniture = is_boilerplate
        self.role = role
        self.in_article = role >= MAIN or bool(parent and parent.in_article)
        self.node = _hash(
            f"{parent.node} {selector} {parent.held.get(selector, 0)}"
            if parent
            else selector
        )
        self.held, self.style = {}, []
        self.chars = 0
        self.has_title = False
        self.has_main = tag == "main"

    def hold(self, selector: str) -> None:
        self.held[selector] = self.held.get(selector, 0) + 1
        self.style.append(selector)


class _OutlineParser:
    def __init__(self, host: str):
        self._branch = _ContainerBuilder(None, "", host, False, BOX)
        self._drafts = [self._branch]
        # Open elements, each with the container and text suppression flag to restore when it closes.
        self._stack: list[tuple[str, _ContainerBuilder, bool]] = []
        self._open_blocks, self._open = [""], Counter()
        self._muted = False
        self._pieces = []
        self._link_chars = 0
        self._blocks: list[tuple[_ContainerBuilder, str, int, bool]] = []

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            self.close("p")
            while self._open_blocks[-1] in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._open_blocks[-1])
        elif tag == "br":
            self.text(" ")
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (not is_block and tag != "a" and attributes[-1:] == "/")
        ):
            return
        words, is_hidden = (
            _parse_attributes(attributes) if attributes else (set(), False)
        )
        self._stack.append((tag, self._branch, self._muted))
        self._open[tag] += 1
        self._muted |= is_hidden or tag in _CONTROL_TAGS
        if is_block:
            self._open_blocks.append(tag)
            self._begin_block(tag, words)
        elif words & _BOILERPLATE_WORDS and not self._open["pre"]:
            self._muted = True

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag and its descendants. Unmatched end tags are ignored."""
        if not self._open.get(tag):
            return
        closed_tag = None
        while closed_tag != tag:
            if self._stack[-1][0] in _BLOCK_TAGS:
                self._end_block()
                self._open_blocks.pop()
            closed_tag, self._branch, self._muted = self._stack.pop()
            self._open[closed_tag] -= 1

    def text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(html.unescape(text))
            if self._open.get("a"):
                self._link_chars += len(self._pieces[-1].strip())

    def outline(self) -> Outline:
        self._end_block()
        for builder in reversed(self._drafts[1:]):
            builder.parent.chars += builder.chars
            builder.parent.has_title |= builder.has_title
            builder.parent.has_main |= builder.has_main
        indices, containers, styles = {None: -1}, [], []
        for builder in self._drafts:
            # A form or a "with-sidebar" class may wrap the whole page.
            has_main_content = builder.has_main or (
                builder.has_title and 2 * builder.chars > self._drafts[0].chars
            )
            is_wrapper = has_main_content and builder.tag in (
                "article",
                "div",
                "form",
                "main",
                "section",
            )
            if builder.parent in indices and (is_wrapper or not builder.is_furniture):
                indices[builder] = len(containers)
                containers.append(
                    ContainerElement(
                        indices[builder.parent],
                        builder.node,
                        _hash(builder.look),
                        builder.role,
                    )
                )
                styles.append(
                    NodeObservation(
                        builder.node, _hash("\n" + " ".join(builder.style)), 0
                    )
                )
        content_blocks = [block for block in self._blocks if block[0] in indices]
        blocks = [
            TextBlock(indices[builder], len(text), min(link_chars, len(text)), is_title)
            for builder, text, link_chars, is_title in content_blocks
        ]
        text_lengths = {
            (builder.node, _hash(text, b"0123456789")): len(text)
            for builder, text, _, _ in content_blocks
        }
        observations = styles + [
            NodeObservation(*key, chars) for key, chars in text_lengths.items()
        ]
        return Outline(
            containers, blocks, [text for _, text, _, _ in content_blocks], observations
        )

    def _begin_block(self, tag: str, words: set[str]) -> None:
        parent = self._branch
        selector = ".".join([tag, *sorted(words)])
        if tag not in _PARAGRAPH_TAGS or words:
            if tag == "header" or "header" in words:
                is_boilerplate = not (parent.in_article or words & _ARTICLE_WORDS)
            else:
                is_boilerplate = tag in _BOILERPLATE_TAGS
            is_boilerplate |= bool(words & _BOILERPLATE_WORDS)
            self._branch = _ContainerBuilder(
                parent, tag, selector, is_boilerplate, _classify_role(tag, words)
            )
            self._drafts.append(self._branch)
        parent.hold(selector)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                is_title = bool(self._open.get("h1"))
                self._blocks.append((self._branch, text, self._link_chars, is_title))
                self._branch.chars += len(text)
                self._branch.has_title |= is_title
            self._pieces, self._link_chars = [], 0


def _classify_role(tag: str, words: set[str]) -> int:
    if tag == "article":
        return ARTICLE
    if tag in _PARAGRAPH_TAGS or tag in _LIST_AND_FIGURE_TAGS:
        return PART
    return MAIN if tag == "main" or (words and words <= _MAIN_WORDS) else BOX


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return the words in an element's class, id and role (ignoring digits) and whether the element is hidden."""
    words, is_hidden = set(), False
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role"):
            words.update(map(str.lower, _NAME_WORD.findall(value)))
        is_hidden |= name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "").lower()
        )
    return words, is_hidden


def _hash(text: str, ignored_bytes: bytes = b"") -> int:
    return xxhash.xxh3_64_intdigest(text.encode().translate(None, ignored_bytes)) >> 1
