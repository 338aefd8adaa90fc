"""Parse an HTML page into an outline: its layout elements and its text blocks in document order.

Text in paragraphs, headings and list items is attributed to the enclosing element, so that a site's
elements can be compared across pages whose articles differ in length. Malformed markup is parsed in
linear time: an unclosed element is closed with its parent, and an unmatched end tag is ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# HTML tags, grouped by how they affect text layout.
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div footer form header main menu nav section".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | frozenset(
        "address blockquote caption dd dl dt fieldset figcaption figure hr li ol p pre summary table td th tr ul".split()
    )
)
_NO_CONTENT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Tags whose end tag is optional, mapped to their possible parent tags.
_PARENT_TAGS = {
    "li": ("ul", "ol", "menu"),
    "dd": ("dl",),
    "dt": ("dl",),
    "td": ("tr",),
    "th": ("tr",),
    "tr": ("table",),
}

# Boilerplate indicators: tags, ARIA roles, and words in class names and ids.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog navigation search".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup related replies share sidebar social subscribe
    widget""".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(iframe|noscript|script|style|textarea|title)(?=[\s>])(?![^>]*/>).*?(?:</\1[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_STATE_CLASS = re.compile(r"(?:has|is|no|with|category|tag)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\d+")
# Python refuses to parse integers with thousands of digits, and these are not valid code points anyway.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")

_ANYWHERE, _IN_MAIN, _IN_ARTICLE = range(3)
_OUTSIDE_CONTENT_WEIGHT = 0.5


class Element(NamedTuple):
    """A layout element. ``node`` hashes its path in the host's tree, and ``style`` hashes its child labels in order.

    ``chars`` is the length of its own text, excluding descendants. ``weight``, from 0 to 1, scores how
    likely that text is to be content, based on the markup alone.
    """

    node: int
    parent: int
    label: str
    style: int
    chars: int
    weight: float
    in_article: bool


class Outline(NamedTuple):
    """A parsed page. The root is first and parents precede their children. Blocks are (element index, text) pairs."""

    elements: list[Element]
    blocks: list[tuple[int, str]]


def digest(text: str, seed: int = 0) -> int:
    """Return a hash of ``text`` that fits in Spark's signed 64-bit integer type."""
    return xxhash.xxh3_64_intdigest(text, seed) >> 1


def parse_outline(host: str, page: str | None, markup_hints: bool = True) -> Outline:
    """Parse a page. If ``markup_hints`` is false, tags, roles, classes and links are not used to detect content."""
    parser = _OutlineParser(host, markup_hints)
    parts = _MARKUP.split(page or "")
    parser.text(parts[0])
    for is_end, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if is_end:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    return parser.outline()


class _AttributeHints(NamedTuple):
    name: str = ""
    words: frozenset[str] = frozenset()
    role: str = ""
    hidden: bool = False


def _parse_attribute_hints(attributes: str) -> _AttributeHints:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = [*values.get("class", "").split(), *values.get("id", "").split()]
    names = [_NUMBER.sub("", name) for name in names if not _STATE_CLASS.match(name)]
    words = frozenset(
        word.lower() for name in names for word in _NAME_WORD.findall(name)
    )
    hidden = "hidden" in values or "display:none" in values.get(
        "style", ""
    ).lower().replace(" ", "")
    return _AttributeHints(
        "".join(names[:1]), words, values.get("role", "").lower(), hidden
    )


@dataclass
class _ElementBuilder:
    """Mutable state of an element during parsing. ``total`` and the fields after it also cover its descendants."""

    node: int
    parent: int
    label: str
    place: int = _ANYWHERE
    is_furniture: bool = False
    seems_furniture: bool = False
    children: list[str] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    total: int = 0
    has_heading: bool = False
    has_content: bool = False


class _OpenTag(NamedTuple):
    tag: str
    element: int
    in_link: bool
    muted: bool


class _OutlineParser:
    def __init__(self, host: str, hints: bool):
        self._hints = hints
        self._drafts = [_ElementBuilder(digest(host), 0, "")]
        self._blocks = []
        self._numbers: dict[tuple[int, str], int] = {}
        self._unnamed: Counter[tuple[int, str]] = Counter()
        self._open = [_OpenTag("", 0, False, False)]
        self._depths = {}
        self._pieces, self._linked = [], 0

    def text(self, text: str) -> None:
        if not self._open[-1].muted:
            text = (
                html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._linked += len(text) * self._open[-1].in_link

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end("p")
            if parent_depth := max(
                (
                    self._depth_of(parent_tag)
                    for parent_tag in _PARENT_TAGS.get(tag, ())
                ),
                default=0,
            ):
                self._close_from(parent_depth + 1)
        elif tag == "a":
            self.end("a")
        if tag in _NO_CONTENT_TAGS or (not is_block and attributes.endswith("/")):
            self.text(" " if tag == "br" else "")
            return
        attr_hints = (
            _parse_attribute_hints(attributes) if attributes else _AttributeHints()
        )
        _, element_idx, in_link, skip_text = self._open[-1]
        skip_text = skip_text or attr_hints.hidden or tag in _CONTROL_TAGS
        if is_block:
            element_idx = self._enter(element_idx, tag, attr_hints)
        elif self._hints:
            skip_text = skip_text or not _ADVERT_WORDS.isdisjoint(attr_hints.words)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(
            _OpenTag(
                tag, element_idx, in_link or (tag == "a" and self._hints), skip_text
            )
        )

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if depth := self._depth_of(tag):
            # An inline end tag must not close a layout element that was opened inside it.
            if (
                tag in _BLOCK_TAGS
                or tag in _CONTROL_TAGS
                or self._open[depth].element == self._open[-1].element
            ):
                self._close_from(depth)

    def outline(self) -> Outline:
        self._end_block()
        elements = [
            Element(
                b.node,
                b.parent,
                b.label,
                digest(" ".join(b.children)),
                b.chars,
                weight,
                b.place == _IN_ARTICLE,
            )
            for b, weight in zip(self._drafts, _compute_content_weights(self._drafts))
        ]
        return Outline(elements, self._blocks)

    def _enter(self, parent_idx: int, tag: str, attr_hints: _AttributeHints) -> int:
        """Return the index of the element that owns the block's text. Siblings with the same label are merged."""
        parent = self._drafts[parent_idx]
        builder = _ElementBuilder(
            0,
            parent_idx,
            f"{tag}.{attr_hints.name}" if attr_hints.name else tag,
            parent.place,
        )
        parent.children.append(builder.label)
        if self._hints:
            _apply_hints(builder, tag, attr_hints)
        if tag == "h1":
            parent.has_heading, parent.has_content = (
                True,
                parent.has_content or parent.place != _ANYWHERE,
            )

        if builder.is_furniture or builder.seems_furniture:
            builder.label += "!"
        elif tag in _HEADING_TAGS or not (tag in _CONTAINER_TAGS or attr_hints.name):
            return parent_idx
        elif not attr_hints.name and parent.place != _IN_ARTICLE:
            self._unnamed[parent_idx, tag] += 1
            builder.label += f"[{self._unnamed[parent_idx, tag]}]"
        element_idx = self._numbers.setdefault(
            (parent_idx, builder.label), len(self._drafts)
        )
        if element_idx == len(self._drafts):
            builder.node = digest(builder.label, parent.node)
            self._drafts.append(builder)
        return element_idx

    def _depth_of(self, tag: str) -> int:
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element_idx = self._open[-1].element
                self._blocks.append((element_idx, text))
                self._drafts[element_idx].chars += len(text)
                self._drafts[element_idx].linked += min(self._linked, len(text))
            self._pieces, self._linked = [], 0


def _apply_hints(
    builder: _ElementBuilder, tag: str, attr_hints: _AttributeHints
) -> None:
    # A header inside an article or main element holds the title, so it is not boilerplate.
    allowed = {"header"} if builder.place != _ANYWHERE else set()
    builder.is_furniture = (
        tag in _BOILERPLATE_TAGS - allowed or attr_hints.role in _BOILERPLATE_ROLES
    )
    builder.seems_furniture = tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(
        attr_hints.words - allowed
    )
    if "article" in (tag, attr_hints.role):
        builder.place = _IN_ARTICLE
    elif "main" in (tag, attr_hints.role):
        builder.place, builder.has_content = max(builder.place, _IN_MAIN), True


def _compute_content_weights(builders: list[_ElementBuilder]) -> list[float]:
    """Return each element's content weight.

    Boilerplate gets zero, and elements outside the page's declared content region are down-weighted.
    Outside articles, the weight is also reduced by link density.

    A form, or an element with a class like ``sidebar-layout``, may wrap the actual content. It is
    kept if it contains the page's main element, or an ``h1`` together with most of the text.
    """
    for builder in reversed(builders[1:]):
        parent = builders[builder.parent]
        builder.total += builder.chars
        parent.total += builder.total
        parent.has_heading |= builder.has_heading
        parent.has_content |= builder.has_content
    page_chars = builders[0].total + builders[0].chars
    content_mask = [True]
    for builder in builders[1:]:
        wraps_content = builder.has_content or (
            builder.has_heading and 2 * builder.total > page_chars
        )
        content_mask.append(
            content_mask[builder.parent]
            and not builder.is_furniture
            and (wraps_content or not builder.seems_furniture)
        )
    content_region = max(
        builder.place
        for builder, is_content in zip(builders, content_mask)
        if is_content
    )
    return [
        is_content
        * (1.0 if builder.place == content_region else _OUTSIDE_CONTENT_WEIGHT)
        * (
            1.0
            if builder.place == _IN_ARTICLE
            else 1 - builder.linked / max(builder.chars, 1)
        )
        for builder, is_content in zip(builders, content_mask)
    ]
