"""Parse possibly malformed HTML into a tree of block elements and their text blocks."""

import html
import re
from dataclasses import dataclass, field
from typing import NamedTuple

# Elements that delimit a text block. All others are treated as inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup iframe legend li main menu nav
    noscript ol p pre section summary table tbody td template tfoot th thead tr ul""".split()
)
_BREAK_TAGS = frozenset("body br head hr html".split())
# Controls and embedded media, whose text is not part of the surrounding prose.
_NON_TEXT_TAGS = frozenset("audio button canvas object select svg video".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside dialog footer form header iframe menu nav noscript template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog discussion foot footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Deeper elements become siblings, as they do in browsers. No text is lost.
MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
        | [!?][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-cookies" do not indicate the element's own role.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block element.

    ``name`` is its first class, falling back to its id or role. ``furniture`` flags boilerplate.
    """

    tag: str
    name: str = ""
    parent: "Element | None" = None
    furniture: bool = False
    children: list["Element"] = field(default_factory=list)


class TextBlock(NamedTuple):
    """Text between block boundaries, with the approximate number of characters inside links."""

    element: Element
    text: str
    link_chars: int


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }


def _get_element_names(attributes: dict[str, str]) -> str:
    return " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).strip()


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    words = map(
        str.lower,
        _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", _get_element_names(attributes))),
    )
    hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
        attributes.get("style", "")
    )
    return bool(hidden) or not _BOILERPLATE_KEYWORDS.isdisjoint(words)


class Page:
    """A parsed page with its ``root`` element and non-boilerplate ``blocks`` in document order."""

    def __init__(self, source: str):
        self.root = Element("")
        self.blocks: list[TextBlock] = []
        self._open = [self.root]
        self._pieces = []
        self._muted = []
        self._link_chars, self._in_link = 0, False

        parts = _MARKUP.split(source.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            *(parts[start::5] for start in range(2, 6))
        ):
            if tag:
                self._add_tag(tag.lower(), attributes, bool(closing_slash))
            if text and not self._muted:
                self._add_text(text)
        self._end_block()
        content_elements = set(self.elements())
        self.blocks = [
            block for block in self.blocks if block.element in content_elements
        ]

    def elements(self) -> list[Element]:
        """Return the elements in breadth-first order, skipping boilerplate subtrees."""
        content_elements = [self.root]
        for element in content_elements:
            content_elements += [
                child for child in element.children if not child.furniture
            ]
        return content_elements

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
        self._pieces.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(self._open[-1], text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            if self._pieces:
                self._end_block()
            if tag in _BLOCK_TAGS:
                self._muted.clear()
                if is_end_tag:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
        elif is_end_tag:
            self._in_link &= tag != "a"
            if tag in self._muted[-1:]:
                self._muted.pop()
        elif self._muted:
            if tag == self._muted[-1]:
                self._muted.append(tag)
        elif tag in _NON_TEXT_TAGS or (
            tag == "span" and self._is_furniture_span(attributes)
        ):
            if not attributes.endswith("/"):
                self._muted.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def _is_furniture_span(self, source: str) -> bool:
        """Return whether a span's attributes mark it as boilerplate.

        Spans in ``<pre>`` are exempt, since classes such as "comment" are syntax highlighting.
        """
        return self._open[-1].tag != "pre" and _has_boilerplate_attributes(
            _parse_attributes(source)
        )

    def _start(self, tag: str, source: str) -> None:
        stack = self._open
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            stack[-1].tag == "p"
            or stack[-1].tag in tags_to_close
            or len(stack) > MAX_DEPTH
        ):
            stack.pop()
        element = Element(tag, parent=stack[-1], furniture=tag in _BOILERPLATE_TAGS)
        if source:
            attributes = _parse_attributes(source)
            element.furniture |= _has_boilerplate_attributes(attributes)
            element.name = _get_element_names(attributes).partition(" ")[0]
        if tag in ("h1", "main"):
            self._reclaim_ancestors(tag)
        stack[-1].children.append(element)
        stack.append(element)

    def _reclaim_ancestors(self, tag: str) -> None:
        """Clear the boilerplate flag on the ancestors of an ``<h1>`` or ``<main>``.

        For ``<h1>``, site-level elements such as the site header remain boilerplate.
        """
        in_article = False
        for element in self._open:
            in_article |= element.tag in ("article", "main")
            is_container = element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
            if (
                tag == "main"
                or is_container
                or (in_article and element.tag == "header")
            ):
                element.furniture = False

    def _close(self, tag: str) -> None:
        self._in_link = False
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return
