"""Parse HTML into lines of text in a single linear pass, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from string import digits

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Containers define the page layout; the remaining block elements only start a new line.
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section td".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote br caption dd details dl dt fieldset figcaption figure hr".split()
    )
    | frozenset("legend li ol p pre summary table th tr ul".split())
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not markup, and elements whose content is never rendered as text.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Boilerplate is identified by tag name or by keywords in a class, id or role.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer header login logo
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Maps a role or itemprop value to the equivalent tag name.
ARTICLE_ROLES = {"article": "article", "articlebody": "article", "main": "main"}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(/?)([a-zA-Z][^\s/>]*+) ((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+) >?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_END = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
# Class names such as has-sidebar or tag-social describe an element's state or topic, not its purpose.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")
# Affixes commonly attached to a keyword, as in topnav or commentlist.
_NAME_PREFIX = re.compile("^(?:bottom|main|page|site|sub|top|user)")
_NAME_SUFFIX = re.compile("(?:area|bar|box|form|links|list|slot|wrap|wrapper)$")
_HOMEPAGE_URL = re.compile(r"/|https?://[^/]+/?")
# A trailing slash in an unquoted attribute value is part of the value.
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/$""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True)
class Line:
    """The text of one block. ``linked`` counts the characters inside links; ``heading`` is the heading level, or 0."""

    text: str
    linked: int
    heading: int


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive).

    ``role`` is the tag name, unless the element declares one of the ``ARTICLE_ROLES``. ``look`` is a signature of
    depth, tag name and class, shared by elements generated from the same template. ``is_furniture`` flags
    boilerplate.
    """

    name: str
    role: str
    look: tuple[int, str, str]
    is_furniture: bool
    is_hidden: bool
    first: int
    end: int = 0


@dataclass(slots=True)
class Page:
    """A parsed page. ``boxes`` holds its ``CONTAINER_TAGS`` and boilerplate elements, in closing order."""

    lines: list[Line] = field(default_factory=list)
    boxes: list[Element] = field(default_factory=list)


def strip_markup(source: str) -> Page:
    """Extract the visible text, decoding character references and collapsing whitespace."""
    parser, position = _PageParser(), 0
    while markup := _MARKUP.search(source, position):
        parser.read(source[position : markup.start()])
        position = markup.end()
        closing, tag, raw_attrs = markup.groups("")
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag in RAW_TEXT_TAGS and not _SELF_CLOSING.search(raw_attrs[-2:]):
            position = _RAW_END[tag].search(source, position).end()
        elif tag:
            parser.open(tag, raw_attrs)
    parser.read(source[position:])
    return parser.finish()


class _PageParser:
    """A parser that tracks element nesting. An end tag also closes any unclosed descendants."""

    def __init__(self):
        self.page = Page()
        self.stack: list[Element] = []
        self.open_names: Counter[str] = Counter()
        self.hidden = self.articles = self.linked = self.heading = 0
        self.parts: list[str] = []

    def read(self, text: str) -> None:
        if text and not self.hidden:
            text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
            self.parts.append(text)
            self.linked += len(text.strip()) if self.open_names["a"] else 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            if tag != "br" and self.open_names["p"]:
                self.close("p")
            if (
                tag in ("dd", "dt", "li", "td", "th", "tr")
                and self.stack
                and self.stack[-1].name == tag
            ):
                self.close(tag)
            self.heading = (
                int(tag[1]) if tag in HEADING_TAGS else self.heading * (tag == "br")
            )
        is_named_anchor = tag == "a" and "href" not in raw_attrs.lower()
        if (
            tag in VOID_TAGS
            or is_named_anchor
            or (tag != "a" and _SELF_CLOSING.search(raw_attrs[-2:]))
        ):
            return
        attrs = _values(raw_attrs) if tag not in ("html", "body") else {}
        words = _extract_attribute_words(attrs)
        # Skip headings, whose id or class is often derived from their text.
        boilerplate_markers = (
            set()
            if tag in HEADING_TAGS
            else (words & BOILERPLATE_KEYWORDS) | ({tag} & BOILERPLATE_TAGS)
        )
        if self.articles or words & {"article", "entry", "post"}:
            boilerplate_markers.discard("header")
        is_hidden = self._hides_text(tag, attrs, bool(boilerplate_markers))
        role = ARTICLE_ROLES.get(
            (attrs.get("role") or attrs.get("itemprop", "")).lower(), tag
        )
        signature = len(self.stack), tag, attrs.get("class", "")
        self.stack.append(
            Element(
                tag,
                role,
                signature,
                bool(boilerplate_markers),
                is_hidden,
                len(self.page.lines),
            )
        )
        self.open_names[tag] += 1
        self.hidden += is_hidden
        self.articles += role in ARTICLE_ROLES

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            self.heading = 0
        if self.open_names[tag]:
            while self._pop().name != tag:
                pass

    def finish(self) -> Page:
        self._end_line()
        while self.stack:
            self._pop()
        return self.page

    def _hides_text(
        self, tag: str, attrs: dict[str, str], is_boilerplate: bool
    ) -> bool:
        """Check whether an element is invisible, is inline boilerplate, or is the site name in an ``h1``."""
        if (
            tag in NON_TEXT_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        ):
            return True
        if (
            self.heading == 1
            and not self.articles
            and _HOMEPAGE_URL.fullmatch(attrs.get("href", ""))
        ):
            return True
        return (
            is_boilerplate
            and tag not in BLOCK_TAGS
            and not (self.open_names["pre"] or self.open_names["code"])
        )

    def _pop(self) -> Element:
        element = self.stack.pop()
        element.end = len(self.page.lines)
        self.open_names[element.name] -= 1
        self.hidden -= element.is_hidden
        self.articles -= element.role in ARTICLE_ROLES
        if element.end > element.first and (
            element.is_furniture or element.name in CONTAINER_TAGS
        ):
            self.page.boxes.append(element)
        return element

    def _end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.page.lines.append(Line(text, self.linked, self.heading))
        self.parts.clear()
        self.linked = 0


def _values(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }


def _extract_attribute_words(attrs: dict[str, str]) -> set[str]:
    """Extract the words in a class, id and role. ``aria-label`` is free text, so it is only used if it is one word."""
    names = [attrs[name] for name in ("class", "id", "role") if name in attrs]
    if attrs.get("aria-label", "").isalpha():
        names.append(attrs["aria-label"])
    words = {
        word.lower().rstrip(digits)
        for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", " ".join(names)))
    }
    unprefixed = {_NAME_PREFIX.sub("", word) for word in words}
    return (
        words | unprefixed | {_NAME_SUFFIX.sub("", word) for word in words | unprefixed}
    )
