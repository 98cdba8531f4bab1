"""Segment a web page into leaf text blocks and extract classifier features for each."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set(
    "article aside body div footer form header html main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | set(
    "address blockquote br caption center dd details dialog dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hgroup hr legend li menu ol p pre summary table tbody tfoot th thead tr "
    "ul".split()
)
# Elements whose content is not part of the page's body text.
SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the elements it implicitly closes when their end tag is omitted.
SIBLING_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Page zones, identified by tag or by keywords in class, id and role attributes.
ZONE_TAGS = {
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
}
ZONE_KEYWORDS = {
    "comments": "comment comments discussion replies reply responses disqus",
    "advert": "ad ads advert adverts advertisement advertising banner promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal notice notification overlay popup",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "sidebar": "aside complementary rail recommended related side sidebar trending widget",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "head header masthead top topbar",
    "form": "form login newsletter search signup subscribe",
    "extras": "author byline meta share sharing social tags",
    "content": "article body content entry main post story text",
}
_ZONE_BY_KEYWORD = {
    word: zone for zone, words in ZONE_KEYWORDS.items() for word in words.split()
}
# Modifier classes describe the page's layout or topic rather than the element itself.
_MODIFIER = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# No code point is this large, and Python refuses to parse integers with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{1000,};?")

_BOILERPLATE_PHRASE = re.compile(
    r"©|all rights reserved|cookies|privacy policy|terms of|advertisement|sponsored|subscribe"
    r"|sign (?:in|up)|log in|read more|share (?:this|on)|powered by"
)
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader |leave a )?(?:comments?|responses|reply)\b.{0,8}"
)


@dataclass(eq=False)
class Element:
    """A DOM element, with text counts that exclude nested menus, sidebars and other boilerplate."""

    tag: str
    parent: Element | None
    block_tag: str
    zone: str | None = None
    is_unread: bool = False
    depth: int = 0
    n_boxes: int = 0
    n_chars: int = 0
    n_blocks: int = 0
    has_title: bool = False


class Block(NamedTuple):
    text: str
    element: Element
    link_share: float


class _BlockParser(HTMLParser):
    """Builds the DOM tree without recursion, handling common malformed markup as browsers do."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("html", None, "html")]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._texts: list[str] = []
        self._holder: Element | None = None
        self._n_linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag != "br":
                self._close("p")
            while self._current.block_tag in SIBLING_TAGS.get(tag, ()):
                self._close(self._current.block_tag)
        elif tag == "a":
            self._close("a")
        if tag in VOID_TAGS:
            return
        parent, attributes = self._current, dict(attrs)
        block_tag = tag if tag in BLOCK_TAGS else parent.block_tag
        is_skipped = (
            parent.is_unread or tag in SKIPPED_TAGS or _is_hidden(tag, attributes)
        )
        zone = _classify_zone(tag, attributes)
        self._current = Element(
            tag, parent, block_tag, zone, is_skipped, parent.depth + 1
        )
        self._current.n_boxes = parent.n_boxes + (tag in CONTAINER_TAGS)
        self.elements.append(self._current)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._current.is_unread:
            return
        self._texts.append(data)
        if not data.isspace():
            self._n_linked += len(data.strip()) if self._open["a"] else 0
            if self._holder is None or self._current.depth < self._holder.depth:
                self._holder = self._current

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, since the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is unused here."""
        return j

    def end_block(self) -> None:
        if self._holder and (text := " ".join("".join(self._texts).split())):
            self.blocks.append(
                Block(text, self._holder, min(self._n_linked / len(text), 1.0))
            )
        self._texts, self._holder, self._n_linked = [], None, 0

    def _close(self, tag: str) -> None:
        n_open = self._open[tag]
        while n_open and self._open[tag] == n_open:
            self._open[self._current.tag] -= 1
            self._current = self._current.parent


def _is_hidden(tag: str, attributes: dict) -> bool:
    if not attributes or tag in ("html", "body"):
        return False
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _classify_zone(tag: str, attributes: dict) -> str | None:
    if tag in ZONE_TAGS or tag in ("html", "body", "main") or not attributes:
        return ZONE_TAGS.get(tag)
    names = " ".join(
        [attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")]
    )
    words = _NAME_WORD.findall(_MODIFIER.sub("", names))
    zones = {_ZONE_BY_KEYWORD.get(word.lower()) for word in words}
    return (
        next((zone for zone in ZONE_KEYWORDS if zone in zones), None) if zones else None
    )


def _relative_container_depth(title: Element, element: Element) -> int:
    """Return the element's container depth relative to the title, clamped to [-1, 3]."""
    return min(max(element.n_boxes - title.n_boxes, -1), 3)


class Page:
    """A page's ``blocks`` in order, with character references decoded and whitespace collapsed."""

    def __init__(self, html: str) -> None:
        parser = _BlockParser()
        parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html))
        # Flush buffered text, which may end in a character reference, but drop truncated markup.
        if not re.match("<[a-zA-Z/!?]", parser.rawdata):
            parser.close()
        parser.end_block()
        self.blocks = parser.blocks
        self._elements = parser.elements
        self._add_up()
        self._zones, self._tags = self._inherited()

    def features(self) -> list[list[str]]:
        """Extract ancestor, text and position features for each block."""
        content = [
            block for block in self.blocks if self._zones[block.element] <= {"content"}
        ]
        title = next(
            (block for block in content if block.element.block_tag == "h1"), None
        )
        marker, main_element = self._marked_part()
        roots = (main_element, self._core(content), self._around(title))
        main_tree, core_tree, title_tree = map(self._inside, roots)
        section = "before title" if title else "no title"
        block_features = []
        for block in self.blocks:
            element = block.element
            lowered = block.text.lower()
            zones, tags = self._zones[element], self._tags[element]
            if block is title or _COMMENTS_HEADING.fullmatch(lowered):
                section = "after title" if block is title else "after comments heading"
            region = f"in {marker} {element in main_tree}, furniture {not zones <= {'content'}}"
            block_features.append(
                [
                    *[f"zone {zone}" for zone in sorted(zones)],
                    *[f"ancestor {tag}" for tag in sorted(tags)],
                    f"tag {element.block_tag}",
                    f"{region}, h1 {element.block_tag == 'h1'}",
                    f"{region}, core {element in core_tree}, title {title and element in title_tree}",
                    f"marked {marker and element in main_tree}",
                    f"with title {title and element in title_tree}",
                    f"boxes below title {title and _relative_container_depth(title.element, element)}",
                    section,
                    f"length {min(len(block.text).bit_length(), 10)}",
                    f"links {round(3 * block.link_share)}",
                    f"sentence {block.text[-1] in '.!?'}",
                    f"stock phrase {len(lowered) < 300 and bool(_BOILERPLATE_PHRASE.search(lowered))}",
                ]
            )
        return block_features

    def _add_up(self) -> None:
        for text, element, link_density in self.blocks:
            element.n_chars += round(len(text) * (1 - link_density))
            element.n_blocks += 1
        for element in reversed(self._elements[1:]):
            element.parent.has_title |= element.has_title or element.tag in (
                "h1",
                "main",
            )
            if element.zone in (None, "content") or element.has_title:
                element.parent.n_chars += element.n_chars
                element.parent.n_blocks += element.n_blocks

    def _inherited(self) -> tuple[dict, dict]:
        """Return each element's zones and block tags, including those of its ancestors."""
        root, *descendants = self._elements
        zones = {root: frozenset()}
        tags = {root: frozenset()}
        for element in descendants:
            zones[element], tags[element] = zones[element.parent], tags[element.parent]
            if (
                element.zone == "content"
                or element.zone
                and not self._is_frame(element)
            ):
                zones[element] |= {element.zone}
            if element.tag in BLOCK_TAGS and element.tag not in ("html", "body"):
                tags[element] |= {element.tag}
        return zones, tags

    def _is_frame(self, element: Element) -> bool:
        """Return whether an element named like boilerplate actually wraps the page or article."""
        root = self._elements[0]
        if element.tag == "form" and not root.n_blocks:
            return True
        wraps_content = element.has_title and 2 * element.n_chars > root.n_chars
        return wraps_content and (element.zone != "header" or element.n_blocks > 2)

    def _marked_part(self) -> tuple[str | None, Element | None]:
        """Return the main content marker and its element, or ``(None, None)`` if there is none."""
        for marker in ("article", "main", "content"):
            candidates = [
                element
                for element in self._elements
                if marker in (element.tag, element.zone)
                and self._zones[element] <= {"content"}
            ]
            if candidates := [element for element in candidates if element.n_chars]:
                return marker, max(
                    candidates, key=lambda el: (el.has_title, el.n_chars)
                )
        return None, None

    def _core(self, content_blocks: list[Block]) -> Element | None:
        """Return the container whose own blocks have the most non-link text."""
        containers = {self._elements[0]: self._elements[0]}
        for element in self._elements[1:]:
            is_multi_block = element.tag in CONTAINER_TAGS and element.n_blocks > 1
            containers[element] = (
                element if is_multi_block else containers[element.parent]
            )
        n_chars = Counter()
        for text, element, link_density in content_blocks:
            n_chars[containers[element]] += len(text) * (1 - link_density)
        return max(n_chars, key=n_chars.get, default=None)

    def _around(self, title: Block | None) -> Element | None:
        """Return the innermost element containing the title and at least one other block."""
        element = title and title.element
        while element and element.n_blocks < 2:
            element = element.parent
        return element

    def _inside(self, ancestor: Element | None) -> set[Element]:
        subtree = {ancestor} - {None}
        for element in self._elements:
            if element.parent in subtree:
                subtree.add(element)
        return subtree
