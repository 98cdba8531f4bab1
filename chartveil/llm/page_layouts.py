"""Synthetic labelled pages in common site layouts, for training without manual labels.

A page marks its sections with HTML5 tags, with class names, or not at all. The flat style uses
class names for everything but the article. Articles range from one line to many screens and may be
shorter than their comments, so that no single feature determines a block's label.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from html import escape

from chartveil.llm.html_blocks import ZONE_TAGS, ZONE_KEYWORDS

STYLES = ("flat", *("tags", "classes", "bare") * 3)
TABLE_GRID = "<table><tr><td>{}<tr><td>{}<td>{}<tr><td>{}</table>"

BOILERPLATE_PHRASES = {
    "notice": ("We use cookies.", "Read our privacy policy.", "Subscribe to go on."),
    "advert": ("Advertisement", "Sponsored:"),
    "form": ("Sign up", "Log in", "Subscribe"),
    "footer": ("©", "All rights reserved.", "Powered by"),
    "extras": ("Share this:", "Read more:"),
}

_TAG_BY_ZONE = {zone: tag for tag, zone in reversed(ZONE_TAGS.items())}


def generate_page(seed: int, words: Sequence[str]) -> tuple[str, str]:
    """Generate a page from the vocabulary ``words`` and return its HTML and main text."""
    generator = _PageGenerator(random.Random(seed), words)
    return generator.page(), "\n".join(generator.main_lines)


class _PageGenerator:
    def __init__(self, rng: random.Random, words: Sequence[str]) -> None:
        self._chance, self._words = rng, words
        self._style = rng.choice(STYLES)
        self.main_lines: list[str] = []

    def page(self) -> str:
        before = self._some(0.6, self._notice, self._header, self._menu, self._advert)
        article = self._article()
        after = self._some(0.4, self._extras, self._advert, self._comments, self._form)
        after += self._some(0.2, self._teasers)
        columns = [self._main(article + after), self._some(0.5, self._sidebar)]
        self._chance.shuffle(columns)
        grid = TABLE_GRID if self._maybe(0.1) else "{}{}{}{}"
        body = grid.format(before, *columns, self._some(0.8, self._footer))
        body += self._some(0.2, self._notice)
        wrapper = self._chance.choice(
            ["{}", "{}", '<div id="page">{}</div>', "<form>{}</form>"]
        )
        return f"<html><body>{wrapper.format(body)}</body></html>"

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._maybe(probability))

    def _several(self, max_count: int, builder) -> str:
        return "".join(builder() for _ in range(self._chance.randint(1, max_count)))

    def _text(self, max_words: int, full_stop_prob: float = 0.8) -> str:
        n_words = round(max_words ** self._chance.triangular(0, 1, 0.8))
        return " ".join(
            self._chance.choices(self._words, k=n_words)
        ) + "." * self._maybe(full_stop_prob)

    def _prose(self, max_words: int, zone: str = "") -> str:
        phrase = (
            self._chance.choice(BOILERPLATE_PHRASES.get(zone, [""]))
            if self._maybe(0.5)
            else ""
        )
        text = escape(f"{phrase} {self._text(max_words)}")
        return f"<p>{text}</p>" if self._maybe(0.6) else text

    def _label(self, tag: str, max_words: int = 4) -> str:
        return f"<{tag}>{escape(self._text(max_words, 0.1))}</{tag}>"

    def _links(self, max_words: int = 3) -> str:
        if self._maybe(0.4):
            return f"<div>{self._several(7, lambda: self._label('a', max_words) + ' | ')}</div>"
        items = self._several(7, lambda: f"<li>{self._label('a', max_words)}</li>")
        return f"<ul>{items}</ul>"

    def _box(self, zone: str, inner: str) -> str:
        if self._style == "tags" and zone in _TAG_BY_ZONE and self._maybe(0.8):
            return f"<{_TAG_BY_ZONE[zone]}>{inner}</{_TAG_BY_ZONE[zone]}>"
        if self._style == "bare" or self._style != "flat" and self._maybe(0.25):
            return f"<div>{inner}</div>"
        return self._named(zone, inner)

    def _named(self, zone: str, inner: str) -> str:
        tag = self._chance.choice(["div", "div", "section"])
        return f'<{tag} class="{self._chance.choice(ZONE_KEYWORDS[zone].split())}">{inner}</{tag}>'

    def _main(self, inner: str) -> str:
        if self._style == "bare" or self._maybe(0.6):
            return f"<div>{inner}</div>" if self._maybe(0.5) else inner
        return (
            f"<main>{inner}</main>"
            if self._style == "tags"
            else self._named("content", inner)
        )

    def _article(self) -> str:
        parts = [self._line("h1", 14, 0.3)] if self._maybe(0.85) else []
        if self._style != "bare" and self._maybe(0.2):
            parts = [self._box("header", "".join(parts))]
        tag = self._chance.choice(["p", "p", "p", "p", "div", "br"])
        section = self._chance.choice(
            ["{}"] * 4 + ["<div>{}</div>", "<section>{}</section>"]
        )
        for _ in range(round(5 ** self._chance.random())):
            parts.append(section.format(self._several(5, lambda: self._paragraph(tag))))
            parts.append(self._some(0.2, self._interruption))
        if self._style == "tags":
            wrapper_tag = "article" if self._maybe(0.8) else "main"
            return f"<{wrapper_tag}>{''.join(parts)}</{wrapper_tag}>"
        return (
            "".join(parts)
            if self._style == "flat"
            else self._box("content", "".join(parts))
        )

    def _paragraph(self, tag: str) -> str:
        return self._line(tag, 150) if self._maybe(0.85) else self._structure()

    def _interruption(self) -> str:
        if self._style == "bare":
            return self._links(10)
        zone = self._chance.choice([*BOILERPLATE_PHRASES, "sidebar", "comments"])
        return self._named(zone, self._several(3, lambda: self._prose(60, zone)))

    def _line(self, tag: str, max_words: int, full_stop_prob: float = 0.8) -> str:
        """Return an article block, occasionally containing a link or a boilerplate phrase."""
        words = self._text(max_words, full_stop_prob).split(" ")
        if self._maybe(0.02):
            words.append(self._chance.choice(BOILERPLATE_PHRASES["footer"]))
        self.main_lines.append(" ".join(words))
        n_linked = self._chance.randrange(len(words)) if self._maybe(0.15) else 0
        inner = f"<a>{escape(' '.join(words[:n_linked]))}</a> {escape(' '.join(words[n_linked:]))}"
        return f"{inner}<br>" if tag == "br" else f"<{tag}>{inner}</{tag}>"

    def _structure(self) -> str:
        tag = self._chance.choice(
            "h2 h2 h3 h4 pre blockquote ul ol dl table figure".split()
        )
        child = {
            "ul": "li",
            "ol": "li",
            "dl": "dd",
            "table": "td",
            "figure": "figcaption",
        }.get(tag)
        if child:
            return (
                f"<{tag}>{self._several(5, lambda: self._line(child, 20, 0.4))}</{tag}>"
            )
        return self._line(tag, 8, 0.1) if tag.startswith("h") else self._line(tag, 60)

    def _notice(self) -> str:
        return self._box("notice", self._prose(50, "notice"))

    def _header(self) -> str:
        site_name = self._label(
            "h1" if self._style != "bare" and self._maybe(0.3) else "div"
        )
        return self._box(
            "header", site_name + self._some(0.5, lambda: self._prose(20), self._menu)
        )

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _advert(self) -> str:
        return self._box("advert", self._prose(40, "advert"))

    def _extras(self) -> str:
        return self._box("extras", self._prose(6, "extras") + self._links())

    def _form(self) -> str:
        return f"<form>{self._prose(20, 'form')}{self._label('label')}<input></form>"

    def _sidebar(self) -> str:
        def build_widget() -> str:
            return self._label("h3") + (
                self._links(10) if self._maybe(0.6) else self._prose(70)
            )

        return self._box("sidebar", self._several(3, build_widget))

    def _comments(self) -> str:
        tag = self._chance.choice(
            ["div", "li", "article" if self._style == "tags" else "div"]
        )
        has_author = self._maybe(0.7)

        def build_comment() -> str:
            return (
                f"<{tag}>{self._label('div', 3) * has_author}{self._prose(100)}</{tag}>"
            )

        heading = self._chance.choice(
            ["", "<h2>Comments</h2>", "<h3>12 responses</h3>"]
        )
        return self._box("comments", heading + self._several(8, build_comment))

    def _teasers(self) -> str:
        tag = "article" if self._style == "tags" else "div"

        def build_teaser() -> str:
            return f"<{tag}><h3>{self._label('a', 10)}</h3>{self._prose(30)}</{tag}>"

        return f"<div>{self._several(4, build_teaser)}</div>"

    def _footer(self) -> str:
        return self._box(
            "footer", self._some(0.5, self._links) + self._prose(40, "footer")
        )
