"""Cuts web pages into text blocks and describes where in the document each one stands."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

BREAKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
"""Elements that begin and end a block of text."""

SILENT = frozenset("script style template noscript head title textarea select button svg iframe object canvas option".split())
"""Elements whose text is never part of an article."""

IN_HEAD = frozenset("html head title base link meta script style template noscript".split())
"""Elements that may stand in a page's head; any other one ends it, as its end tag may be missing."""

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ASIDE = frozenset("nav aside footer form dialog menu".split())

ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|login|masthead|menu|"
    r"modal|nav\w*|newsletter|notice|pagination|pager|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|"
    r"signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])"
)
STATES = re.compile(r"(?<![\w-])(?:has|no|with|without|show|hide|is)-[\w-]+|[\w-]+-(?:open|closed|visible|hidden|enabled|disabled)(?![\w-])")
"""Names that tell what a page has or does elsewhere, such as has-sidebar, and not what an element holds."""

ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story|text)(?:$|[\s_-])")


class Block(NamedTuple):
    text: str
    linked: int
    """characters inside links"""
    path: tuple[int, ...]
    """numbers of the elements around it, outermost first"""
    kind: str
    """innermost block element"""
    place: int
    """1 inside an article's element, -1 inside one for other things, 0 if no element tells"""


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, int]] = []  # tag, number, place
        self.parts: list[str] = []
        self.number = self.linked = self.silent = self.links = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            around = [element for element in self.open if element[0] in BREAKS]
            kind, _, place = around[-1] if around else ("", 0, 0)
            self.blocks.append(Block(text, self.linked, tuple(n for _, n, _ in around), kind, place))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD and any(t == "head" for t, _, _ in self.open):
            self.leave("head")
        if tag in BREAKS:
            self.end_block()
            if tag in ("p", "li", "td", "th", "tr", "dt", "dd") and any(t == tag for t, _, _ in self.open[-3:]):
                self.leave(tag)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        self.number += 1
        place = self.open[-1][2] if self.open else 0
        if tag in BREAKS and tag != "body":
            names = STATES.sub("", " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role")))
            if tag in ASIDE or tag == "header" and place != 1 or names and ASIDE_NAMES.search(names):
                place = -1
            elif tag == "main" or place == 0 and (tag == "article" or names and ARTICLE_NAMES.search(names)):
                place = 1
        self.open.append((tag, self.number, place))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def leave(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.silent -= sum(t in SILENT for t, _, _ in self.open[i:])
                self.links -= sum(t == "a" for t, _, _ in self.open[i:])
                del self.open[i:]
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BREAKS:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and not data.isspace():
            self.leave("head")
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str) -> list[Block]:
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    return page.blocks
