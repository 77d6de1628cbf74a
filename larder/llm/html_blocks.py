"""Cutting web pages into blocks of text, each with the path of elements that hold it."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Elements that end a line of text.  All others are part of the text around them.
BLOCK_ELEMENTS = frozenset("""
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav
    noscript ol option p pre section select summary table tbody td tfoot th thead tr ul
""".split())
# Elements that a following one of the same name ends, closed or not.
_ENDED_BY_NEXT = frozenset("dd dt li option p td th tr".split())
_EMPTY = frozenset("hr".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <svg(?=[\s/])(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>
      | <(script|style|title|textarea|iframe|svg|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*+)>
      | <[!?/a-z][^>]*+(?:>|\Z)""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PARTS = re.compile(r"[a-z]+|[^\W\da-z_]+")


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    link_chars: int


def _element(tag: str, attributes: str) -> tuple[str, ...]:
    """An element's name and the words of its class, id and role."""
    if not attributes:
        return (tag,)
    named = " ".join("".join(m) for m in _NAMES.findall(attributes))
    return (tag, *("." + part for part in _NAME_PARTS.findall(named.lower())))


def blocks(page: str) -> list[Block]:
    """Blocks with text in page order; scripts, styles, titles and comments have none."""
    found: list[Block] = []
    open_elements: list[tuple[str, ...]] = []
    parts: list[str] = []
    at = link_chars = 0
    in_link = False

    def end_block() -> None:
        nonlocal link_chars
        if parts:
            text = "".join(parts)
            text = " ".join((unescape(text) if "&" in text else text).split())
            if text:
                found.append(Block(text, tuple(x for e in open_elements for x in e), link_chars))
            parts.clear()
        link_chars = 0

    for mark in _MARKUP.finditer(page):
        if mark.start() > at:
            parts.append(page[at : mark.start()])
            link_chars += in_link * (mark.start() - at)
        at = mark.end()
        tag = mark[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in BLOCK_ELEMENTS:
            end_block()
            if mark[2]:
                for depth in range(len(open_elements) - 1, -1, -1):
                    if open_elements[depth][0] == tag:
                        del open_elements[depth:]
                        break
            elif tag not in _EMPTY:
                if open_elements and (open_elements[-1][0] == "p" or open_elements[-1][0] == tag in _ENDED_BY_NEXT):
                    open_elements.pop()
                open_elements.append(_element(tag, mark[4]))
        elif tag == "a":
            in_link = not mark[2]
        elif tag == "br":
            parts.append(" ")
    parts.append(page[at:])
    end_block()
    return found
