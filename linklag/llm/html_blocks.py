"""Cutting raw HTML into its leaf blocks of text."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable
from typing import NamedTuple

# Only right after "=" does a quote open a value; elsewhere it is a character like any other.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+(?:>|\Z)
    | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>
    | </?[a-zA-Z][^>]*+(?:>|\Z)""",
    re.S | re.X,
)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_MAIN = re.compile(r"\bdata-main\b", re.I)
_TOKEN = re.compile(r"[a-z]+")
# Elements whose content is no text of the page.
_HIDDEN = frozenset("script style title textarea template noscript iframe svg object canvas".split())
_HIDDEN_ENDS = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in _HIDDEN}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand in a line of text; every other tag ends the block before it.
_INLINE = frozenset(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
# An opening tag of the group closes an open element of the same group.
_CLOSES = {"p": "p", "li": "li", "tr": "tr", "td": "td th", "th": "td th", "dt": "dt dd", "dd": "dt dd", "option": "option"}
_SCOPES = frozenset("article aside body div dl footer form header main nav ol section table ul blockquote".split())


class Element(NamedTuple):
    """An open element with what it takes over from those around it."""

    name: str
    traits: frozenset[str]  # of the element and all around it
    linked: bool  # inside a link
    main: bool  # labelled as main text


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    inside: Element


def leaf_blocks(page: str, traits: Callable[[str, list[str]], Iterable[str]] = lambda name, marks: ()) -> list[Block]:
    """The page's pieces of text between block-level tags, in page order, with the element they stand in.

    Character references are decoded and white space becomes single spaces.
    Comments, scripts, styles and the like are left out, also when a cut page
    never closes them. ``traits`` describes an element by its name and the
    words of its class, id and role; blocks see the traits of all elements
    around them. Elements that add none share one set, so memory grows with the
    page, however deep it nests, if ``traits`` draws on a fixed vocabulary.
    """
    blocks: list[Block] = []
    stack = [Element("", frozenset(), False, False)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, linked, stack[-1]))
        parts.clear()
        linked = 0

    def close(names: list[str], scoped: bool) -> None:
        if not any(opened[name] for name in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].name in names:
                opened.subtract(e.name for e in stack[i:])
                del stack[i:]
                return
            if scoped and stack[i].name in _SCOPES:
                return

    while at < len(page):
        found = _TAG.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text:
            parts.append(text)
            if stack[-1].linked:
                linked += len(text)
        if not found:
            break
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            finish()
        elif name == "br":
            parts.append(" ")
        if found["end"]:
            close([name], False)
        elif name in _HIDDEN:
            end = _HIDDEN_ENDS[name].search(page, at)
            at = end.end() if end else len(page)
        elif name not in _VOID:
            if name in _CLOSES:
                close(_CLOSES[name].split(), True)
            attrs, around = found["attrs"], stack[-1]
            marks = [w for m in _MARKS.findall(attrs) for w in _TOKEN.findall(m.lower())] if attrs else []
            added = around.traits.union(traits(name, marks))
            shared = around.traits if len(added) == len(around.traits) else added
            main = around.main or bool(attrs and _MAIN.search(attrs))
            stack.append(Element(name, shared, around.linked or name == "a", main))
            opened[name] += 1
    finish()
    return blocks
