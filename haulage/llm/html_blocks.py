"""Cut a web page into its text blocks, in page order, with the path of tags above each."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

_ANY_TAG = r"""<!--.*?(?:-->|\Z)
      | <(?P<end>/?)(?P<name>[a-z][\w:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
      | </?[a-z!?][^>]*>"""
#: Elements without text of the page. Like browsers, read one that is never closed to the page's end.
_TAG = re.compile(
    r"""<(script|style|noscript|template|title|textarea|select|iframe)(?=[\s/>])[^>]*>
        .*?(?:</\1(?=[\s/>])[^>]*>|\Z)
      | """ + _ANY_TAG, re.X | re.S | re.I)
_SVG_TAG = re.compile(_ANY_TAG, re.X | re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a following one of the same name, or any block for a paragraph, closes.
_CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
#: HTML elements that end an svg that is still open, and the svg elements that may hold them.
_ENDS_SVG = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img "
                      "li listing menu meta nobr ol p pre ruby s small span strike strong sub sup table tt u ul "
                      "var".split())
_HOLDS_HTML = frozenset(("foreignobject", "desc", "title"))


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int


def _named(name: str, attributes: str) -> str:
    words = [w for m in _NAMED.finditer(attributes) for w in _WORD.findall("".join(filter(None, m.groups())).lower())]
    return " ".join([name, *dict.fromkeys(words)])


def _end_of_svg(page: str, start: int, around: list[str]) -> int:
    """Where the svg ends whose start tag ends at ``start``: after its end tag, or else before the
    first tag that belongs to the HTML ``around`` it."""
    inside = ["svg"]
    for tag in _SVG_TAG.finditer(page, start):
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if tag["end"]:
            if name in inside:
                del inside[len(inside) - 1 - inside[::-1].index(name):]
                if not inside:
                    return tag.end()
            elif name in around:
                return tag.start()
        elif name in _ENDS_SVG and _HOLDS_HTML.isdisjoint(inside):
            return tag.start()
        elif name not in VOID and not tag["attributes"].endswith("/"):
            inside.append(name)
    return len(page)


def blocks(page: str) -> list[Block]:
    """The page's non-empty blocks. Inline markup and line breaks do not end a block; character
    references are decoded and white space becomes single spaces. ``linked`` counts the
    characters inside links."""
    found: list[Block] = []
    names: list[str] = []
    path: list[str] = []
    parts: list[str] = []
    linked = links = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            inner = [p for n, p in zip(names, path) if n not in INLINE]
            found.append(Block(tuple(inner), text, linked))
        parts.clear()
        linked = 0

    while tag := _TAG.search(page, at):
        if tag.start() > at:
            parts.append(page[at: tag.start()])
            linked += links and tag.start() - at
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "svg":
            if not tag["end"] and not tag["attributes"].endswith("/"):
                at = _end_of_svg(page, at, names)
            continue
        if name in VOID:
            parts.append(" ")
            if name == "hr":
                close()
            continue
        if name not in INLINE:
            close()
        if tag["end"]:
            if name in names:
                keep = len(names) - 1 - names[::-1].index(name)
                del names[keep:], path[keep:]
        else:
            if name not in INLINE:
                keep = len(names)
                while keep and names[keep - 1] in INLINE:
                    keep -= 1
                if keep and names[keep - 1] in _CLOSED_BY_NEXT and names[keep - 1] in (name, "p"):
                    del names[keep - 1:], path[keep - 1:]
            names.append(name)
            path.append(_named(name, tag["attributes"]))
        links = "a" in names
    parts.append(page[at:])
    close()
    return found
