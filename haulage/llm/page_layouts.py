"""Practice pages for the block labeller: common page layouts filled with sampled words."""

from __future__ import annotations

import random

from haulage.llm.html_blocks import Block, blocks

#: Openings of elements that hold the article.
ARTICLE = ('<article>', '<main>', '<main><article>', '<div class="content">', '<div id="content"><div class="post">',
           '<div class="entry-content">', '<section class="article-body">', '<div class="story">',
           '<div id="main"><article class="post">', '<div role="main">', '<div class="text">')
#: Openings of elements around an article that hold something else.
MENUS = ('<nav>', '<div class="menu">', '<header><nav>', '<div id="navigation">', '<ul class="breadcrumb">',
         '<div class="navbar">')
ASIDES = ('<aside>', '<div class="sidebar">', '<div class="related">', '<section class="widget">',
          '<div class="share">', '<div id="sidebar">', '<div class="recommended">')
NOTICES = ('<div class="ad">', '<div class="advert">', '<div class="cookie-notice">', '<div class="banner">',
           '<div id="consent">', '<div class="promo">', '<div class="sponsored">', '<div class="notice">',
           '<form>', '<form class="newsletter">', '<div class="subscribe">', '<div class="popup">')
HEADERS = ('<header>', '<div id="header">', '<div class="site-header">', '<div class="masthead">')
FOOTERS = ('<footer>', '<div id="footer">', '<div class="footer">', '<div class="copyright">')
COMMENTS = ('<section class="comments">', '<div id="comments">', '<div class="comment-list">',
            '<ol class="comments">', '<div class="replies">')
_MARK = "￼"


def _closed(openings: str, inner: str) -> str:
    names = [part.split()[0].strip("<>") for part in openings.split("<")[1:]]
    return openings + inner + "".join(f"</{name}>" for name in reversed(names))


class Layouts:
    def __init__(self, words: list[str], seed: int = 1):
        self._words, self._random = words or ["text"], random.Random(seed)

    def _text(self, low: int, high: int) -> str:
        chosen = " ".join(self._random.choices(self._words, k=self._random.randint(low, high)))
        return chosen + self._random.choice((".", ".", "", "?"))

    def _links(self) -> str:
        return "<ul>" + "".join(f'<li><a href="/">{self._text(1, 3)}</a></li>'
                                for _ in range(self._random.randint(1, 7))) + "</ul>"

    def _other(self, openings: tuple[str, ...]) -> str:
        pick = self._random.random()
        inner = (self._links() if pick < 0.35 or openings is MENUS else self._text(1, 25) if pick < 0.7
                 else "".join(f"<p>{self._text(3, 40)}</p>" for _ in range(self._random.randint(1, 4))))
        return _closed(self._random.choice(openings), inner)

    def _article(self) -> str:
        parts = [f"<h1>{_MARK}{self._text(2, 12)}</h1>"] * (self._random.random() < 0.9)
        longest, text = self._random.choice((3, 20, 90)), ""
        for _ in range(self._random.choice((1, 1, 2, 4, 7, 12, 30))):
            if not text or self._random.random() < 0.9:
                text = _MARK + self._text(1, longest)
            pick = self._random.random()
            parts.append(f"<p>{text}</p>" if pick < 0.6 else f"<p><b>{text}<br>" if pick < 0.75
                         else f"<h2>{text}</h2>" if pick < 0.8 else f"<blockquote>{text}</blockquote>"
                         if pick < 0.84 else f"<ul><li>{text}</li><li>{_MARK}{self._text(1, 9)}</li></ul>"
                         if pick < 0.9 else f"<div>{text}</div>" if pick < 0.95
                         else self._other(self._random.choice((NOTICES, ASIDES))))
        return _closed(self._random.choice(ARTICLE), "".join(parts))

    def page(self) -> tuple[list[Block], list[bool]]:
        """The blocks of a new page and whether each belongs to the article."""
        chance = self._random.random
        around = [self._other(kind) for kind, share in ((HEADERS, .4), (MENUS, .8), (NOTICES, .6), (ASIDES, .2))
                  if chance() < share]
        below = [self._other(kind) for kind, share in ((ASIDES, .3), (COMMENTS, .35), (NOTICES, .2), (FOOTERS, .85))
                 if chance() < share]
        found = blocks(f"<html><body>{''.join(around)}{self._article()}{''.join(below)}</body></html>")
        return ([b._replace(text=b.text.replace(_MARK, "") or ".") for b in found],
                [_MARK in b.text for b in found])
