"""Labelled web pages to train the main-text model on.

The pages are made up from common layouts: their words are random letters, and
elements that hold main text carry the attribute ``data-main``. Pages labelled
by hand in the same way can be added to them or take their place.
"""

from __future__ import annotations

import random

# How the main text is wrapped, from the outside in; "" stands for no element.
_WRAPPERS = (
    "<article>", "<main><article>", "<main>", '<div class="content">', '<div id="main-content"><article class="post">',
    '<div class="article-body">', '<section class="story">', '<div class="entry-content post-text">', "<div>", "",
)
_FURNITURE = {
    # name: (layouts, where they stand: before, after or inside the main text)
    "menu": ('<nav><ul>{links}</ul></nav>', '<div class="menu"><ul>{links}</ul></div>', '<ul id="navigation">{links}</ul>',
             '<div role="navigation">{inline}</div>', '<div class="breadcrumb">{inline}</div>'),
    "header": ('<header><h1>{short}</h1><p>{sentence}</p></header>', '<header>{short}</header>',
               '<div id="header"><a href="/">{short}</a><p>{sentence}</p></div>', '<div class="masthead">{short}</div>'),
    "footer": ('<footer>&copy; {short} &middot; {sentence}</footer>', '<footer><p>{text}</p><ul>{links}</ul></footer>',
               '<div id="footer"><p>&copy; 2019 {short}. {sentence}</p></div>', '<div class="site-footer">{sentence}</div>'),
    "sidebar": ('<aside><h3>{short}</h3><ul>{links}</ul></aside>', '<aside><p>{text}</p></aside>',
                '<div class="sidebar"><h2>{short}</h2><p>{text}</p></div>', '<div id="sidebar" class="widget">{sentence}</div>',
                '<div class="related"><h3>{short}</h3><ul>{links}</ul></div>'),
    "notice": ('<div class="cookie-notice"><p>{sentence}</p><button>{word}</button></div>', '<div class="notice">{text}</div>',
               '<div id="cookie-banner">{sentence}</div>', '<div role="alert">{sentence}</div>',
               '<div class="consent banner"><p>{text}</p></div>', '<div class="disclaimer"><p>{text}</p></div>'),
    "advert": ('<div class="ad">{sentence}</div>', '<div class="advert"><p>{text}</p></div>', '<div class="ads">{sentence}</div>',
               '<div id="sponsored"><a href="/x">{sentence}</a></div>', '<div class="promo"><h3>{short}</h3><p>{sentence}</p></div>',
               '<section class="advertisement">{text}</section>'),
    "form": ('<form><label>{short}</label><input name="q"><button>{word}</button></form>',
             '<form class="newsletter"><p>{sentence}</p><input><button>{word}</button></form>',
             '<div class="subscribe"><p>{sentence}</p></div>', '<form action="/login"><p>{text}</p><select><option>{word}</select></form>'),
    "comments": ('<section class="comments"><h2>{short}</h2><div class="comment"><p>{text}</p></div><div class="comment"><p>{sentence}</p></div></section>',
                 '<div id="comments"><p>{text}</p><p>{text}</p></div>', '<ul class="comment-list"><li><p>{text}</p></li><li>{sentence}</li></ul>',
                 '<article class="comment"><p>{text}</p></article>', '<div class="replies"><p>{text}</p></div>'),
    "share": ('<div class="share">{inline}</div>', '<div class="social">{inline}</div>', '<div class="tags">{inline}</div>'),
}
# Names that sites give to such elements.
MARKS = {
    "menu": "nav navbar menubar topnav toolbar breadcrumbs pagination",
    "header": "header topbar site-header branding masthead",
    "footer": "footer bottom copyright colophon legal",
    "sidebar": "sidebar side-bar rail widget recommended popular trending more-stories",
    "notice": "cookie cookies gdpr notice notification warning popup modal overlay paywall",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner-ad",
    "form": "form search login signup newsletter subscribe subscription contact",
    "comments": "comment comments reader-comments discussion responses replies reviews feedback disqus",
    "share": "share sharing social tags byline meta author-bio",
}
_MARKED = ('<div class="{mark}"><p>{text}</p></div>', '<div id="{mark}">{sentence}</div>', '<section class="{mark}"><h3>{short}</h3><p>{text}</p></section>')
_BEFORE = ("header", "menu", "notice", "advert", "form", "sidebar", "share")
_INSIDE = ("advert", "share", "sidebar", "comments", "form", "notice")
_AFTER = ("comments", "sidebar", "advert", "form", "share", "notice", "menu")


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvwyzéäñ", k=rng.randint(1, 9))) for _ in range(n))


def _sentence(rng: random.Random, most: int = 14) -> str:
    return _words(rng, rng.randint(1, most)).capitalize() + "."


def _furniture(rng: random.Random, name: str) -> str:
    links = [f'<a href="/{_words(rng, 1)}">{_words(rng, rng.randint(1, 3))}</a>' for _ in range(rng.randint(2, 7))]
    return rng.choice((*_FURNITURE[name], *_MARKED)).format(
        mark=rng.choice(MARKS[name].split()),
        links="".join(f"<li>{a}</li>" for a in links),
        inline=" ".join(links),
        word=_words(rng, 1),
        short=_words(rng, rng.randint(1, 4)),
        sentence=_sentence(rng),
        text=" ".join(_sentence(rng) for _ in range(rng.randint(1, 6))),
    )


def _main_block(rng: random.Random) -> str:
    text = " ".join(_sentence(rng, 25) for _ in range(rng.choice((1, 1, 2, 4, 8, 20))))
    kind = rng.random()
    if kind < 0.72:
        return f"<p data-main>{text}</p>"
    if kind < 0.78:
        return f"<h2 data-main>{_words(rng, rng.randint(1, 6))}</h2>"
    if kind < 0.84:
        return "<ul data-main>" + "".join(f"<li>{_sentence(rng)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>"
    if kind < 0.9:
        return f"<blockquote data-main><p>{text}</p></blockquote>"
    if kind < 0.95:
        return f'<p data-main>{_sentence(rng)} <a href="/x">{_words(rng, 3)}</a> {text}</p>'
    return f"<table data-main><tr><td>{_words(rng, 2)}</td><td>{_sentence(rng)}</td></tr></table>"


def labelled_pages(pages: int, seed: int = 5) -> list[str]:
    """``pages`` made-up pages in which ``data-main`` marks the main text."""
    rng = random.Random(seed)
    made = []
    for _ in range(pages):
        wrapper = rng.choice(_WRAPPERS)
        names = [part.split()[0].strip("<>") for part in wrapper.replace("><", ">|<").split("|") if part]
        inner = [f"<h1 data-main>{_words(rng, rng.randint(2, 12))}</h1>"] if rng.random() < 0.8 else []
        inner += [_main_block(rng) for _ in range(rng.choice((1, 2, 4, 8, 14)))]
        for name in rng.sample(_INSIDE, rng.choice((0, 0, 0, 1, 2))):
            inner.insert(rng.randint(1, len(inner)), _furniture(rng, name))
        before = [_furniture(rng, name) for name in _BEFORE if rng.random() < 0.45]
        after = [_furniture(rng, name) for name in _AFTER if rng.random() < 0.35]
        after += [_furniture(rng, "footer")] if rng.random() < 0.8 else []
        body = "".join([*before, wrapper, *inner, *(f"</{n}>" for n in reversed(names)), *after])
        made.append(f"<!DOCTYPE html><html><head><title>{_words(rng, 3)}</title></head><body>{body}</body></html>")
    return made
