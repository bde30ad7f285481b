"""Labelled pages to train the content model on: common page layouts with invented text.

Regions carry a ``data-label``: `main` for the article and `rest` for everything around and
inside it that isn't part of it. The names are those that site templates commonly give regions.
"""

from __future__ import annotations

import random
import re

# (tags, names for class or id) of regions that hold the article.
MAIN = ((("article", "main", "div", "section"),
         ("", "article", "content", "main-content", "post", "entry-content", "story", "article-body", "post-body", "body-text", "page-content", "text")),)
# (tags, names, inner form) of regions that don't belong to it.
REST = (
    (("nav", "div", "ul"), ("", "nav", "menu", "main-menu", "navbar", "navigation", "breadcrumb", "topbar", "toc", "pagination"), "links"),
    (("header", "div"), ("", "header", "site-header", "masthead", "branding", "logo", "top-header"), "short"),
    (("footer", "div"), ("", "footer", "site-footer", "copyright", "legal", "bottom", "credits"), "short"),
    (("aside", "div", "section"), ("", "sidebar", "widget", "related", "related-posts", "recommended", "popular", "more-stories", "trending"), "links"),
    (("div", "aside", "section", "p"), ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "ad-slot", "promotion"), "text"),
    (("div", "section", "aside"), ("cookie-notice", "cookie-banner", "notice", "alert", "consent", "gdpr", "popup", "modal", "overlay", "disclaimer", "paywall"), "text"),
    (("div", "section", "ol", "ul", "article"), ("comments", "comment-list", "comment", "discussion", "replies", "respond", "disqus", "reader-comments", "feedback"), "text"),
    (("form", "div"), ("", "search", "newsletter", "subscribe", "login", "signup", "contact-form", "subscription"), "short"),
    (("div", "ul"), ("share", "social", "share-buttons", "follow", "tags", "byline-tools", "toolbar", "author-bio"), "links"),
)
WRAPPERS = ("", "wrapper", "container", "page", "row", "site", "layout", "outer", "inner", "col", "grid")


def _text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abdeilnorst", k=rng.randint(2, 9))) for _ in range(words)).capitalize() + "."


def _named(rng: random.Random, tags: tuple[str, ...], names: tuple[str, ...], label: str, body: str) -> str:
    tag, name = rng.choice(tags), rng.choice(names)
    if tag in ("div", "section", "ul", "p") and not name:
        name = rng.choice([n for n in names if n] or [""])
    if tag == "p":
        body = re.sub("<[^>]*>", " ", body)
    attribute = f' {rng.choice(("class", "id"))}="{name}"' if name else ""
    return f'<{tag}{attribute} data-label="{label}">{body}</{tag}>'


def _rest(rng: random.Random, kinds: tuple = REST) -> str:
    tags, names, form = rng.choice(kinds)
    if form == "links":
        body = "".join(f'<li><a href="#">{_text(rng, rng.randint(1, 4))}</a></li>' for _ in range(rng.randint(2, 8)))
        body = body if rng.random() < 0.4 else f"<ul>{body}</ul>"
    elif form == "short":
        body = f"<p>{_text(rng, rng.randint(1, 8))}</p>" if rng.random() < 0.5 else _text(rng, rng.randint(1, 8))
    else:
        body = "".join(f"<p>{_text(rng, rng.randint(3, 40))}</p>" for _ in range(rng.randint(1, 3)))
        body = body if rng.random() < 0.6 else _text(rng, rng.randint(3, 30))
    return _named(rng, tags, names, "rest", body)


def labelled_pages(count: int, seed: int = 1) -> list[str]:
    """`count` pages with labelled regions; the same for the same seed."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        blocks = [f"<h1>{_text(rng, rng.randint(1, 9))}</h1>"]
        for _ in range(rng.randint(1, 12)):
            words = rng.choice((2, 8, 30, 80))
            blocks.append(rng.choice((f"<p>{_text(rng, words)}</p>",) * 8 + (
                f"<h2>{_text(rng, 4)}</h2>", f"<blockquote>{_text(rng, words)}</blockquote>", f"<div>{_text(rng, words)}</div>",
                f"<ul><li>{_text(rng, words)}</li><li>{_text(rng, 5)}</li></ul>", f"<pre>{_text(rng, words)}</pre>",
                f"<table><tr><td>{_text(rng, 3)}</td><td>{_text(rng, 3)}</td></tr></table>", f"<section><p>{_text(rng, words)}</p></section>")))
        for _ in range(rng.choice((0, 0, 1, 2))):
            blocks.insert(rng.randint(1, len(blocks)), _rest(rng, REST[3:]))
        main = _named(rng, *MAIN[0], "main", "".join(blocks))
        if rng.random() < 0.15:  # an article without an element of its own
            main = "".join(b if "data-label" in b[: b.index(">")] else b.replace(">", ' data-label="main">', 1) for b in blocks)
        parts = [_rest(rng) for _ in range(rng.randint(1, 4))] + [main] + [_rest(rng) for _ in range(rng.randint(1, 4))]
        for _ in range(rng.randint(0, 2)):
            first, last = sorted((rng.randint(0, len(parts) - 1), rng.randint(1, len(parts))))
            name = rng.choice(WRAPPERS)
            inner = "".join(parts[first:last])
            parts[first:last] = [f'<div class="{name}">{inner}</div>' if name else f"<div>{inner}</div>"]
        pages.append(f"<html><head><title>{_text(rng, 3)}</title></head><body>{''.join(parts)}</body></html>")
    return pages
