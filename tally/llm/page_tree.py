"""The tree of block elements and text runs of an HTML page, built in one pass over its text."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# Elements that start a new block of text; all others run on inside the block around them.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td
tfoot th thead tr ul""".split())
# Elements whose text is never shown as page text.
SILENT = frozenset("""audio button canvas datalist head iframe math noembed noframes noscript object script
select style svg template textarea title video""".split())
# Those whose text goes on to their end tag whatever it holds; without one, to the end of the page.
RAW = frozenset("iframe noembed noframes noscript script style textarea title".split())
# Starting one of these ends an open one of the same set, up to the nearest enclosing container.
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_CONTAINERS = frozenset("article aside body dl footer form header html main menu nav ol section table ul".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|<[!?][^>]*+>""", re.S)
_NAMED = re.compile(r"""(?i)(?<![\w-])(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


class Node(NamedTuple):
    """An element with its `words` (tag, and parts of class, id and role), or a run of text in one."""

    parent: int
    words: tuple[str, ...]
    text: str | None = None
    linked: int = 0


def _words(tag: str, attributes: str) -> tuple[str, ...]:
    found = {f"<{tag}>"}
    for name, *values in _NAMED.findall(attributes) if "=" in attributes or "hidden" in attributes else ():
        value = "".join(values)
        if name.lower().endswith("hidden"):
            if value.lower() != "false":
                found.add("hidden")
        else:
            found.update(part.lower().removesuffix("s") for part in _PART.findall(value) if len(part) > 1)
    return tuple(sorted(found)) if len(found) > 1 else (f"<{tag}>", f"<{tag}>unnamed")


def _silent_end(page: str, name: str, at: int) -> int:
    """Where a silent element that started before `at` ends; `at` itself if it was never closed.

    A button or the like that starts again before its end tag was left open, as they don't nest.
    """
    if name == "head" or name in RAW:
        end = re.compile(rf"</{name}\b[^>]*>" + (r"|(?=<body\b)" if name == "head" else ""), re.I).search(page, at)
        return end.end() if end else at if name == "head" else len(page)
    depth = 1
    for tag in re.compile(rf"<(/?){name}\b[^>]*>", re.I).finditer(page, at):
        depth += -1 if tag[1] else 1
        if not depth:
            return tag.end()
        if name in ("audio", "button", "datalist", "select", "video"):
            break
    return at


def page_tree(page: str) -> list[Node]:
    """Nodes in page order, parents first. The first node is the page itself.

    Broken markup is read leniently: end tags without a start are skipped, open elements end with
    the page. White space is one blank, also for line breaks; runs of blanks alone are left out.
    """
    nodes, path, pieces, linked, links = [Node(-1, ("<page>",))], [(0, "page")], [], 0, 0

    def end_run() -> None:
        nonlocal pieces, linked
        if pieces and (text := " ".join("".join(pieces).split())):
            nodes.append(Node(path[-1][0], (), text, linked))
        pieces, linked = [], 0

    def close(names: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        for depth in range(len(path) - 1, 0, -1):
            if path[depth][1] in names:
                del path[depth:]
                return
            if path[depth][1] in within:
                return

    at = 0
    while True:
        tag = _TAG.search(page, at)
        piece = page[at : tag.start() if tag else len(page)]
        if piece:
            piece = html.unescape(piece) if "&" in piece else piece
            pieces.append(piece)
            linked += len(piece) if links else 0
        if not tag:
            end_run()
            return nodes
        at = tag.end()
        if not tag[2]:
            continue
        name, ends = tag[2].lower(), bool(tag[1])
        if name in SILENT:
            if not ends and not tag[3].endswith("/"):
                at = _silent_end(page, name, at)
        elif name == "a":
            links = 0 if ends else 1
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCKS:
            end_run()
            if ends:
                close((name,))
                continue
            close(("p",), _CONTAINERS)
            if name in _SIBLINGS:
                close(_SIBLINGS[name], _CONTAINERS - {"table"} if name == "tr" else _CONTAINERS)
            nodes.append(Node(path[-1][0], _words(name, tag[3])))
            if name != "hr":
                path.append((len(nodes) - 1, name))
