"""Extract the main text of HTML pages with a tree-structured graphical model.

Every block element and every run of text of a page is a node in one of three states: part of the
article, part of the rest, or a frame around both. A node's state depends on its parent's, and its
tag, names, length and share of links depend on its state. Messages passed up and then down the
tree give each run's exact probability of belonging to the article. All tables of the model are
smoothed counts from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.labelled_layouts import labelled_pages
from tally.llm.page_tree import Node, page_tree
from tally.workspace import ship_package

MAIN, REST, FRAME = range(3)
# The steps from a parent's state to its child's that occur: nothing inside the rest is article.
STEPS = ((MAIN, MAIN), (MAIN, REST), (REST, REST), (FRAME, MAIN), (FRAME, REST), (FRAME, FRAME))
# Weight of the clues of nodes that only carry on their parent's state: siblings look alike, so
# they would be counted as many times as there are siblings.
SAME_STATE_WEIGHT = 0.5


def _clues(node: Node) -> tuple[str, ...]:
    """What is seen of a node: an element's words, or the length and link share of a text run."""
    if node.text is None:
        return node.words
    return f"length {min(7, len(node.text).bit_length())}", f"links {round(2 * node.linked / max(1, len(node.text)))}"


class ContentModel:
    """P(state | parent's state), and how much likelier each clue is at a step than overall."""

    def __init__(self, pages: Iterable[str]) -> None:
        steps, clues = Counter(), Counter()
        for page in pages:
            states: list[int] = []
            nodes = page_tree(re.sub(r'data-label="(\w+)"', r'role="label\1"', page))
            for node in nodes:
                above = states[node.parent] if states else FRAME
                states.append(MAIN if "labelmain" in node.words else REST if "labelrest" in node.words else above)
                step = (above, states[-1])
                steps[step, node.text is None] += 1
                clues.update((clue, step) for clue in _clues(node) if clue not in ("labelmain", "labelrest"))
        self.steps = {element: [(steps[step, element] + 0.01) / (sum(steps[(step[0], s), element] for s in range(3)) + 0.03)
                                for step in STEPS] for element in (True, False)}
        nodes_of = {element: sum(n for (_, e), n in steps.items() if e == element) for element in (True, False)}
        self.clues: dict[str, list[float]] = {}
        for clue in {c for c, _ in clues}:
            element = " " not in clue
            overall = sum(clues[clue, step] for step in STEPS) / nodes_of[element]
            self.clues[clue] = [(clues[clue, step] + overall) / (steps[step, element] + 1) / overall for step in STEPS]
        self.seen: dict[tuple[str, ...], list[float]] = {}

    def _potential(self, node: Node) -> list[float]:
        """Chance of each step into a node together with its clues, up to a factor."""
        clues = _clues(node)
        if (known := self.seen.get(clues)) is None:
            known = self.steps[node.text is None]
            for clue in clues:
                if clue in self.clues:
                    known = [k * c ** (SAME_STATE_WEIGHT if above == own else 1.0)
                             for k, c, (above, own) in zip(known, self.clues[clue], STEPS, strict=True)]
            known = [k / max(known) + 1e-9 for k in known]
            if len(self.seen) < 100_000:
                self.seen[clues] = known
        return known

    def content_probabilities(self, nodes: Sequence[Node]) -> list[float]:
        """Probability of every node to be part of the article, by sum-product on the tree.

        Text straight in a frame counts as article.
        """
        edges = [self._potential(node) for node in nodes]
        below = [(1.0, 1.0, 1.0)] * len(nodes)
        sent = list(below)
        for i in range(len(nodes) - 1, 0, -1):
            mm, mr, rr, fm, fr, ff = edges[i]
            m, r, f = below[i]
            up = sent[i] = (mm * m + mr * r, rr * r, fm * m + fr * r + ff * f)
            x, y, z = below[nodes[i].parent]
            x, y, z = x * up[0], y * up[1], z * up[2]
            total = x + y + z
            below[nodes[i].parent] = (x / total + 1e-200, y / total + 1e-200, z / total + 1e-200)
        full = [(0.0, 0.0, 1.0)] * len(nodes)
        for i in range(1, len(nodes)):
            mm, mr, rr, fm, fr, ff = edges[i]
            m, r, f = below[i]
            x, y, z = (a / b for a, b in zip(full[nodes[i].parent], sent[i], strict=True))
            m, r, f = m * (x * mm + z * fm), r * (x * mr + y * rr + z * fr), f * z * ff
            total = m + r + f
            full[i] = (m / total, r / total, f / total)
        return [1.0 - rest if node.text is not None else main for (main, rest, _), node in zip(full, nodes, strict=True)]

    def main_text(self, page: str) -> str:
        nodes = page_tree(page)
        chances = self.content_probabilities(nodes)
        return "\n\n".join(node.text for node, p in zip(nodes, chances, strict=True) if node.text is not None and p > 0.5)


def _extractor(model: ContentModel) -> Callable[[pd.Series], pd.Series]:
    def run(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: model.main_text(page) if page else "")
    return run


def extract_text(pages: DataFrame, html_col: str = "html", training: Sequence[str] | None = None) -> DataFrame:
    """Add `text`, the article of each page, and `n_chars`, its code points; the input's columns are kept.

    Blocks stand in page order, two line ends apart. Character references are decoded, white space
    inside a block is one blank. A null or empty page gives an empty text. `training` are pages with
    labelled regions (default: common layouts); they train the model on the driver, so their number
    should be in the hundreds.
    """
    ship_package(pages.sparkSession)
    model = ContentModel(labelled_pages(600) if training is None else training)
    text = F.pandas_udf(_extractor(model), "string")
    return pages.withColumn("text", text(html_col)).withColumn("n_chars", F.length("text").cast("long"))
