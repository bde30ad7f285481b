"""Find documents that hold test items of a benchmark: BM25 retrieval with block-max WAND, then overlap.

The test items are indexed, and every passage of every document is a query against that index: two
neighbouring cells of a document, each as long as the longest item, so that an item lies whole in
some passage. An item is retrieved if its BM25 score reaches a share of what its own text scores.
Scores are divided by that bar, so it is 1 for every item. Items lie in blocks that know the
highest score each term can add in them. Frequent terms that together stay well below the bar
don't open a block; a block whose possible sum over a passage's other terms can't reach the bar is
skipped with all its items. What is retrieved must hold most of the three-word sequences of the
question, and of the answer if there is one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.shingles import gram_hashes, shingle_sets, word_hashes
from tally.llm.words import count_words
from tally.workspace import ship_package

K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
FREQUENT_SHARE = 0.4
SEQUENCE = 3
INDEX_CHARS = 120_000_000


class TestItemIndex:
    """Inverted index of test items: postings by term, with the highest impact in each block."""

    __test__ = False

    def __init__(self, ids: Sequence[int], questions: Sequence[str | None], answers: Sequence[str | None], bar: float) -> None:
        self.ids = np.asarray(ids, dtype=np.int64)
        self.parts = []
        for texts in (questions, answers):
            flat, bounds = shingle_sets(pa.array(texts, pa.string()), SEQUENCE)
            self.parts.append([flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
        words, bounds = word_hashes(pa.array([f"{q or ''} {a or ''}" for q, a in zip(questions, answers, strict=True)], pa.string()))
        lengths = np.diff(bounds)
        self.cell = int(max(1, lengths.max(initial=1)))
        pairs, counts = np.unique(np.stack([words, np.repeat(np.arange(len(lengths)), lengths).astype(np.uint64)]), axis=1, return_counts=True)
        self.terms, term, spread = np.unique(pairs[0], return_inverse=True, return_counts=True)
        item = pairs[1].astype(np.int64)
        rarity = np.log1p((len(lengths) - spread + 0.5) / (spread + 0.5))
        impact = rarity[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[item] / max(1.0, lengths.mean() if len(lengths) else 1.0)))
        impact /= bar * np.bincount(item, impact, len(lengths))[item]
        self.starts = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.item, self.impact = item, impact
        spent, self.rare = np.zeros(len(lengths)), np.ones(len(self.terms), dtype=bool)
        for t in np.argsort(-spread, kind="stable").tolist():
            own = slice(self.starts[t], self.starts[t + 1])
            if (spent[item[own]] + impact[own] <= FREQUENT_SHARE).all():
                spent[item[own]] += impact[own]
                self.rare[t] = False
        blocks, where = np.unique(np.stack([term, item // BLOCK_ITEMS]), axis=1, return_inverse=True)
        self.block, self.block_impact = blocks[1], np.zeros(blocks.shape[1])
        np.maximum.at(self.block_impact, where.ravel(), impact)
        self.block_starts = np.searchsorted(blocks[0], np.arange(len(self.terms) + 1))

    def _open_blocks(self, cells: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Keys (cell, block) whose rare terms may lift an item over the bar in this cell and the next."""
        runs = self.block_starts[terms + 1] - self.block_starts[terms]
        ahead = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(self.block_starts[terms], runs)
        count = int(self.block.max(initial=0)) + 1
        keys, where = np.unique(np.repeat(cells, runs) * count + self.block[ahead], return_inverse=True)
        sums = np.bincount(where, self.block_impact[ahead], len(keys))
        windows = np.unique(np.concatenate([keys, keys - count]))
        total = np.zeros(len(windows))
        for shift in (0, count):
            at = np.minimum(np.searchsorted(keys, windows + shift), len(keys) - 1)
            total += np.where(keys[at] == windows + shift, sums[at], 0.0)
        return windows[total >= 1 - FREQUENT_SHARE]

    def matches(self, texts: pa.Array, overlap: float) -> Iterator[tuple[int, int, float, float]]:
        """(row, item, BM25 score over the bar, overlap) for each text and test item found in it."""
        words, bounds = word_hashes(texts)
        if not len(self.terms) or not len(words):
            return
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[term] == words
        row = np.repeat(np.arange(len(texts)), np.diff(bounds))
        cells_of = np.concatenate([[0], np.cumsum(np.diff(bounds) // self.cell + 2)])
        cell = cells_of[row] + 1 + (np.arange(len(words)) - bounds[row]) // self.cell
        rare = known & self.rare[term]
        if not rare.any():
            return
        count, best = int(self.block.max()) + 1, {}
        for key in self._open_blocks(cell[rare], term[rare]).tolist():
            at, block = divmod(key, count)
            first, last = np.searchsorted(cell, [at, at + 2])
            if first == last:
                continue
            here = int(row[first])
            present = np.unique(term[first:last][known[first:last]])
            found = np.concatenate([np.arange(self.starts[t], self.starts[t + 1]) for t in present.tolist()])
            found = found[self.item[found] // BLOCK_ITEMS == block]
            scores = np.bincount(self.item[found] - block * BLOCK_ITEMS, self.impact[found], BLOCK_ITEMS)
            for place in np.flatnonzero(scores >= 1).tolist():
                item = block * BLOCK_ITEMS + place
                share = self._overlap(words[first:last], item)
                if share >= overlap and share > best.get((here, item), (0.0, 0.0))[1]:
                    best[here, item] = (float(scores[place]), share)
        for (here, item), (score, share) in best.items():
            yield here, int(self.ids[item]), score, share

    def _overlap(self, words: np.ndarray, item: int) -> float:
        """Share of the question's word sequences in the passage, or of the answer's if that is less."""
        passage = sequences(words)
        return min((float(np.isin(part[item], passage).mean()) for part in self.parts if len(part[item])), default=0.0)


def sequences(words: np.ndarray) -> np.ndarray:
    """Hashes of all three-word sequences, and of shorter ones for parts of one or two words."""
    return np.concatenate([gram_hashes(words, SEQUENCE), *(gram_hashes(words, n, short=True) for n in range(1, SEQUENCE))])


def find_test_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", question_col: str = "text", answer_col: str | None = None,
                    bar: float = 0.6, overlap: float = 0.6, min_words: int = 8) -> DataFrame:
    """Pairs of documents and the test items they hold: (id, item_id, score, overlap), each pair once a row.

    `bar` is the share of an item's own BM25 score that a passage must reach, `overlap` the share of
    three-word sequences that question and answer must each have in it. Whole texts are searched, A-Z
    lower-cased. Items and documents that are null or without words match nothing; repeated items and
    documents are found as often as they occur. Items of fewer than `min_words` words aren't looked for:
    ordinary text holds those by chance. The index is broadcast; a benchmark of more than `INDEX_CHARS`
    characters is searched in parts, each with an index of its own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    answer = F.col(answer_col) if answer_col else F.lit(None)
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(question_col).cast("string").alias("question"),
                             answer.cast("string").alias("answer")).where("id IS NOT NULL")
    items = items.where(count_words(F.concat_ws(" ", "question", "answer")) >= min_words)
    size = items.agg(F.sum(F.length(F.concat_ws(" ", "question", "answer")))).first()[0] or 0
    parts = 1 + size // INDEX_CHARS
    part = lambda number: items.where(F.pmod(F.xxhash64("id", "question"), F.lit(parts)) == number)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return reduce(DataFrame.union, (_search(texts, part(number), bar, overlap) for number in range(parts))).withColumnRenamed("id", id_col)


def _search(texts: DataFrame, items: DataFrame, bar: float, overlap: float) -> DataFrame:
    """Pairs (id, item_id, score, overlap) of texts and the items of one index."""
    spark, rows = texts.sparkSession, items.orderBy("id", "question").collect()
    index = spark.sparkContext.broadcast(TestItemIndex(*(zip(*rows, strict=True) if rows else ((), (), ())), bar=bar))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(index.value.matches(batch["text"], overlap))
            if found:
                row, item, score, share = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(row)), pa.array(item, pa.int64()), pa.array(score), pa.array(share)],
                    names=["id", "item_id", "score", "overlap"])

    return texts.mapInArrow(search, "id long, item_id long, score double, overlap double")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """The documents that hold no test item, all columns as they are; rows with a null id are kept."""
    found = find_test_items(docs, benchmark, id_col, **options).select(F.col(id_col).alias("__found")).distinct()
    return docs.join(found, docs[id_col] == found["__found"], "left_anti")
