"""Common lines against a plain count of whole lines, and the hash tables against a dictionary."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tally.llm import shingles
from tally.llm.common_lines import drop_common_lines, line_keys
from tally.llm.perfect_hash import CountTable
from tests.llm.helpers import DOCS, odd_documents, sentence

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(BLANKS).translate(LOWER)


def expected(texts, min_docs):
    split = [(text or "").split("\n") for text in texts]
    docs = Counter(k for lines in split for k in {key(line) for line in lines} if k)
    kept = [[line for line in lines if docs[key(line)] < min_docs] for lines in split]
    return [(None if t is None else "\n".join(k), len(s), len(s) - len(k)) for t, s, k in zip(texts, split, kept, strict=True)]


def corpus():
    rng = random.Random(3)
    shared = [sentence(rng, rng.randint(1, 6)) for _ in range(60)] + ["Été A", "été a", "", "  "]
    texts = [row[1] for row in odd_documents()] + ["\n", "a\n\nb\n", "\r\nA\t\r\n"]
    for _ in range(300):
        lines = [rng.choice(shared) if rng.random() < 0.5 else sentence(rng, 4) for _ in range(rng.randint(1, 12))]
        texts.append("\n".join(rng.choice([line, line.upper(), f" {line}\r"]) for line in lines))
    return texts


def test_common_lines_go_and_all_others_stay(spark):
    texts = corpus()
    rows = [(i, text, None, "en") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"key": F.lit(1), "n_lines": F.lit("replaced")}).repartition(3)
    for pass_keys in (1 << 24, 7):
        got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_common_lines(docs, min_docs=10, pass_keys=pass_keys).collect()}
        assert got == dict(enumerate(expected(texts, 10)))
    assert sum(dropped for _, _, dropped in got.values()) > 100


def test_an_empty_table_and_one_without_common_lines(spark):
    docs = spark.createDataFrame([(1, "a\nb", None, None)], DOCS)
    assert [tuple(r) for r in drop_common_lines(docs).select("text", "n_lines", "n_dropped").collect()] == [("a\nb", 2, 0)]
    assert drop_common_lines(docs.limit(0)).collect() == []


def test_line_keys_do_not_depend_on_the_pieces(monkeypatch):
    texts = pa.array(corpus())
    whole, offsets = line_keys(texts)
    monkeypatch.setattr(shingles, "_PIECE", 64)
    cut, again = line_keys(texts)
    assert (whole == cut).all() and (offsets == again).all()


def test_hash_table_gives_each_key_its_count_and_others_none():
    rng = np.random.default_rng(4)
    for size in (0, 1, 2, 1000, 30_000):
        keys = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        counts = rng.integers(1, 1000, len(keys))
        table = CountTable(*CountTable.build(keys, counts).parts())
        assert sorted(table.slots(keys)) == list(range(len(keys)))
        assert (table.lookup(keys) == counts).all() and not table.lookup(keys + np.uint64(1 << 63)).any()
