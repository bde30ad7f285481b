"""Collocations against plain counting, and automata against the counts they were built from."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import collocations, count_automaton
from tests.llm.helpers import DOCS, odd_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_count, cover, top):
    counts = defaultdict(Counter)
    for _, text, _, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n, found = sum(c for phrase, c in f.items() if len(phrase) == 1), []
        longer = Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= min_count:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= min_count and not (longer[phrase] and 100 * longer[phrase] >= cover * a):
                score, _, left, right = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                            for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, n, -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def corpus():
    rng = random.Random(8)
    words = ["a", "B", "c", "Été", "dd", "e-e", "f f", "g", "\U0001f600", "h"]
    weights = [2 ** -i for i in range(len(words))]
    texts = [" ".join(w + rng.choice(["", "", "", "", ",", ".", "\t", "\n", "!?"]) for w in rng.choices(words, weights, k=rng.randint(0, 40)))
             for _ in range(400)]
    return odd_documents()[:6] + [(i, text, None, rng.choice(["en", "en", "fr", None, ""])) for i, text in enumerate(texts)]


@pytest.mark.parametrize("small", [False, True])
def test_collocations_match_plain_counting(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(collocations, "RANGE_WORDS", 100)
    docs = spark.createDataFrame(corpus(), DOCS).withColumns({"word": F.lit("kept out"), "a": F.lit(1)}).repartition(4)
    got = collocations.mine_collocations(docs, min_count=10, top=40)
    assert sorted(tuple(r) for r in got.collect()) == expected(corpus(), 10, 50, 40)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 10**12 + 1, 10**12 + 7, 3 * 10**12
    row = spark.range(1).select(collocations._score(F.lit(a), F.lit(left), F.lit(right))).first()
    assert row[0] == 10**6 * a * a // (left * right)


def test_an_empty_table_has_no_collocations(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], DOCS)).collect() == []


def test_united_automata_add_up_their_counts():
    rng = np.random.default_rng(2)
    words, phrases = rng.integers(0, 12, 5000).astype(np.uint64), np.cumsum(rng.random(5000) < 0.2)
    counts = Counter()
    for size in (2, 3):
        counts.update(tuple(words[i : i + size].tolist()) for i in range(5001 - size) if phrases[i] == phrases[i + size - 1])
    parts = defaultdict(list)
    for a in range(0, 5000, 1000):
        own = count_automaton.from_words(words[a : a + 1000], phrases[a : a + 1000])
        lost = [tuple(words[max(0, i) : i + size].tolist()) for size in (2, 3) for i in range(a - size + 1, a)
                if i >= 0 and phrases[i] == phrases[i + size - 1]]
        counts.subtract(lost)
        for number, part in count_automaton.by_prefix(own, 7):
            parts[number].append(part)
    got = Counter()
    for found in parts.values():
        whole = count_automaton.union(found)
        state = list(zip(whole.first.tolist(), whole.second.tolist(), strict=True))
        assert state == sorted(set(state))
        got.update(dict(zip(state, whole.count.tolist(), strict=True)))
        owners = [prefix for prefix, arcs in zip(state, whole.arcs.tolist(), strict=True) for _ in range(arcs)]
        got.update({(*prefix, word): n for prefix, word, n in zip(owners, whole.word.tolist(), whole.arc_count.tolist(), strict=True)})
    assert got == +counts
