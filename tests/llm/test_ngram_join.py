import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tally.llm import ngram_join, shingles, signature_tree
from tally.llm.components import connected_components
from tests.llm.helpers import DOCS, odd_documents, sentence, words_of


def _shingles(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(nodes, links):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def _brute_force(docs):
    sets = {doc: _shingles(text) for doc, text in docs}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {doc: (len(sets[doc]), least) for doc, least in _components(sets, links).items()}


def _edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = sentence(rng, 1)
    return " ".join(words)


@pytest.fixture
def near_copies():
    """Families of edited copies, texts around one shared line, short texts and exact copies."""
    rng = random.Random(3)
    line, texts = sentence(rng, 12), []
    for size in (9, 40, 150, 400):
        first = sentence(rng, size)
        texts += [first] + [_edited(rng, first, rng.randint(0, 1 + size // 25)) for _ in range(25)]
    texts += [f"{line} {sentence(rng, rng.randint(0, 30))}".upper() for _ in range(60)]
    texts += ["a b", "A  b", "a b c", "", "a b c d e", "a b c d e"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block, chunk", [(1024, 2048), (8, 5)])
def test_groups_equal_those_of_all_pairs(spark, near_copies, monkeypatch, block, chunk):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    monkeypatch.setattr(ngram_join, "CHUNK_SETS", chunk)
    docs = spark.createDataFrame(near_copies, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert found == _brute_force(near_copies)


def test_sets_leave_out_frequent_hashes_in_one_order(spark, monkeypatch):
    rng = random.Random(13)
    pool = [rng.getrandbits(64) - (1 << 63) for _ in range(25)]
    sets = {i: [t for t in pool if t in kept] for i in range(40) for kept in [set(rng.sample(pool, 20))]}
    counts = Counter(t for tokens in sets.values() for t in tokens)
    monkeypatch.setattr(ngram_join, "BLOCK", 3)
    classes = spark.createDataFrame([(i, 20, tokens, b"") for i, tokens in sets.items()], "id long, n_shingles long, tokens array<long>, bitmap binary")
    chosen = {i: set() for i in sets}
    for r in ngram_join._block_tokens(classes, 75).collect():
        chosen[r.id].add(r.token)
    assert chosen == {i: set(sorted(tokens, key=lambda t: (counts[t], t))[:6]) for i, tokens in sets.items()}


def test_pairs_at_the_threshold_meet_at_every_size(spark, monkeypatch):
    """A text and the same with a third more: exactly three quarters alike, around the number of hashes stored."""
    monkeypatch.setattr(ngram_join, "BLOCK", 1)
    rng = random.Random(9)
    docs = []
    for size in range(27, 91, 3):
        text = sentence(rng, size + 4)
        docs += [(len(docs), text), (len(docs) + 1, f"{text} {sentence(rng, size // 3)}"), (len(docs) + 2, f"{text} {sentence(rng, size // 3 + 1)}")]
    found = {r.doc_id: r.component_id for r in ngram_join.similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert all(found[i] == found[i + 1] == i for i in range(0, len(docs), 3))


@pytest.mark.parametrize("chunk", [2048, 300])
def test_texts_that_share_only_frequent_text_find_each_other(spark, monkeypatch, chunk):
    """1,300 texts are a common text and 100 words of their own: each links with the common text alone."""
    monkeypatch.setattr(ngram_join, "CHUNK_SETS", chunk)
    rng = random.Random(21)
    common, other = sentence(rng, 304), sentence(rng, 304)
    texts = [f"{common} {sentence(rng, 100)}" for _ in range(1300)] + [f"{common} {sentence(rng, 104)}" for _ in range(30)]
    texts += [common, f"{common} {other}", other, _edited(rng, other, 5)]
    docs = list(enumerate(texts))
    found = {r.doc_id: r.component_id for r in ngram_join.similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [found[i] for i in range(1300)] == [0] * 1300 and found[1330] == 0
    assert [found[i] for i in range(1300, 1330)] == [*range(1300, 1330)]
    assert [found[i] for i in (1331, 1332, 1333)] == [1331, 1332, 1332]


def test_odd_documents_have_groups_of_their_own(spark):
    docs = spark.createDataFrame(odd_documents(), DOCS)
    rows = sorted(map(tuple, ngram_join.similar_documents(docs).collect()), key=lambda r: (r[0] is None, r))
    assert [r[:1] + r[2:] for r in rows] == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (7, 7), (8, 7), (9, 9), (9, 9), (None, None)]
    kept = ngram_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 2, 3, 4, 5, 7, 9, None]


def test_empty_table(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], DOCS)).collect() == []


def test_word_hashes_tell_words_apart_in_pieces_of_any_size(monkeypatch):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aB c\n\t\u00e9", k=rng.randint(0, 60))) for _ in range(500)] + [None, "x" * 9000, "q " * 3000]
    monkeypatch.setattr(shingles, "_PIECE", 1 << 10)
    hashes, bounds = shingles.word_hashes(pa.array(texts))
    names = {}
    for text, start, end in zip(texts, bounds[:-1], bounds[1:], strict=True):
        words = words_of(text)
        assert len(words) == end - start
        assert all(names.setdefault(w, h) == h for w, h in zip(words, hashes[start:end].tolist(), strict=True))
    assert len(set(names.values())) == len(names)


def test_signature_tree_misses_no_similar_pair():
    rng = np.random.default_rng(2)
    base = [rng.integers(0, 1 << 62, 60).astype(np.uint64) for _ in range(8)]
    sets = [np.unique(np.concatenate([b[: rng.integers(40, 60)], rng.integers(0, 1 << 62, 6).astype(np.uint64)])) for b in base for _ in range(12)]
    maps = [np.frombuffer(signature_tree.bitmap(s), dtype=np.uint64) for s in sets]
    width = min(map(len, maps))
    rows = np.stack([signature_tree.fold(m[None, :], width)[0] for m in maps])
    left, right = signature_tree.possible_pairs(rows, np.array(list(map(len, sets))), 75)
    possible = {(min(p), max(p)) for p in zip(left.tolist(), right.tolist(), strict=True)}
    similar = {(a, b) for b in range(len(sets)) for a in range(b)
               if 100 * len(set(sets[a]) & set(sets[b])) >= 75 * len(set(sets[a]) | set(sets[b]))}
    assert similar <= possible and len(possible) < 8 * 12 * 11


def test_components_of_paths_hubs_and_rings(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(60)] + [(500, 500 + i) for i in range(1, 40)] + [(900, 901), (901, 902), (902, 900), (7000, 7000)]
    ids = {n for e in edges for n in e}
    names = dict(zip(sorted(ids), rng.sample(range(10**6), len(ids)), strict=True))
    named = [(names[a], names[b]) for a, b in edges]
    found = dict(map(tuple, connected_components(spark.createDataFrame([*named, (None, 3)], "a long, b long"), "a", "b").collect()))
    want = _components(set(names.values()), named)
    assert {n: found.get(n, n) for n in want} == want
