"""Rates, scores and targets of the corpus operators against plain Python on small made-up rows."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import pytest

from tally.llm import decontamination, mixing, quality_classifier, quality_rules
from tests.llm.helpers import DOCS, odd_documents, sentence, words_of


def test_targets_equal_those_found_by_bisection():
    rng = random.Random(21)
    for _ in range(200):
        sizes = [rng.choice([0, rng.randint(1, 10), rng.randint(1, 10_000)]) for _ in range(rng.randint(1, 12))]
        weights = [rng.choice([1, 2, 3, 0.1]) for _ in sizes]
        total = rng.uniform(0, 2.2) * sum(sizes)
        level = lambda height: [min(2 * size, height * weight) for size, weight in zip(sizes, weights)]
        low, high = 0.0, 1e6
        for _ in range(100):
            middle = (low + high) / 2
            low, high = (middle, high) if sum(level(middle)) < total else (low, middle)
        assert mixing.share_out(sizes, weights, total) == pytest.approx(level(high), rel=1e-6, abs=1e-6)


def test_host_rates_are_shrunk_by_a_prior_from_all_hosts(spark):
    rng = random.Random(22)
    rows = odd_documents()
    for host in range(12):
        for _ in range(rng.randint(1, 40)):
            text = sentence(rng, rng.randint(5, 25))
            rows.append((len(rows) + 100, text.replace(" ", "## ") if rng.random() < host / 12 else text, f"h{host}", "en"))
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], f"{DOCS}, host_rate string, kept string")
    found = quality_rules.judge_by_host(docs).collect()
    assert len(found) == len(rows)

    text_of, hosts = {row[0]: row[1] or "" for row in rows}, defaultdict(list)
    for r in found:
        lines = text_of[r.doc_id].count("\n") + 1
        hosts[r.source].append(r.base_failed or 10 * r.n_symbols > r.word_chars or 10 * r.n_dup_lines > 3 * lines)
    mean = fmean(bad for host in hosts.values() for bad in host)
    chance = mean * (1 - mean)
    between = max(pvariance([fmean(host) for host in hosts.values()]) - chance * fmean(1 / len(host) for host in hosts.values()), chance / 1000)
    strength = max(chance / between - 1, 10)
    for r in found:
        host = hosts[r.source]
        assert r.host_rate == pytest.approx((sum(host) + strength * mean) / (len(host) + strength))
        assert r.kept == (not r.base_failed and r.host_rate <= 0.5)


def _items_held(texts, items, bar=0.6, overlap=0.6):
    """Pairs of texts and items, scoring every item in every passage."""
    words = {item: words_of(text) for item, text in items.items()}
    spread = Counter(word for item in words.values() for word in set(item))
    mean, cell = fmean(map(len, words.values())), max(map(len, words.values()))
    k1, b = decontamination.K1, decontamination.B

    def impacts(item):
        length = k1 * (1 - b + b * len(item) / mean)
        return {word: math.log1p((len(words) - spread[word] + 0.5) / (spread[word] + 0.5)) * n * (k1 + 1) / (n + length) for word, n in Counter(item).items()}
    grams = lambda found: set(zip(found, found[1:], found[2:]))
    held = set()
    for doc, text in texts.items():
        own = words_of(text)
        for start in range(-cell, len(own), cell):
            passage = own[max(start, 0) : start + 2 * cell]
            present, sequences = set(passage), grams(passage)
            for item, of_item in words.items():
                score = impacts(of_item)
                reached = sum(value for word, value in score.items() if word in present)
                if reached >= bar * sum(score.values()) and len(grams(of_item) & sequences) >= overlap * len(grams(of_item)):
                    held.add((doc, item))
    return held


def test_test_items_equal_those_of_scoring_every_passage(spark):
    rng = random.Random(23)
    common = sentence(rng, 25).split()
    word = lambda: rng.choice(common) if rng.random() < 0.7 else sentence(rng, 1)
    items = {i: " ".join(word() for _ in range(rng.randint(10, 40))) for i in range(50)}
    texts = {}
    for doc in range(400):
        part = items[doc % 50].split()
        changed = rng.random() * 0.4
        part = [word() if rng.random() ** 3 < changed**3 else w for w in part]
        texts[doc] = " ".join([word() for _ in range(rng.randint(0, 90))] + part + [word() for _ in range(rng.randint(0, 90))])
    want = _items_held(texts, items)
    docs = spark.createDataFrame([(doc, text, 1.0, "x") for doc, text in texts.items()], "doc_id long, text string, score double, item_id string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.find_test_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert 100 < len(want) < 390
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(texts) - len({doc for doc, _ in want})


def _shrunk(groups, toward):
    """Mean of each group, drawn to its value in ``toward`` by how much all groups differ from theirs."""
    between = fmean((fmean(group) - toward[key]) ** 2 - toward[key] * (1 - toward[key]) / len(group) for key, group in groups.items())
    within = fmean(toward[key] * (1 - toward[key]) for key in groups)
    strength = within / max(between, within / 1000)
    return {key: (sum(group) + strength * toward[key]) / (len(group) + strength) for key, group in groups.items()}


def test_sections_are_shrunk_to_their_site_and_sites_to_the_corpus(spark):
    rng = random.Random(24)
    rows, labels = [], []
    for i in range(800):
        site = rng.randint(0, 5)
        bad = rng.random() < site / 8
        text = sentence(rng, rng.randint(5, 40))
        rows.append((i, text.replace(" ", "!! ") if bad and i % 9 else text, f"s{site}" if site else None, rng.choice(["en", "de", None])))
        labels.append((i, int(not bad), 0))
    found = quality_classifier.classify_documents(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    sites, sections = defaultdict(list), defaultdict(list)
    for r in found:
        sites[r.source].append(r.text_bad)
        sections[r.source, r.lang].append(r.text_bad)
    site_rate = _shrunk(sites, dict.fromkeys(sites, fmean(r.text_bad for r in found)))
    section_rate = _shrunk(sections, {key: site_rate[key[0]] for key in sections})
    prior = fmean(1 - quality for _, quality, _ in labels)
    odds = lambda p: max(p, 1e-9) / max(1 - p, 1e-9)
    assert len(found) == len(rows)
    for r in found:
        assert (r.site_rate, r.section_rate) == pytest.approx((site_rate[r.source], section_rate[r.source, r.lang]))
        both = odds(r.text_bad) / odds(prior) * odds(r.section_rate)
        assert r.bad_chance == pytest.approx(both / (1 + both))
        assert r.kept == (r.bad_chance <= 0.5)
