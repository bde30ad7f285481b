"""Hard negatives against scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import hard_negatives
from tally.llm.hard_negatives import mine_hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, positives=5, negatives=5):
    known = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (vector, label) in known.items():
        if anchor % 100:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, other, strict=False)), i, known[i][1]) for i, (other, _) in known.items() if i != anchor)
        for low, positive, own in [s for s in scores if s[2] == label][:positives]:
            hard = [(-s, i) for s, i, other in scores if other != label and 80 * -low <= 100 * -s <= 100 * -low][:negatives]
            out += [(anchor, positive, rank, i, -low, s) for rank, (s, i) in enumerate(hard, 1)]
    return sorted(out)


def vectors():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(8, 6))
    rows = [(i, (centres[i % 8] + rng.normal(size=6) * 0.4).astype(np.float32).tolist(), int(rng.integers(0, 3))) for i in range(1500)]
    copies = [(2000 + i, rows[100][1], i % 2) for i in range(600)]
    odd = [(3000, None, 1), (3100, [1.0, None, 0.5], 1), (3200, [float("nan")] * 6, 1), (3300, [float("inf")] * 6, 2), (3400, rows[0][1], None),
           (3500, [0.0] * 6, 1), (3600, [1.0, 2.0], 1), (3700, [], 2), (3800, [-9.0] * 6, 7), (3900, [-9.5] * 6, 8)]
    return rows + copies + odd


@pytest.mark.parametrize("piece", [1 << 16, 50])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, piece):
    monkeypatch.setattr(hard_negatives, "PIECE_ROWS", piece)
    rows = spark.createDataFrame(vectors(), SCHEMA).withColumns({"score": F.lit("kept out"), "region": F.lit(None)}).repartition(3)
    got = mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)
    assert sorted(tuple(r) for r in got.collect()) == expected(vectors())


def test_scores_beyond_doubles_are_exact(spark):
    rows = [(0, [2.0**22 + 2, 3.0], 1), (1, [2.0**22, 2.0**18], 1), (2, [2.0**22 - 1, 5.0], 2)]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert [tuple(r) for r in got.collect()] == expected(rows)


def test_tables_without_rows_or_anchors(spark):
    rows = spark.createDataFrame(vectors()[1:50], SCHEMA)
    assert mine_hard_negatives(rows, F.col("vec_id") % 100 == 0).collect() == []
    assert mine_hard_negatives(rows.limit(0), F.col("vec_id") % 100 == 0).collect() == []


def test_bounds_hold_every_score_and_rule_some_regions_out():
    rng = np.random.default_rng(1)
    rows, queries = rng.normal(size=(400, 3)) * 100, rng.normal(size=(50, 3)) * 100
    units = np.eye(3)
    angle = lambda m: hard_negatives._angles(m, np.linalg.norm(m, axis=1), units)
    group = angle(rows).argmin(axis=1)
    of = lambda values, pick: np.array([pick(values[group == g], axis=0) for g in range(3)])
    norms = np.linalg.norm(rows, axis=1)
    low, high = score_bounds(angle(queries), np.linalg.norm(queries, axis=1), {
        "least": of(angle(rows), np.min), "most": of(angle(rows), np.max), "small": of(norms, np.min), "large": of(norms, np.max)})
    scores = queries @ rows.T
    assert (scores >= low[:, group]).all() and (scores <= high[:, group]).all()
    assert (high < scores.max(axis=1)[:, None]).any()
