"""Hard negatives against a plain search. All vectors are made up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logbrook.llm import negatives
from logbrook.llm.negatives import hard_negatives
from tests.conftest import plan_text

SCHEMA = "vec_id long, embedding array<float>, label int, query string, vector string, id string, score string"


def plain_negatives(rows, positives=5, count=3):
    usable = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for i, v, label in usable:
        if i % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in usable if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:count]
            found += [(i, j, rank, n, -p, -q) for rank, (q, n, _) in enumerate(hard, 1)]
    return sorted(found)


def check(spark, rows):
    table = spark.createDataFrame([(*r, None, "x", None, "y") for r in rows], SCHEMA)
    assert sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 5 == 0).collect())) == plain_negatives(rows)


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 150)
    monkeypatch.setattr(negatives, "ANCHORS", 20)


def test_clustered_vectors_with_ties(spark, small_blocks):
    """Vectors near few directions, a third of them the same, and lengths that differ much."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(400):
        size = rng.choice((0.2, 1, 3))
        v = centres[0] if i % 3 == 0 else [size * (c + rng.gauss(0, 0.1)) for c in rng.choice(centres)]
        rows.append((i, v, rng.randrange(3)))
    check(spark, [(i, [float(f"{x:.3f}") // 0.125 * 0.125 for x in v], label) for i, v, label in rows])


def test_odd_rows(spark):
    """Nulls, values that are not finite, zero and short vectors, and repeated rows."""
    rows = [
        (0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.75, 0.0], 2), (3, None, 1), (4, [1.0, None], 1), (5, [0.0, 0.0], 1),
        (6, [math.nan, 1.0], 2), (7, [math.inf, 1.0], 2), (8, [1.0, 0.0], None), (9, [0.5], 2), (10, [-1.0, 0.0], 2), (11, [], 3),
        (12, [0.75, 0.0], 2), (12, [0.75, 0.0], 2),
    ]
    check(spark, rows)
    check(spark, [])
    check(spark, [(0, None, 1), (1, [1.0], 1)])


def test_walk_stops_at_the_bound(monkeypatch):
    """A member doesn't look at rows that can't be among its results."""
    angles = np.linspace(0, math.pi, 1000)
    rows = {"id": np.arange(1000), "label": np.zeros(1000, int), "vector": np.round(1000 * np.c_[np.cos(angles), np.sin(angles)])}
    member = {"query": np.array([7]), "id": np.array([-1]), "label": np.array([0]), "vector": np.array([[1000.0, 0.0]])}
    member |= {"low": np.array([-math.inf]), "high": np.array([math.inf])}
    steps = []
    monkeypatch.setattr(negatives, "STEP", 10)
    monkeypatch.setattr(np, "nonzero", lambda a, real=np.nonzero: steps.append(a.shape) or real(a))
    assert negatives.walk(member, rows, 3, True)[1].tolist() == [0, 1, 2]
    assert len(steps) < 10


def test_search_broadcasts_no_vectors(spark, plans_of):
    plans = plans_of(negatives)
    rows = [(i, [math.cos(i), math.sin(i)], i % 3) for i in range(60)]
    found = hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), F.col("vec_id") % 5 == 0)
    assert found.count() > 0
    assert len(plans) > 5 and "Broadcast" not in "".join([*plans, plan_text(found)])
