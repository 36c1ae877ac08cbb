"""Exact vector search and hard-negative mining against plain comparisons of all pairs."""

import math
import random

import numpy as np
import pytest

from cairn.llm import hard_negatives, max_score

SCHEMA = "vec_id long, embedding array<double>, label int, id string, score long"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: groups of close ones, exact copies, ties, and some that take no part."""
    rng = random.Random(6)
    centres = [[rng.gauss(0, 0.2) for _ in range(40)] for _ in range(6)]
    found = [(i, [x + rng.gauss(0, 0.05) for x in centres[i % 6]], i % 6 if rng.random() < 0.7 else rng.randrange(4)) for i in range(700)]
    found += [(i, list(found[3][1]), i % 3) for i in range(700, 760)]
    odd = [None, [], [None] + [0.5] * 39, [float("nan")] * 40, [float("inf")] + [0.1] * 39]
    found += [(800 + 10 * i, v, 1) for i, v in enumerate(odd)] + [(900, [0.0] * 40, 2), (901, [0.0] * 40, 1), (910, [0.3] * 40, None), (920, [-0.5], 2)]
    return found


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA).repartition(5)


def whole(rows, scale):
    def usable(v):
        return v and all(x is not None and math.isfinite(x) for x in v)

    return [(i, [math.floor(scale * x) for x in v], label) for i, v, label in rows if usable(v)]


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


def test_highest_products_equal_all_comparisons(table, rows, monkeypatch):
    monkeypatch.setattr(max_score, "ROWS_IN_BLOCK", 100)
    monkeypatch.setattr(max_score, "QUERIES_IN_BLOCK", 16)
    found = sorted(tuple(r) for r in max_score.highest_products(table.where("vec_id % 10 = 0"), table, 7).collect())
    expected, vectors = [], whole(rows, 1024)
    for i, v, _ in vectors:
        if i % 10 == 0:
            best = sorted((-product(v, w), j) for j, w, _ in vectors if j != i)[:7]
            expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert found == sorted(expected)


def test_competitive_rows_are_exactly_those_that_reach_the_threshold():
    rng = np.random.default_rng(1)
    terms = rng.integers(-50, 50, size=(30, 400)).astype(float)
    query = rng.integers(-50, 50, size=30).astype(float)
    products = query @ terms
    for least in (-np.inf, -9000, 0, 4000, np.sort(products)[-3], 10**9):
        at, scores = max_score.competitive(terms, query, least)
        assert at.tolist() == np.flatnonzero(products >= least).tolist()
        assert scores.tolist() == products[at].tolist()


def test_few_and_no_rows(spark, table):
    two = table.where("vec_id < 2")
    assert max_score.highest_products(two, two).count() == 2
    none = spark.createDataFrame([], SCHEMA)
    assert max_score.highest_products(none, none).collect() == []
    assert max_score.highest_products(two, none).collect() == []
    assert hard_negatives.mine_hard_negatives(none, none).collect() == []


def test_scores_beyond_floating_point_are_exact(spark):
    rows = [(0, [2.0e6, 1.0]), (1, [2.0e6, 1.0]), (2, [2.0e6, 1.001])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = max_score.highest_products(table.where("vec_id = 0"), table).collect()
    first = (1024 * 2 * 10**6) ** 2
    assert [(r.id, r.score) for r in found] == [(2, first + 1024 * 1025), (1, first + 1024 * 1024)]


def test_hard_negatives_equal_all_comparisons(table, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_IN_BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "QUERIES_IN_BLOCK", 16)
    found = sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(table.where("vec_id % 10 = 0"), table).collect())
    expected, vectors = [], [r for r in whole(rows, 256) if r[2] is not None]
    for i, v, label in vectors:
        if i % 10:
            continue
        scored = sorted((-product(v, w), j, of) for j, w, of in vectors if j != i)
        for s, j, _ in [x for x in scored if x[2] == label][:5]:
            hard = [x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            expected += [(i, j, rank, n, -s, -x) for rank, (x, n, _) in enumerate(hard, 1)]
    assert len(expected) > 500 and found == sorted(expected)


def test_intervals_hold_the_exact_product():
    rng = np.random.default_rng(2)
    for width in (1, 40, 64, 100, 300):
        rows = rng.integers(-300, 300, size=(200, width)) * (rng.random((200, 1)) < 0.95)
        queries = np.concatenate((rows[:10], rng.integers(-300, 300, size=(10, width))))
        coded = hard_negatives.encode(rows)
        for query in queries:
            low, high = hard_negatives.intervals(coded, hard_negatives.Query(query))
            exact = rows @ query
            assert (low <= exact).all() and (exact <= high).all()
        assert (high - low).mean() < 4 * np.linalg.norm(query) * np.linalg.norm(rows, axis=1).mean()
