"""Vector searches against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from studyflow.llm import hilbert_search, voronoi_search
from studyflow.llm.workers import ship_library

SCHEMA = "vec_id long, embedding array<double>, score string"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(9)
    points = random.integers(-3, 4, (400, 6)).astype(float)  # many ties
    points[50:120] = points[50]  # and many copies
    return {i: p for i, p in enumerate(points) if p.any()}


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(1000, None), (1001, []), (1002, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1003, [float("nan")] * 6), (1004, [1.0]), (None, [1.0] * 6)]
    rows = [(i, p.tolist()) for i, p in vectors.items()] + odd
    return ship_library(spark).createDataFrame([(*r, "x") for r in rows], SCHEMA)


def lists(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    return found


def brute(vectors, every, wanted, cost, score):
    out = {}
    for q in (i for i in vectors if i % every == 0):
        best = sorted((cost(vectors[q], p), i) for i, p in vectors.items() if i != q)[:wanted]
        out[q] = [(i, round(score(c), 9)) for c, i in best]
    return out


def test_largest_products_are_exact(table, vectors):
    got = lists(voronoi_search.largest_products(table, F.col("embedding"), F.col("vec_id") % 10 == 0, 5).collect())
    assert got == brute(vectors, 10, 5, lambda a, b: -int(a @ b), lambda c: -c)


def test_nearest_recall_and_ties(table, vectors):
    got = lists(hilbert_search.nearest(table, F.col("vec_id") % 10 == 0, 5).collect())
    want = brute(vectors, 10, 5, lambda a, b: float(np.sqrt(((a - b) ** 2).sum())), lambda c: c)
    hits = [len(set(got[q]) & set(want[q])) for q in want]
    assert got.keys() == want.keys() and sum(hits) >= 0.9 * 5 * len(want)
    assert got[60] == want[60]  # copies: the smallest ids, never its own


def test_empty_and_single_rows(table):
    for rows in (table.limit(0), table.where("vec_id = 0")):
        assert hilbert_search.nearest(rows, F.lit(True), 3).count() == 0
        assert voronoi_search.largest_products(rows, F.col("embedding"), F.lit(True), 3).count() == 0
