from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from monthlens.llm import topk


def test_ranks_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 50)
    draw = random.Random(6)
    vectors = {i: [draw.gauss(0, 0.3) for _ in range(6)] for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 340)}  # one vector many times
    odd = {400: None, 401: [], 402: [1.0, None] + [0.0] * 4, 403: [math.nan] * 6, 404: [math.inf] * 6, 405: [0.0] * 6, 406: [3e5] * 6}
    table = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<double>").withColumn("score", F.lit("x")).repartition(3)
    usable = {k: [math.floor(64 * x) for x in v] for k, v in (vectors | {405: odd[405], 406: odd[406]}).items()}
    expected = []
    for q in (k for k in usable if k % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), k) for k, v in usable.items() if k != q)
        expected += [(q, n + 1, k, -s) for n, (s, k) in enumerate(scores[:20])]
    got = topk.top_k(table, F.col("vec_id") % 20 == 0).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == sorted(expected)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [0.5]), (1, [0.5])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in topk.top_k(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2048)]
    assert topk.top_k(table.limit(0), F.lit(True)).collect() == []


def test_huge_components_take_part(spark):
    vectors = {0: [1.0, 1.0], 1: [1e10, 0.0], 2: [-1e300, 0.0], 3: [1e300, 1e300], 4: [0.5, 0.5], 20: [1e10, 1.0]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = {}
    for r in sorted(topk.top_k(table, F.col("vec_id") % 20 == 0).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    most = (1 << 63) - 1  # scores beyond a long count as its ends
    assert found[0] == [(3, most), (20, 64 * (64 * 10**10 + 64)), (1, 64 * 64 * 10**10), (4, 4096), (2, -most)]
    assert found[20][:2] == [(1, most), (3, most)] and found[20][-1] == (2, -most)


def test_lists_that_cannot_reach_the_cutoff_are_left_out(monkeypatch):
    draw = np.random.default_rng(3)
    a, b = (draw.integers(-60, 60, (40, 8)).astype(np.float32) for _ in range(2))
    b[:, 4:] = np.sign(b[:, 4:])  # the second slice can add little
    cuts, totals = np.array_split(np.arange(8), 2), a @ b.T
    cutoff = np.sort(totals, axis=1)[:, -5].astype(float)
    worked_out = []
    products = topk.products
    monkeypatch.setattr(topk, "products", lambda x, y: worked_out.append(len(x)) or products(x, y))
    asked, there = topk.entries(a, b, cuts, cutoff)
    assert sum(worked_out) < 80
    assert set(zip(*np.nonzero(totals >= cutoff[:, None]))) <= set(zip(asked, there))
    assert (topk.resolve(a, b, asked, there) == totals[asked, there]).all()
    assert len(topk.entries(a, b, cuts, np.full(40, 1e9))[0]) == 0
    assert len(topk.entries(a, b, cuts, np.full(40, -np.inf))[0]) == totals.size
