from __future__ import annotations

import random
import tracemalloc

import numpy as np

from monthlens.llm import jaccard
from monthlens.llm.groups import connected


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_and_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 20)  # large groups are compared in several blocks
    draw = random.Random(4)
    text = lambda n: [str(draw.randint(0, 5000)) for _ in range(n)]
    texts = []
    for _ in range(12):
        base = text(draw.randint(3, 200))
        for _ in range(draw.choice([1, 2, 5, 60])):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 4])):
                copy[draw.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    texts += [None, "", "  ", "one", "one", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.group_id, r.n_links) for r in jaccard.near_duplicates(docs).collect()}
    sets = [shingles(t) for t in texts]
    root, links = list(range(len(texts))), [0] * len(texts)
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and both >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert len(got) == len(texts)
    missed = sum(got[i] != (root[i], links[i]) for i in range(len(texts)))
    assert missed <= 0.01 * len(texts)  # a pair right at the threshold may be missed


def test_links_grow_with_the_rows_of_a_group(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 10)
    words = [str(n) for n in range(300)]
    texts = [" ".join(words[:n] + ["new"] + words[n + 1 :]) for n in range(240)]
    docs = spark.createDataFrame([(n, n, t) for n, t in enumerate(texts)], "id long, body long, text string")
    links = jaccard.walk_forest(jaccard.sketch(docs, 5).cache(), 0.8).distinct()
    assert links.count() < 30 * len(texts)  # in each of 20 trees, a row meets those of up to 24 blocks


def test_prefix_gets_shorter_for_more_recall():
    assert jaccard.prefix_depth(0.8, 0.9) > jaccard.prefix_depth(0.8, 0.9999)
    assert jaccard.prefix_depth(0.95, 0.99) == jaccard.DEPTH


def test_forest_is_walked_as_deep_as_the_pairs_need(spark, monkeypatch):
    depths = []
    sharers = jaccard.prefix_sharers
    monkeypatch.setattr(jaccard, "prefix_sharers", lambda classes, depth, compared: depths.append(depth) or sharers(classes, depth, compared))
    draw = random.Random(8)

    def walked(changes: int) -> int:
        texts = []
        for _ in range(60):
            base = [str(draw.randint(0, 10**6)) for _ in range(300)]
            copy = list(base)
            for n in range(changes):
                copy[20 + 40 * n] = "new"  # each takes 5 of 296 shingles
            texts += [" ".join(base), " ".join(copy)]
        depths.clear()
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        assert all(r.group_id == r.doc_id - r.doc_id % 2 and r.n_links == 1 for r in jaccard.near_duplicates(docs).collect())
        return depths[-1]

    assert walked(1) == jaccard.DEPTH  # close copies share long prefixes
    assert walked(6) == jaccard.prefix_depth(0.8) < jaccard.DEPTH


def test_odd_rows(odd_docs, no_docs):
    rows = jaccard.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    groups = {r.doc_id: (r.group_id, r.n_links) for r in rows}
    assert groups[9] == (9, 1) and groups[10] == (9, 1) and groups[0] == (0, 0)
    assert jaccard.near_duplicates(no_docs).collect() == []


def test_links_of_many_near_copies_are_not_held_all_at_once():
    n = 4000
    every = ((np.arange(n - step), np.arange(step, n)) for step in range(1, n, 2))  # 4 million links
    tracemalloc.start()
    try:
        group = connected(n + 1, every)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (group[:n] == 0).all() and group[n] == n
    assert peak < 100_000_000  # 257 million with all links at once
