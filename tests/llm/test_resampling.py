"""Resampling against a plain computation over all rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from monthlens.llm import resampling


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain(docs, target, percent, least_words):
    source, wanted = [0] * 10000, [0] * 10000
    for counts, texts in ((source, [t for _, t in docs]), (wanted, target)):
        for text in texts:
            for bucket in features(text)[1]:
                counts[bucket] += 1
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (sum(source) + 10000) / ((source[b] + 1) * (sum(wanted) + 10000))))
    rows, eligible = [], []
    for key, text in docs:
        words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((key, len(found), weight, score))
        if len(words) >= least_words:
            eligible.append((-score, key is not None, key))
    drawn = sorted(eligible)[: percent * len(eligible) // 100]
    return rows, [(-score, key) for score, _, key in drawn]


@pytest.mark.parametrize("percent", [0, 1, 25, 100])
def test_draw_equals_plain_computation(spark, monkeypatch, percent):
    monkeypatch.setattr(resampling, "SLICE", 100)  # long texts come in slices
    draw = random.Random(percent)
    words = ["Über", "river", "STONE", "x1", "talk", "été", "go", "a"]
    docs = [(i, ", ".join(draw.choice(words) for _ in range(draw.randint(0, 60)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "river " * 400), (403, "..."), (None, "stone talk " * 20), (None, "stone talk " * 20)]
    docs += [docs[7], docs[7]]  # repeated rows
    target = ["stone river go go", "talk x1", None]
    rows, drawn = plain(docs, target, percent, 20)
    found = resampling.resample(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as score", "1 as rank").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"), percent,
    ).collect()
    order = lambda rows: sorted(rows, key=repr)
    assert order((r.doc_id, r.n_features, r.weight, r.score) for r in found) == order(rows)
    assert [(r["score"], r.doc_id) for r in sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])] == drawn
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, len(drawn) + 1))


def test_bracket_is_widened_until_it_holds_the_cutoff(spark, monkeypatch):
    monkeypatch.setattr(resampling, "REACH", 1e-4)
    rows = spark.createDataFrame([(i // 50,) for i in range(5000)], "score long")
    for k in (1, 50, 51, 2500, 5000):
        low, high, above = resampling.bracket(rows, k, 5000)
        score = (5000 - k) // 50
        assert low <= score <= high and above == sum(i // 50 > high for i in range(5000))


def test_no_documents(spark, no_docs):
    assert resampling.resample(no_docs, no_docs).collect() == []
