from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from monthlens.llm.sharding import assign_shards


def test_shards_slots_and_growth(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "repeat('é', cast(id % 7 as int)) text")
    rows = assign_shards(docs, [1.0] * 8, [1.0] * 9).collect()
    slots = defaultdict(list)
    for r in rows:
        text = "é" * (r.doc_id % 7)
        assert (r["size"], r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        assert r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(400 < len(s) < 600 for s in slots.values())


def test_weights(spark):
    counts = Counter(r.shard for r in assign_shards(spark.range(6000).selectExpr("id doc_id", "'' text"), [1.0, 3.0, 0.0, 2.0]).collect())
    assert 2 not in counts and abs(counts[1] - 3000) < 200 and abs(counts[3] - 2000) < 200


def test_odd_rows(odd_docs, no_docs):
    rows = assign_shards(odd_docs, [1.0, 1.0]).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: r["size"] for r in rows}[0] == 1
    assert assign_shards(no_docs, [1.0]).collect() == []
