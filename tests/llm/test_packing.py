from __future__ import annotations

import json
import os
import random
import zlib
from array import array
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from monthlens.llm.packing import fullest_combination, pack_documents, plan_bins
from monthlens.llm.tokens import ByteEncoder


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_fullest_combination_matches_all_subsets():
    draw = random.Random(3)
    for _ in range(300):
        items = [draw.randint(1, 30) for _ in range(draw.randint(0, 8))]
        room = draw.randint(0, 60)
        sums = {0}
        for x in items:
            sums |= {s + x for s in sums}
        found = fullest_combination({x: items.count(x) for x in items}, room)
        assert sum(found) == max(s for s in sums if s <= room)
        assert all(found.count(x) <= items.count(x) for x in found)


def test_plan_places_every_piece_in_few_bins():
    draw = random.Random(5)
    counts = {draw.randint(1, 2048): draw.randint(1, 40) for _ in range(300)}
    plan = plan_bins(counts)
    placed = defaultdict(int)
    for bin_, times in plan:
        assert sum(bin_) <= 2048
        for x in bin_:
            placed[x] += times
    assert placed == counts
    # no packing can do with fewer bins than the tokens fill, or than there are pieces over half a bin
    least = max(sum(k * n for k, n in counts.items()) / 2048, sum(n for k, n in counts.items() if k > 1024))
    assert sum(t for _, t in plan) <= 1.02 * least + 1


@pytest.mark.parametrize("capacity", [16, 2048])
def test_pieces_rebuild_the_documents(odd_docs, definition, capacity):
    tokenizer = Tokenizer.from_str(definition)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in pack_documents(odd_docs, definition, capacity).collect():
        pieces[r.doc_id].append(r)
        bins[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for doc, rows in pieces.items():
        ids = [*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 0]
        at = 0
        for i, r in enumerate(sorted(rows, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (i, at) and (r.length == capacity or i == 0)
            assert r.ids_crc32 == zlib.crc32(array("I", ids[at : at + r.length]).tobytes())
            at += r.length
        assert at == len(ids)
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity


def test_vocabularies_that_cut_words_otherwise(definition):
    """The same vocabulary, made to cut numbers into single digits first."""
    changed = json.loads(definition)
    changed["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [{"type": "Digits", "individual_digits": True}, changed["pre_tokenizer"]]}
    usual, other = ByteEncoder(definition), ByteEncoder(json.dumps(changed))
    assert usual.alike and not other.alike
    text = "in 2024 there were 1234567 of them"
    for encoder in (usual, other):
        assert encoder.encode(text) == array("I", encoder.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
    assert usual.encode(text) != other.encode(text)


def test_empty_table(no_docs, definition):
    assert pack_documents(no_docs, definition).collect() == []
