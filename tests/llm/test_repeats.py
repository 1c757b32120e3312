from __future__ import annotations

import random

import numpy as np

from monthlens.llm.repeats import DEPTH, gram_hashes, picked_positions, remove_repeats


def by_hand(texts: dict[int, str | None]) -> dict[int, tuple[bytes, int, int]]:
    seen, found = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        spans = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        found[key] = (np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), spans)
    return found


def check(spark, texts, **options):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(docs, **options).collect()}
    assert got == by_hand(texts)


def test_passages_copies_edits_and_periods(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (19, 25, 40, 120)]
    texts: dict[int, str | None] = {}
    for key in range(120):
        parts = [text(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            shared = draw.choice(passages)
            cut = draw.randint(0, 12)
            parts += [shared[cut:], text(draw.randint(0, 20))]
        texts[key] = " ".join(parts)
    for key in range(120, 150):  # copies with a few letters changed
        old = list(texts[key - 100])
        for _ in range(draw.randint(0, 3)):
            old[draw.randrange(len(old))] = "x"
        texts[key] = "".join(old)
    texts |= {200: None, 201: "", 202: "ab " * 400, 203: "ab " * 90, 204: "z" * 1000, 205: "z" * 99, 206: "z" * 100}
    check(spark, texts)
    check(spark, texts, meet=40)  # most suffixes are dealt out one by one


def test_long_texts_are_sampled_alike_in_any_number_of_steps():
    draw = np.random.default_rng(4)
    data = np.concatenate([draw.integers(97, 100, 3000), np.full(500, 97), draw.integers(97, 123, 3000)]).astype(np.uint8)
    whole = picked_positions(gram_hashes(data))
    assert len(whole) == len(data) - DEPTH + 1
    for span in (1, 7, 69, 1000):
        assert (picked_positions(gram_hashes(data), span) == whole).all()


def test_columns_named_like_working_ones_stay(spark):
    text = " ".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, text, 5, "a"), (2, text, 6, None)], "doc_id long, text string, doc int, places string")
    assert sorted((r.doc_id, r.doc, r.places, r.n_removed) for r in remove_repeats(docs).collect()) == [(1, 5, "a", 0), (2, 6, None, len(text))]


def test_odd_rows(odd_docs, no_docs):
    rows = remove_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count() and rows[0].asDict().keys() >= {"size", "length", "kept"}
    assert remove_repeats(no_docs).collect() == []


def test_repeated_rows_are_kept(spark):
    text = " ".join(map(str, range(200)))
    rows = remove_repeats(spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(1, 0), (1, 0), (2, len(text))]
