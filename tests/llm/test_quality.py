from __future__ import annotations

import random
import re
from collections import Counter

from monthlens.llm import quality


def by_hand(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
    )


def rows_of(df):
    return sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in df.collect())


def test_measurements_match_a_plain_count(spark, odd_docs):
    draw = random.Random(1)
    texts = ["".join(draw.choice(["a", "b", "cc", " ", " ", "\n", "#", "\t"]) for _ in range(draw.randint(0, 80))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for df in (docs, odd_docs):
        assert rows_of(quality.ledger(df)) == sorted((str(r.doc_id), *by_hand(r.text)) for r in df.collect())


def test_policies_and_ablations(spark, odd_docs, no_docs):
    rows = quality.ledger(odd_docs)
    failed = [r.failed for r in rows.collect()]
    few = quality.BITS["too_few_words"]
    found = {r.rule: (r.n_failed, r.n_only_this_rule) for r in quality.ablations(rows, "v1").collect()}
    assert found["too_few_words"] == (sum(bool(f & few) for f in failed), sum(f == few for f in failed))
    kept = rows.where(quality.passes("base")).count()
    assert kept == sum(not f & quality.policy_bits(quality.BASE) for f in failed)
    assert quality.ledger(no_docs).collect() == []
