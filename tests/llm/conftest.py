from __future__ import annotations

import os

import pytest

# Python workers import the library from the folder that the tests run in.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [os.getcwd(), os.environ.get("PYTHONPATH")]))

#: Made-up texts for tests: empty, null, blank, repeated, very long, odd characters.
ODD_TEXTS = [
    None, "", "   ", "\n\n", "one", "a b c a b c", "x\t  b\n \n  c \n", "Ünï 😀 çø dé", "<|endoftext|> hi", "same text", "same text",
    "\x85\x1c a b", "word " * 9000, "ab# c$ %d\nab# c$ %d\n\nab# c$ %d",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with a null key, clashing column names and nulls beside them."""
    rows = [(i if i != 5 else None, t, None if i % 3 else "x", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, size string, length int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
