"""Byte-level BPE token ids of whole texts, from a ``tokenizers`` definition.

Such a vocabulary never merges bytes across the start of a run of blanks, so
the ids of a chunk (blanks and the word after them) do not depend on its
neighbours. Each worker keeps the ids of chunks it has seen, in a table of
bounded size, and encodes only new ones, with ``tiktoken`` on the same merges,
which is several times faster on short strings. Texts that hold one of the
vocabulary's added tokens go to ``tokenizers`` itself, and so do all texts where
the vocabulary cuts words in another way, which a few probes show.
"""

from __future__ import annotations

import json
import re
from array import array

import tiktoken
from tokenizers import Tokenizer

#: How vocabularies of this family cut a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNKS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_BLANKS = re.compile(r"[^\S \n]")
KEPT_CHUNKS = 500_000
#: Texts on which other ways to cut words give other ids.
PROBES = [
    "", "  ", " a  b ", "\n\na\tb\r\n c", "it's IT'S we'll they'VE", "x1234567 12,345.67", "foo_bar(baz); //--==>", "é 日本語 ①ﬁ 😀", "\x00 \u200b\xa0x \u3000 y",
    "HelloWorld helloWORLD", "e\u0301 नमस्ते",
]

_ENCODERS: dict[int, ByteEncoder] = {}


def byte_of_letter() -> dict[str, int]:
    """The byte each letter of the vocabulary stands for: printable Latin-1 for itself, the rest from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        added = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.added = sorted(added)
        letters = byte_of_letter()
        vocab = json.loads(definition)["model"]["vocab"]
        ranks = {bytes(letters[c] for c in piece): i for piece, i in vocab.items() if piece not in added}
        self.fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}
        self.alike = True
        self.alike = all(self.encode(p) == self.by_definition(p) for p in PROBES)

    def by_definition(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if not self.alike or any(a in text for a in self.added):
            return self.by_definition(text)
        if OTHER_BLANKS.search(text):
            return array("I", self.fast.encode_ordinary(text)).tobytes()
        known, chunks = self.known, CHUNKS.findall(text)
        found = list(map(known.get, chunks))
        if None in found:
            if len(known) > KEPT_CHUNKS:
                known.clear()
            encode = self.fast.encode_ordinary
            for i, ids in enumerate(found):
                if ids is None:
                    chunk = chunks[i]
                    ids = known.get(chunk)
                    if ids is None:
                        ids = known[chunk] = array("I", encode(chunk)).tobytes()
                    found[i] = ids
        return b"".join(found)


def encoder(definition: str) -> ByteEncoder:
    """This worker's encoder for a tokenizer definition (JSON text), made once."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = ByteEncoder(definition)
    return _ENCODERS[key]
