"""SentencePiece encoding and decoding with the ``tokenizers`` library.

The model file is parsed here, and its normaliser, blank marker, scores and byte
fallback are rebuilt as a ``tokenizers`` pipeline, which encodes batches on
several threads.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
SLICE = 300_000

#: Texts on which a rebuilt tokenizer must agree with SentencePiece before it is used.
PROBES = ["", "  ", "a  b ", "\n\na\tb", "<s> a </s> <unk> <0x41>", "▁a ▁", "é 日本語 ①ﬁ 😀", "\x00 \u200b\xa0x"]


def fields_of(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protobuf message; fixed-width values as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield tag >> 3, message[at : at + size]
            at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says: pieces with score and type, and its settings."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_blanks: bool = True
    escape_blanks: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in fields_of(data):
            if number == 1:
                piece = dict(fields_of(value))
                model.pieces.append((piece[1].decode(), array("f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif number == 2:
                model.kind = dict(fields_of(value)).get(3, UNIGRAM)
            elif number == 3:
                spec = dict(fields_of(value))
                model.charsmap = spec.get(2, b"")
                model.dummy_prefix, model.squeeze_blanks, model.escape_blanks = (bool(spec.get(i, 1)) for i in (3, 4, 5))
        if model.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        return model

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that join to a piece, the best-scored result first."""
        ids = {p: i for i, (p, _, kind) in enumerate(self.pieces) if kind in (NORMAL, USER_DEFINED)}
        found = []
        for piece in ids:
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in ids and right in ids:
                    found.append((-self.pieces[ids[piece]][1], ids[left], ids[right]))
        return [(self.pieces[a][0], self.pieces[b][0]) for _, a, b in sorted(found)]

    def tokenizer(self) -> Tokenizer:
        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        fallback = any(p[2] == BYTE for p in self.pieces)
        if self.kind == UNIGRAM:
            built = Tokenizer(models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, fallback))
        else:
            built = Tokenizer(models.BPE(
                {p: i for i, (p, _, _) in enumerate(self.pieces)}, self.merges(),
                unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=fallback,
            ))
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze_blanks:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(MARK if self.escape_blanks else " "))
        if self.escape_blanks:
            steps.append(normalizers.Replace(" ", MARK))
        built.normalizer = normalizers.Sequence(steps)
        if self.kind == BPE and not any(MARK in piece.lstrip(MARK) for piece, _, _ in self.pieces):
            # no piece reaches into the next word, so words are merged one by one
            built.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
        built.decoder = decoders.Sequence([
            decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
            *([decoders.Strip(" ", 1, 0)] if self.dummy_prefix else []),
        ])
        return built


_CODECS: dict[int, Tokenizer] = {}


def codec(model: bytes) -> Tokenizer:
    """This worker's tokenizer for a model file's bytes, checked against SentencePiece on ``PROBES``."""
    key = hash(model)
    if key not in _CODECS:
        built = PieceModel.parse(model).tokenizer()
        theirs = sentencepiece.SentencePieceProcessor(model_proto=model)
        for probe in PROBES:
            ids = theirs.encode(probe)
            if built.encode(probe, add_special_tokens=False).ids != ids or built.decode(ids, skip_special_tokens=False) != theirs.decode(ids):
                raise ValueError(f"the rebuilt tokenizer differs from SentencePiece on {probe!r}")
        _CODECS[key] = built
    return _CODECS[key]


def slices(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about ``SLICE`` characters, so that a batch of long texts needs little memory."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= SLICE:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode(docs: DataFrame, model: bytes, text: str = "text", out: str = "ids") -> DataFrame:
    """Add ``out``, the piece ids of every whole text, as array<int>.

    A null text has no ids, like an empty one. A column of that name is
    replaced; all other columns and repeated rows stay.
    """
    docs = docs.drop(out)
    at = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType()))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = codec(model)
        for batch in batches:
            done = 0
            for part in slices([t or "" for t in batch.column(at).to_pylist()]):
                found = tokenizer.encode_batch_fast(part, add_special_tokens=False)
                ids = pa.array([array("i", e.ids) for e in found], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.slice(done, len(part)).columns, ids], names=schema.names)
                done += len(part)

    return docs.mapInArrow(add, schema)


def decode(rows: DataFrame, model: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the text that an array of piece ids stands for; null ids give an empty text."""
    rows = rows.drop(out)
    at = rows.columns.index(ids)
    schema = T.StructType([*rows.schema.fields, T.StructField(out, T.StringType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = codec(model)
        for batch in batches:
            texts = [tokenizer.decode(i.as_py() or [], skip_special_tokens=False) for i in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(add, schema)


def round_trip(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every whole text in one pass: ``key``, ``n_ids``, ``ids_crc32`` and ``restored``.

    The checksum is that of the ids as little-endian 32-bit integers. A null
    text counts as empty. Other columns of ``docs`` are ignored.
    """
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("n_ids", T.LongType()),
        T.StructField("ids_crc32", T.LongType()), T.StructField("restored", T.BooleanType()),
    ])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = codec(model)
        for batch in batches:
            sizes, sums, same = [], [], []
            for part in slices([t or "" for t in batch.column(1).to_pylist()]):
                ids = [e.ids for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
                sizes += map(len, ids)
                sums += [zlib.crc32(array("i", i).tobytes()) for i in ids]
                same += [a == b for a, b in zip(part, tokenizer.decode_batch(ids, skip_special_tokens=False))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(same, pa.bool_())], names=schema.names)

    return docs.select(F.col(key).alias(key), F.col(text).alias("text")).mapInArrow(check, schema)
