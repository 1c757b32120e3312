"""Packing token sequences into fixed-length training sequences with minimum bin slack.

Documents become pieces of at most ``capacity`` tokens. Packing needs only how
many pieces there are of each length, at most ``capacity`` numbers whatever the
size of the corpus, so the plan is made from that histogram and then dealt out
to the pieces by a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthlens.llm.numbering import number_rows
from monthlens.llm.tokens import encoder
from monthlens.session import materialize

CAPACITY = 2048
END_ID = 0


def fullest_combination(counts: dict[int, int], room: int) -> list[int]:
    """The lengths, out of ``counts`` with repeats, whose sum is the largest up to ``room``.

    Bit s of ``reached`` says that some of the lengths seen so far add up to s.
    Long lengths are tried first, and the search ends when ``room`` is met.
    """
    reached, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, take = min(counts[length], room // length), 1
        while left > 0:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= (reached << (length * take)) & mask
            left -= take
            take *= 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * take
            total -= length * take
    return chosen


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """(lengths in a bin, number of such bins), until every piece has a place.

    Each bin takes the longest piece left and the fullest combination of others
    beside it. The same combination serves as many bins as the counts allow, so
    the work depends on the number of different lengths only.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    plan = []
    while left:
        longest = max(left)
        rest = dict(left)
        rest[longest] -= 1
        room = capacity - longest
        bin_ = [longest, *fullest_combination({k: n for k, n in rest.items() if 0 < k <= room and n > 0}, room)]
        used = {k: bin_.count(k) for k in set(bin_)}
        times = min(left[k] // n for k, n in used.items())
        plan.append((bin_, times))
        for k, n in used.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
    return plan


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: key, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    ``tokenizer`` is the tokenizer's definition (JSON text). A document is its
    ids and one end id. Longer documents than ``capacity`` are cut from their
    end, so only the first piece may be shorter. A null text counts as empty.
    """
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, body in enumerate(batch.column(1)):
                ids = memoryview(encode(body.as_py() or "") + end)
                size = len(ids) // 4
                at, piece, stop = 0, 0, (size - 1) % capacity + 1
                while at < size:
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at)
                    lengths.append(stop - at)
                    sums.append(zlib.crc32(ids[4 * at : 4 * stop]))
                    at, piece, stop = stop, piece + 1, stop + capacity
            keys = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                names=schema.names,
            )

    return docs.select(F.col(key).alias(key), F.col(text).alias("text")).mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    Sequences are gapless from offset 0 and hold at most ``capacity`` tokens.
    ``pieces`` is read twice and should be a stored table. An empty table gives
    an empty result.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    places, first_bin, taken = [], 0, dict.fromkeys(counts, 0)
    for bin_, times in plan_bins(counts, capacity):
        offset = 0
        for length in dict.fromkeys(bin_):
            n = bin_.count(length)
            places.append((length, taken[length], taken[length] + n * times, n, first_bin, offset))
            taken[length] += n * times
            offset += n * length
        first_bin += times
    spots = spark.createDataFrame(places, "_length long, _from long, _to long, _each long, _bin long, _offset long")
    numbered = number_rows(pieces, "length", [key, "piece", "ids_crc32"], "_nth")
    at = F.col("_nth") - F.col("_from")
    return (
        numbered.join(
            F.broadcast(spots),  # a few rows per length
            (F.col("length") == F.col("_length")) & (F.col("_nth") >= F.col("_from")) & (F.col("_nth") < F.col("_to")),
        )
        .withColumn("sequence_id", F.col("_bin") + F.floor(at / F.col("_each")))
        .withColumn("offset", F.col("_offset") + at % F.col("_each") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize, cut and pack whole documents: one row per piece with its place.

    Repeated rows are packed each; null and empty texts take one token, the end
    id. Other columns of ``docs`` are ignored.
    """
    return pack_pieces(materialize(docs.sparkSession, tokenize_pieces(docs, tokenizer, capacity, key, text)), capacity, key)
