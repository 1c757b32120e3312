"""Dealing records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthlens.llm.numbering import number_rows


def rendezvous_shard(key: Sequence[Column], weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that wins a record's key.

    Every shard draws a uniform number from a hash of the key and its own
    number, and the smallest ``-ln(u) / weight`` wins, so a shard gets a share
    of the keys in proportion to its weight. A further shard changes no other
    draw: it takes the keys it wins and no key moves between the old ones.
    A weight of 0 leaves a shard empty.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one at least must be positive")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            u = (F.shiftrightunsigned(F.xxhash64(*key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
            draws.append(F.struct((-F.log(u) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def assign_shards(
    docs: DataFrame, weights: Sequence[float], grown: Sequence[float] | None = None,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per record: its size, text checksum, shard and slot in the shard.

    ``slot`` counts 0, 1, 2, ... within a shard. ``grown`` gives the weights
    after a change of the shard count, and ``grown_shard`` the shard then.
    A null text counts as empty; records with a null key are told apart by
    nothing but their key and so share a shard. Repeated rows are all kept.
    Other columns of ``docs`` are ignored.
    """
    k = F.col(key)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        k.alias(key),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        rendezvous_shard([k], weights).alias("shard"),
        (rendezvous_shard([k], grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    return number_rows(rows, "shard", [key, "text_crc32", "size"], "slot")
