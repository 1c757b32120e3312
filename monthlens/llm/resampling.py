"""Importance resampling of documents towards a target set of texts.

Words and pairs of neighbouring words are hashed to buckets. A bucket's gain tells
how much more often the target texts hold it than the documents do, and a document
weighs the mean gain of its features. Adding Gumbel noise to the weights and taking
the highest scores draws without replacement, in proportion to the exponential of
the weights.

The lowest score still drawn is found without sorting all documents: a quantile
sketch gives a bracket around it, exact counts outside the bracket confirm or widen
it, and only what lies inside is sorted.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthlens.llm.numbering import unused
from monthlens.session import materialize

BUCKETS = 10000
#: Digits, lower-case letters and everything beyond ASCII, in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
#: Bytes of a long text that are split into words at a time.
SLICE = 1 << 20
#: How far from the wanted share of rows the first bracket reaches, on either side.
REACH = 0.002


def feature_buckets(text: str | None) -> Iterator[tuple[np.ndarray, int]]:
    """Buckets of a text's words and word pairs, with the number of words, slice by slice."""
    body = (text or "").encode("utf-8", "replace").lower()  # of bytes: A to Z alone
    at, before = 0, None
    while at < len(body):
        gap = GAP.search(body, at + SLICE)
        end = gap.start() if gap else len(body)
        words = WORD.findall(body, at, end)
        at = end
        if not words:
            continue
        single = [zlib.crc32(word) for word in words]
        # the checksum of "a b" goes on from that of "a"
        first, second = (single[:-1], words[1:]) if before is None else ([before, *single[:-1]], words)
        pairs = [zlib.crc32(b" " + word, start) for word, start in zip(second, first)]
        before = single[-1]
        yield np.array(single + pairs, np.int64) % BUCKETS, len(words)


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for body in batch.column(0):
                for buckets, _ in feature_buckets(body.as_py()):
                    held += np.bincount(buckets, minlength=BUCKETS)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], names=["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    for r in texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r.bucket] = r.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's shares in target and source, smoothed by one."""
    every_source, every_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * every_source / ((s + 1) * every_target))) for s, t in zip(source.tolist(), target.tolist())]
    )


def weigh(docs: DataFrame, gains: np.ndarray, key: str, text: str) -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight``: the mean gain, rounded down; 0 without features."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((len(batch), 3), np.int64)
            for row, body in enumerate(batch.column(1)):
                for buckets, words in feature_buckets(body.as_py()):
                    rows[row] += words, len(buckets), gains[buckets].sum()
            weight = rows[:, 2] // np.maximum(rows[:, 1], 1)
            columns = [batch.column(0), pa.array(rows[:, 0]), pa.array(rows[:, 1]), pa.array(weight)]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(add, f"`{key}` {kind}, n_words long, n_features long, weight long")


def gumbel(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, rounded down, fixed by the seed and the key; a null key counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(drawn)))


def in_order(rows: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Add ``out``: 1, 2, 3, ... in ``order`` over all rows, sorted in ranges that each fit a task."""
    place = unused(rows, "place")
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(place, F.monotonically_increasing_id())
    ranged = materialize(rows.sparkSession, ranged)
    # a number holds the range in its upper bits and the place in it in the lower 33
    part = F.shiftright(place, 33)
    sizes = sorted(ranged.groupBy(part.alias("part")).count().collect())  # a row per range
    starts, before = {}, 0
    for r in sizes:
        starts[r["part"]] = before
        before += r["count"]
    if not starts:
        return ranged.withColumn(out, F.lit(0).cast("long")).drop(place)
    start = F.create_map(*[F.lit(x).cast("long") for item in starts.items() for x in item])[part]
    return ranged.withColumn(out, start + F.col(place).bitwiseAND((1 << 33) - 1) + 1).drop(place)


def bracket(rows: DataFrame, k: int, n: int, score: str = "score") -> tuple[int, int, int]:
    """Scores (low, high) around the k-th highest of n, and how many rows lie above high."""
    reach = REACH
    while True:
        shares = [max(0.0, 1 - k / n - reach), min(1.0, 1 - k / n + reach)]
        low, high = rows.select(F.percentile_approx(score, shares, int(4 / REACH))).first()[0]
        above, inside = rows.select(F.count_if(F.col(score) > high), F.count_if(F.col(score).between(low, high))).first()
        if above < k <= above + inside:
            return low, high, above
        reach *= 4  # at one, the bracket holds every row


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, likelier the more they are like ``target``.

    Returns every document's key, ``n_words``, ``n_features``, ``weight``, ``score``
    and ``rank``: 1, 2, 3, ... by falling score among those drawn, ties to the
    smaller key, null for the others. Null and empty texts hold no feature and
    weigh 0. Rows with equal keys and texts are drawn each by itself; a null key
    comes before others. No other column of ``docs`` is used. An empty target
    favours the words that the documents hold least.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    scored = weigh(docs, gains, key, text).withColumn("score", F.col("weight") + gumbel(F.col(key), seed))
    scored = materialize(spark, scored)
    unranked = F.lit(None).cast("long").alias("rank")
    eligible = scored.where(F.col("n_words") >= least_words)
    n = eligible.count()
    k = percent * n // 100
    if not k:
        return scored.select("*", unranked)
    order = [F.desc("score"), F.asc(key)]
    low, high, above = bracket(eligible, k, n)
    inside = in_order(eligible.where(F.col("score").between(low, high)).select(key, "score"), order, "nth")
    last = inside.where(F.col("nth") == k - above).first()
    # rows that equal the last one drawn are told apart by their rank alone
    same_or_smaller = F.col(key).isNull() if last[key] is None else F.col(key).isNull() | (F.col(key) <= F.lit(last[key]))
    reaches = (F.col("n_words") >= least_words) & ((F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & same_or_smaller))
    ranked = in_order(scored.where(reaches), order, "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return ranked.unionByName(scored.where(~reaches).select("*", unranked))
