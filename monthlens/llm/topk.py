"""Exact top-k inner-product search with a three-phase uniform threshold.

Vectors are cut into slices of their components, and an object's score is the
sum of its slices' scores, each of which ranks the objects in a list of its own.

1. Gather the best of every local list and resolve those few objects: the k-th
   best total is a score that k objects reach, a safe cutoff for all others.
2. An object that reaches the cutoff must reach an equal part of it in one slice
   at least. Every list gives all entries from there on. A list whose vectors are
   too short to reach that part is not worked out.
3. Resolve the scores of those entries exactly and keep the best k.

Queries and candidates meet in blocks of bounded size. Equal vectors are one
candidate that stands for its smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthlens.session import materialize

SLICES = 2
LONGEST = (1 << 63) - 1
BLOCK = 4096
#: Blocks of queries whose best scores a task keeps before it passes them on.
HELD = 64
#: Entries whose scores are resolved at once.
ENTRIES = 1 << 16
#: Stands for no score.
NONE = -(1 << 63)


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component, as long."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and every component a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & (F.size(vector) > 0), F.lit(False))


def matrix(rows: np.ndarray, largest: float) -> np.ndarray:
    """Integers in the narrowest type in which sums of their products are exact."""
    bound = rows.shape[1] * largest * largest
    return rows.astype(np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of a and b; those beyond a long's range become its ends."""
    found = a @ b.T
    if found.dtype != np.int64:
        return found
    # long products wrap around, which leaves every sum right that fits a long in the end
    rough = a.astype(float) @ b.T.astype(float)
    beyond = (np.abs(rough) > 2.0**62) & ((np.abs(rough) >= 2.0**63) | ((found < 0) != (rough < 0)))
    return np.where(beyond, np.where(rough > 0, LONGEST, -LONGEST), found)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each row's k highest scores, in no order."""
    k = min(k, scores.shape[1])
    return np.argpartition(scores, scores.shape[1] - k, axis=1)[:, -k:]


def entries(a: np.ndarray, b: np.ndarray, cuts: list[np.ndarray], cutoff: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a and b whose score in some slice is an equal part of a's cutoff or more.

    A score is at most the product of both lengths. Queries that can't get
    there with the longest row of b are left out of a slice.
    """
    found, part = [], cutoff / len(cuts)
    length = lambda rows: np.sqrt(np.square(rows.astype(float)).sum(axis=1))
    for s in cuts:
        most = length(a[:, s]) * length(b[:, s]).max() * (1 + 1e-9)  # more than what rounding takes off
        able = np.flatnonzero(most >= part)
        if len(able):
            asked, there = np.nonzero(products(a[np.ix_(able, s)], b[:, s]) >= part[able, None])
            found.append(able[asked] * len(b) + there)
    return np.divmod(np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64), len(b))


def resolve(a: np.ndarray, b: np.ndarray, asked: np.ndarray, there: np.ndarray) -> np.ndarray:
    """The whole scores of single pairs of rows."""
    totals = np.zeros(len(asked), a.dtype)
    for at in range(0, len(asked), ENTRIES):
        some = slice(at, at + ENTRIES)
        totals[some] = np.einsum("ij,ij->i", a[asked[some]], b[there[some]])
    return totals


def blocks(vectors: DataFrame, n: int, name: str) -> DataFrame:
    """One row per block of vectors: ``name``, and arrays of their numbers and components."""
    part = F.pmod(F.xxhash64("cls"), F.lit(max(1, -(-n // BLOCK))))
    return vectors.groupBy(part.alias(name)).agg(F.collect_list(F.struct("cls", "v")).alias(f"{name}_rows"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` marks, the k other rows with the highest inner products.

    Returns ``query_id``, ``rank`` from 1, the key and ``score``. Ties go to the
    smaller key. Rows with a null key, or a vector that is null, empty or holds
    null or non-finite components, take no part; vectors of different lengths
    don't meet. Repeated rows count once. Components and scores beyond a long's range
    count as its ends.
    """
    spark = vectors.sparkSession
    keep = k + 1  # a query is among its own candidates until the end
    rows = materialize(spark, vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).alias("id"), scaled(F.col(vector), scale).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).withColumn("cls", F.xxhash64("v", F.size("v"))).dropDuplicates(["id", "cls"]))
    nth = F.row_number().over(Window.partitionBy("cls").orderBy("id"))
    members = rows.select("cls", "id").withColumn("nth", nth).where(F.col("nth") <= keep)
    distinct = materialize(spark, rows.groupBy("cls").agg(F.first("v").alias("v"), F.max("asks").alias("asks"), F.count(F.lit(1)).alias("n")))
    facts = distinct.groupBy(F.size("v").alias("dims")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asking"), F.max(F.array_max(F.transform("v", lambda x: F.abs(x.cast("double"))))).alias("largest"),
    ).collect()  # a row per vector length
    found = [members.select(F.col("cls").alias("q"), F.col("cls").alias("c"), F.lit(0).cast("long").alias("score")).limit(0)]
    for f in facts:
        if f.asking:
            same = distinct.where(F.size("v") == f.dims)
            found.append(search(blocks(same.where("asks"), f.asking, "qb"), blocks(same, f.n, "cb"), -(-f.asking // BLOCK), -(-f.n // BLOCK), keep, f.largest))
    scores = found[0]
    for more in found[1:]:
        scores = scores.unionByName(more)
    answers = scores.join(members.select(F.col("cls").alias("c"), F.col("id")), "c")
    order = [F.desc("score"), F.asc("id")]
    answers = answers.withColumn("nth", F.row_number().over(Window.partitionBy("q").orderBy(*order))).where(F.col("nth") <= keep)
    asked = rows.where("asks").select(F.col("cls").alias("q"), F.col("id").alias("query_id"))
    ranked = asked.join(answers, "q").where(F.col("id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id", "q").orderBy(*order))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def read_block(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    values = rows.values
    numbers = values.field("cls").to_numpy(zero_copy_only=False)
    return numbers, values.field("v").flatten().to_numpy(zero_copy_only=False).reshape(len(numbers), -1)


def search(asking: DataFrame, candidates: DataFrame, n_asking: int, n_candidates: int, k: int, largest: float) -> DataFrame:
    """Every candidate that can be among the k best of a query, with its score."""
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    # each pair of blocks has a key of its own: a row of a few MB that any task can take
    pairs = asking.withColumn("cb", every(n_candidates)).join(candidates.withColumn("qb", every(n_asking)), ["qb", "cb"])

    def lists(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        q, asked = read_block(batch["qb_rows"][row])
        c, there = read_block(batch["cb_rows"][row])
        a, b = matrix(asked, largest), matrix(there, largest)
        # scores near a long's ends are not taken apart, as their parts need not fit
        return q, c, a, b, np.array_split(np.arange(a.shape[1]), min(SLICES, a.shape[1]) if a.dtype != np.int64 else 1)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def pass_on() -> Iterator[pa.RecordBatch]:
            for q, top in held.values():
                asked, nth = np.nonzero(top != NONE)
                yield pa.RecordBatch.from_arrays([pa.array(q[asked]), pa.array(top[asked, nth])], names=["q", "score"])
            held.clear()

        for batch in batches:
            for row, block in enumerate(batch["qb"].to_pylist()):
                q, _, a, b, cuts = lists(batch, row)
                partial = [products(a[:, s], b[:, s]) for s in cuts]
                seen = np.sort(np.concatenate([best(p, k) for p in partial], axis=1), axis=1)
                totals = sum(np.take_along_axis(p, seen, 1) for p in partial).astype(np.int64)
                totals[:, 1:][seen[:, 1:] == seen[:, :-1]] = NONE  # an object counts once
                if block in held:
                    totals = np.concatenate([held[block][1], totals], axis=1)
                held[block] = q, np.take_along_axis(totals, best(totals, k), 1)
                if len(held) > HELD:
                    yield from pass_on()
        yield from pass_on()

    scores = pairs.mapInArrow(gather, "q long, score long")
    nth = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score")))
    cutoffs = scores.withColumn("nth", nth).where(F.col("nth") <= k).groupBy("q").agg(
        F.when(F.count(F.lit(1)) == k, F.min("score")).alias("cutoff")  # null: all candidates are among the answers
    )
    by_block = asking.select("qb", F.explode("qb_rows.cls").alias("q")).join(cutoffs, "q")
    by_block = by_block.groupBy("qb").agg(F.map_from_entries(F.collect_list(F.struct("q", "cutoff"))).alias("cutoffs"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                q, c, a, b, cuts = lists(batch, row)
                known = dict(batch["cutoffs"][row].as_py())
                if len(cuts) == 1:
                    totals = products(a, b)
                    least = np.array([NONE if known[i] is None else known[i] for i in q.tolist()])
                    asked, there = np.nonzero(totals >= least[:, None])
                    totals = totals[asked, there]
                else:
                    cutoff = np.array([-np.inf if known[i] is None else known[i] for i in q.tolist()])
                    asked, there = entries(a, b, cuts, cutoff)
                    totals = resolve(a, b, asked, there)
                    reach = totals >= cutoff[asked]
                    asked, there, totals = asked[reach], there[reach], totals[reach]
                yield pa.RecordBatch.from_arrays([pa.array(q[asked]), pa.array(c[there]), pa.array(totals.astype(np.int64))], names=["q", "c", "score"])

    return pairs.join(by_block, "qb").mapInArrow(collect, "q long, c long, score long")
