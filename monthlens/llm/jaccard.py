"""Joining texts that share most of their word shingles, with a MinHash LSH forest.

Every text gets a MinHash signature, cut into labels, one for each tree. Sorted by
their labels, the texts of a tree form a prefix trie, and those with a common prefix
are candidates. Prefixes start at full depth. As long as pairs as unlike as those
found so far could still be missed, they are shortened and the texts that newly meet
are compared, until such pairs meet in some tree with the target recall. Candidates
whose whole signatures agree well enough form groups, and inside these the shingle
sets themselves are compared.

Texts with equal shingle sets are one class throughout, so copies are never
paired with each other, and large groups are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthlens.llm.groups import components, connected, local_components, meeting_points, whole_groups
from monthlens.llm.shingles import mix, shingle_sets
from monthlens.session import materialize

TREES = 20
DEPTH = 8
#: Bytes of a MinHash that a signature keeps.
LEVEL = 2
RECALL = 0.999
BLOCK = 1000
#: Standard deviations that a signature's estimate may lie below the threshold.
LEEWAY = 3.5


def prefix_depth(similarity: float, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which pairs of a similarity meet in some tree with the target recall."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Per row: its id, class of equal shingle sets and signature, ``LEVEL`` bytes for each level of each tree."""
    schema = "id long, body long, cls long, signature binary"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.arange(TREES * DEPTH, dtype=np.uint32)
        for batch in batches:
            classes, signatures = [], []
            for found in shingle_sets(batch.column(2), size):
                if not len(found):
                    classes.append(None), signatures.append(None)
                    continue
                classes.append(int(mix(found).sum().astype(np.int64)))
                low = np.full(len(steps), 0xFFFFFFFF, np.uint32)
                for part in np.array_split(found, len(found) // 4096 + 1):
                    a, b = part.astype(np.uint32), (part >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
                    x = a[None, :] + steps[:, None] * b[None, :]
                    low = np.minimum(low, (x ^ (x >> np.uint32(15))).min(axis=1))
                signatures.append(mix(low.astype(np.uint64)).astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(classes, pa.int64()), pa.array(signatures, pa.binary())],
                names=["id", "body", "cls", "signature"],
            )

    return docs.mapInArrow(add, schema)


def label(levels: int) -> Column:
    """The first ``levels`` levels of a signature's label in ``tree``."""
    return F.substring("signature", F.col("tree") * (DEPTH * LEVEL) + 1, F.lit(levels * LEVEL))


def prefix_sharers(classes: DataFrame, depth: int, compared: int) -> DataFrame:
    """Classes that share a prefix of ``depth`` levels, but not all one of ``compared``: with its key and their number ``n``."""
    keyed = classes.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))).select(
        "cls", "tree", F.xxhash64("tree", label(depth)).alias("prefix"), F.xxhash64(label(compared)).alias("longer")
    )
    sizes = keyed.groupBy("prefix").agg(F.count(F.lit(1)).alias("n"), F.min("longer").alias("low"), F.max("longer").alias("high"))
    shared = sizes.where((F.col("n") > 1) & ((F.col("low") < F.col("high")) | F.lit(depth == compared))).select("prefix", "n")
    return keyed.drop("longer").join(shared, "prefix").join(classes.select("cls", "signature"), "cls").withColumn("label", label(DEPTH))


def walk_forest(classes: DataFrame, threshold: float, recall: float = RECALL) -> DataFrame:
    """Links (a, b) between classes that look alike, with prefixes as short as the target recall needs.

    What it needs depends on the least similar pair found: where all pairs are
    close copies, long prefixes find them. As long as there is none, or one near
    the threshold, pairs at the threshold must be found.
    """
    depth, compared, found = DEPTH, DEPTH, None
    while True:
        tasks = in_blocks(prefix_sharers(classes, depth, compared), "prefix", "n", "cls")
        links = materialize(classes.sparkSession, alike_by_signature(tasks, threshold, 0 if found is None else compared))
        found = links if found is None else found.unionByName(links)
        least = found.agg(F.min("least")).first()[0]
        needed = prefix_depth(max(threshold, least or 0), recall)
        if needed >= depth:
            return found.select("a", "b")
        depth, compared = needed, depth


def in_blocks(rows: DataFrame, group: str, n: str, member: str) -> DataFrame:
    """Deal each group of ``n`` rows into blocks, and every row to each pair of blocks it is part of.

    ``task`` names a pair of blocks; ``side`` is 0 in the first, 1 in the second
    and 2 where a block meets itself.
    """
    parts = F.ceil(F.col(n) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(member), parts)
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    return rows.withColumns({"_own": own, "_other": other}).withColumns({
        "task": F.when(parts == 1, F.col(group)).otherwise(F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))),
        "side": F.when(F.col("_own") == F.col("_other"), 2).when(F.col("_own") < F.col("_other"), 0).otherwise(1),
    }).drop("_own", "_other")


def alike_by_signature(rows: DataFrame, threshold: float, compared: int) -> DataFrame:
    """Links that join classes whose signatures agree, as few as connect them in each task.

    Rows are sorted by label, so those below one node of the trie are neighbours.
    Pairs that share ``compared`` levels have been compared before (0: none have).
    ``least`` is the lowest similarity, by signature, of the pairs found along with a link.
    """
    def pairs(task: np.ndarray, side: np.ndarray, node: np.ndarray, marks: np.ndarray, least: list[float]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        share = threshold - LEEWAY * (threshold * (1 - threshold) / marks.shape[1]) ** 0.5
        a = np.arange(len(task) - 1)
        for step in range(1, len(task)):  # rows of a task that are `step` apart
            a = a[a + step < len(task)]
            a = a[task[a] == task[a + step]]
            if not len(a):
                return
            pair = a[(side[a] == 2) | (side[a] != side[a + step])]
            if compared:
                pair = pair[node[pair] != node[pair + step]]
            agree = np.count_nonzero(marks[pair] == marks[pair + step], axis=1) / marks.shape[1]
            same = agree >= share
            least[0] = min(least[0], agree[same].min(initial=1.0))
            yield pair[same], pair[same] + step

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            task, side, cls = (table[c].to_numpy() for c in ("task", "side", "cls"))
            labels = np.frombuffer(b"".join(table["label"].to_pylist()), np.uint8).reshape(len(table), -1)[:, : compared * LEVEL]
            node = np.concatenate([[0], np.cumsum((labels[1:] != labels[:-1]).any(axis=1))])
            marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(table), -1)
            least = [1.0]
            to = meeting_points(connected(len(table), pairs(task, side, node, marks, least)), side, cls)
            linked = np.flatnonzero(to != np.arange(len(table)))
            yield pa.RecordBatch.from_arrays([pa.array(cls[linked]), pa.array(cls[to[linked]]), pa.array(np.full(len(linked), least[0]))], names=["a", "b", "least"])

    columns = rows.select("task", "side", "cls", "label", "signature")
    return columns.repartition("task").sortWithinPartitions("task", "label").mapInArrow(link, "a long, b long, least double")


def verify(rows: DataFrame, threshold: float, size: int) -> DataFrame:
    """Compare the shingle sets of each task's texts: class, a class connected to it (itself if none) and number of linked rows."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", 500):
            task, side, cls, copies = (table[c].to_numpy() for c in ("task", "side", "cls", "copies"))
            sets = list(shingle_sets(table["text"].combine_chunks(), size))
            edges = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1), len(task)]
            for start, stop in zip(edges[:-1], edges[1:]):
                n, own = stop - start, sets[start:stop]
                lengths = np.array([len(s) for s in own])
                holder = np.repeat(np.arange(n), lengths)
                _, shingle = np.unique(np.concatenate(own), return_inverse=True)
                held_by = holder[np.argsort(shingle, kind="stable")]
                ends = np.cumsum(np.bincount(shingle))
                starts = ends - np.bincount(shingle)
                links, found = np.zeros(n, np.int64), []
                at = 0
                for i in range(n):
                    mine = shingle[at : at + lengths[i]]
                    at += lengths[i]
                    count = ends[mine] - starts[mine]
                    places = np.arange(count.sum()) + np.repeat(starts[mine] - np.cumsum(count) + count, count)
                    common = np.bincount(held_by[places], minlength=n)
                    near = common >= threshold * (lengths + lengths[i] - common) - 1e-9
                    near[i] = False
                    near &= (side[start:stop] == 2) | (side[start:stop] != side[start + i])
                    near = np.flatnonzero(near)
                    links[i] = copies[start + near].sum()
                    found.append((np.full(len(near), i), near))
                a, b = (np.concatenate([f[i] for f in found]) for i in (0, 1))
                to = meeting_points(local_components(n, a, b), side[start:stop], cls[start:stop])
                yield pa.RecordBatch.from_arrays([pa.array(cls[start:stop]), pa.array(cls[start + to]), pa.array(links)], names=["cls", "near", "links"])

    return rows.select("task", "side", "cls", "copies", "text").repartition("task").sortWithinPartitions("task").mapInArrow(compare, "cls long, near long, links long")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``group_id``, ``n_links`` and ``text_hash``.

    Two texts are linked if the Jaccard similarity of their sets of ``size``-word
    shingles is ``threshold`` or more; a group is all texts connected by links,
    named by its smallest key, and ``n_links`` counts the other rows that a row
    is linked to. ``text_hash`` (``xxhash64``) tells rows that share a key apart.
    Texts without words, nulls included, are linked to nothing.
    Rows with a null key are not compared. Keys are whole numbers; other columns
    are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("body"), F.col(text).alias("text"))
    rows = materialize(spark, sketch(source, size))
    classes = materialize(spark, rows.where("cls is not null and id is not null").groupBy("cls").agg(
        F.min("id").alias("id"), F.min_by("body", "id").alias("body"), F.count(F.lit(1)).alias("copies"),
        F.any_value("signature").alias("signature"),
    ))
    groups = components(walk_forest(classes, threshold))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("n"))
    compared = groups.join(sizes, "root").join(classes.select(F.col("cls").alias("id"), F.col("id").alias("doc"), "body", "copies"), "id")
    texts = source.select(F.col("id").alias("doc"), "body", "text").dropDuplicates(["doc", "body"])
    tasks = in_blocks(compared.withColumnRenamed("id", "cls").join(texts, ["doc", "body"]), "root", "n", "cls")
    checked = materialize(spark, verify(tasks.drop("root"), threshold, size))
    joined = components(checked.select(F.col("cls").alias("a"), F.col("near").alias("b")))
    links = checked.groupBy("cls").agg(F.sum("links").alias("links"))
    top = F.coalesce("root", "cls")
    named = (
        classes.select("cls", "id", "copies")
        .join(joined.withColumnRenamed("id", "cls"), "cls", "left").join(links, "cls", "left")
        .select("cls", top.alias("top"), "id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    smallest = named.groupBy("top").agg(F.min("id").alias("group_id"))
    grouped = named.join(smallest, "top").select("cls", "group_id", "n_links")
    return rows.select("id", "cls", "body").join(grouped, "cls", "left").select(
        F.col("id").alias(key),
        F.when(F.col("id").isNotNull(), F.coalesce("group_id", "id")).alias("group_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
        F.col("body").alias("text_hash"),
    )
