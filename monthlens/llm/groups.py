"""Reading groups of rows in a stream, and joining links into groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthlens.session import materialize


#: Links that are held at once before they are joined into groups.
HELD_LINKS = 1_000_000


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, at_least: int = 20_000) -> Iterator[pa.Table]:
    """Tables of rows in which every group is whole, from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        n += len(batch)
        if n < at_least:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if cut:
            yield table.slice(0, cut).combine_chunks()
            held, n = table.slice(cut).to_batches(), len(table) - cut
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number in the connected group of each of 0..n-1, given links a-b."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def connected(n: int, links: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """As :func:`local_components`, for links that come in parts.

    Near copies of one text are all linked to each other, so links are joined as
    they come: what is held grows with the rows and not with their pairs.
    """
    group, held, size = np.arange(n), [], 0
    for a, b in links:
        held.append((a, b))
        size += len(a)
        if size >= HELD_LINKS:
            group, held, size = _joined(group, held), [], 0
    return _joined(group, held)


def _joined(group: np.ndarray, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    a, b = (np.concatenate([first, *(link[i] for link in links)]) for i, first in enumerate((np.arange(len(group)), group)))
    return local_components(len(group), a, b)


def meeting_points(group: np.ndarray, side: np.ndarray, name: np.ndarray) -> np.ndarray:
    """One link for each row that together connect its group: the number of the row to link it to.

    Rows link to the smallest name on their side of the group, and the sides' smallest
    to each other. Rows that meet again with other rows on the other side mostly get the
    same link again, so distinct links grow with the rows and not with their meetings.
    """
    order = np.lexsort((name, side, group))
    new_group = np.concatenate([[True], np.diff(group[order]) != 0])
    new_side = new_group | np.concatenate([[True], np.diff(side[order]) != 0])
    at = np.arange(len(order))
    first, lead = (np.maximum.accumulate(np.where(new, at, 0)) for new in (new_group, new_side))
    to = np.empty_like(order)
    to[order] = order[np.where(new_side, first, lead)]
    return to


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is connected to, for every id in ``links`` (a, b).

    Each pass takes the smallest root among an id's neighbours and then that
    root's root, so long chains close in a few passes. Passes are written to the
    shared checkpoint folder, which keeps the plan short.
    """
    spark = links.sparkSession
    both = materialize(spark, links.where("a <> b").select("a", "b").unionByName(links.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    roots = materialize(spark, both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select("id", F.least("id", "low").alias("root")))
    while True:
        near = both.join(roots, F.col("b") == F.col("id")).groupBy("a").agg(F.min("root").alias("low"))
        lower = roots.join(near, F.col("id") == F.col("a")).select("id", F.col("root").alias("was"), F.least("root", "low").alias("root"))
        above = roots.select(F.col("id").alias("up"), F.col("root").alias("top"))
        roots = materialize(spark, lower.join(above, F.col("root") == F.col("up")).select("id", "was", F.least("root", "top").alias("root")))
        if roots.where("was <> root").isEmpty():
            return roots.select("id", "root")
        roots = roots.select("id", "root")
