"""Removing passages that already stand earlier in a corpus, to the byte.

Suffixes of all texts are compared to a depth of ``DEPTH`` bytes. No full suffix
order is built: a sample of positions stands for most of them.

* Sample. A few positions are picked by their content, so that two equal strings
  of ``DEPTH`` bytes always hold a picked position at the same place. A difference
  cover, which picks by position alone, needs several times as many.
* Sort the samples. Each is named by the bytes at the picked position and by a
  hash of all that the suffixes which share it cover. Equal names mean equal
  text, and all but the first in order are repeats.
* Merge the rest. Where names differ though the picked bytes agree, some suffixes
  may still be equal. Only these are spelled out and compared one by one; of
  those that agree on ``DEPTH`` bytes, all but the first in text order are repeats.

Most text is settled by its samples, about one for 35 bytes, and nothing larger
than a sample's place and names moves between machines for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthlens.llm.numbering import unused
from monthlens.llm.shingles import BYTE_HASH, INVERSE, ODD, mix, powers
from monthlens.session import materialize

DEPTH = 100
GRAM = 32
REACH = DEPTH - GRAM + 1
#: A place packs where a run of suffixes starts, a tag of its text and how many there are.
START, TAG, COUNT = 28, (1 << 21) - 1, 127
#: Suffixes whose positions are picked in one go.
SPAN = 1 << 22
POWERS = powers(INVERSE, 1 << 16)
#: Remaining suffixes of one picked text that may meet in a task; more are dealt out by their own text.
MEET = 1_000_000


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on."""
    found, n = BYTE_HASH[data], 1
    while n < GRAM:
        found = found[:-n] * ODD + mix(found[n:])
        n *= 2
    return found


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    n = 1
    while 2 * n <= width:
        values = np.minimum(values[:-n], values[n:])
        n *= 2
    return np.minimum(values[: len(values) - width + n], values[width - n :]) if width > n else values


def picked_positions(grams: np.ndarray, span: int = SPAN) -> np.ndarray:
    """For each suffix of ``DEPTH`` bytes, the position in it whose gram has the lowest hash; the first of equal ones.

    Works on ``span`` suffixes at a time, as a hash leaves no room for larger positions.
    """
    low = np.uint64((1 << START) - 1)
    found = []
    for at in range(0, len(grams) - REACH + 1, span):
        part = grams[at : at + span + REACH - 1]
        found.append((lowest((part & ~low) | np.arange(len(part), dtype=np.uint64), REACH) & low) + np.uint64(at))
    return np.concatenate(found)


def samples(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of suffixes that share a picked position: its name, the run's name, start and count."""
    grams = gram_hashes(data)
    picked = picked_positions(grams)
    start = np.flatnonzero(np.concatenate([[True], picked[1:] != picked[:-1]]))
    count = np.diff(np.append(start, len(picked)))
    spread = powers(ODD, len(grams))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * spread)])
    stop = start + count + REACH - 1
    # dividing by the power at the start makes the name independent of where the run stands
    name = mix((sums[stop] - sums[start]) * inverse_powers(len(grams))[start] + count.astype(np.uint64))
    return grams[picked[start]], name, start, count


def inverse_powers(n: int) -> np.ndarray:
    global POWERS
    if len(POWERS) < n:
        POWERS = powers(INVERSE, 2 * n)
    return POWERS


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def name_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per run of suffixes. Repeats within a batch are settled here and marked by a null run."""
    for batch in batches:
        found = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            if len(data) >= DEPTH:
                anchor, run, start, count = samples(np.frombuffer(data, np.uint8))
                place = (start.astype(np.int64) << START) | ((hash_tag(data) & TAG) << 7) | count
                found.append((anchor, run, np.full(len(start), doc, np.int64), place))
        if not found:
            continue
        anchor, run, doc, place = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((place, doc, run))
        anchor, run, doc, place = anchor[order], run[order], doc[order], place[order]
        head = first_of_run(run)
        settled = (run == run[head]) & ((doc != doc[head]) | (place >> START != place[head] >> START))
        spread = np.where(settled, mix(doc.view(np.uint64) + place.view(np.uint64)), anchor)
        yield pa.RecordBatch.from_arrays(
            [signed(spread), pa.array(run.view(np.int64), mask=settled), pa.array(doc), pa.array(place)], names=["anchor", "run", "doc", "place"]
        )


def hash_tag(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=4).digest(), "little")


def first_of_run(*keys: np.ndarray) -> np.ndarray:
    """For each row of sorted keys, the position of the first row with the same keys."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def settle_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor, run and text order: repeats, and runs whose suffixes remain to be merged.

    A stream: all that is kept of an anchor is its first row and the first of the current run.
    """
    kept: list[np.ndarray] | None = None
    waiting = True  # the anchor's first row has not been passed on
    for batch in batches:
        is_null = np.asarray(batch.column(1).is_null())
        columns = [c.fill_null(0).to_numpy() for c in batch.columns]
        done = [c[is_null] for c in columns[2:]]
        rows = [c[~is_null] for c in columns]
        if not len(rows[0]):
            yield settled_rows(done[0], done[1], np.zeros(0, np.int64), False)
            continue
        old = 0
        if kept is not None:
            old = len(kept[0])
            rows = [np.concatenate([k, r]) for k, r in zip(kept, rows)]
        anchor, run, doc, place = rows
        head, top = first_of_run(anchor, run), first_of_run(anchor)
        at = np.arange(len(anchor))
        fresh = at >= old
        repeat = fresh & (head != at) & ((doc != doc[head]) | (place >> START != place[head] >> START))
        yield settled_rows(np.concatenate([done[0], doc[repeat]]), np.concatenate([done[1], place[repeat]]), anchor[:0], False)
        other = fresh & (head == at) & (top != at)  # a further run at an anchor
        first = np.unique(top[other])
        if not waiting:
            first = first[first != 0]
        remain = np.union1d(first, np.flatnonzero(other))
        yield settled_rows(doc[remain], place[remain], anchor[remain], True)
        last = top[-1]
        waiting = not (other & (top == last)).any() and (waiting if last == 0 and old else True)
        keep = np.unique([last, head[-1]])
        kept = [c[keep] for c in rows]


def settled_rows(doc: np.ndarray, place: np.ndarray, anchor: np.ndarray, remain: bool) -> pa.RecordBatch:
    key = pa.array(anchor, pa.int64()) if remain else pa.nulls(len(doc), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(place), key], names=["doc", "place", "anchor"])


def suffix_hashes(grams: np.ndarray, offset: np.ndarray, seed: np.ndarray | np.uint64) -> np.ndarray:
    """Hash of the ``DEPTH`` bytes from each offset on, from the hashes of their grams."""
    found = seed
    for step in (0, GRAM, 2 * GRAM, DEPTH - GRAM):
        found = mix(found * ODD + grams[np.minimum(offset + step, len(grams) - 1)])
    return found


def dealt_out(suffix: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """A row per suffix, keyed by its text. Repeats within the batch are settled: they have empty bytes."""
    order = np.lexsort((place, doc, suffix))
    suffix, doc, place = suffix[order], doc[order], place[order]
    head = first_of_run(suffix)
    settled = (doc != doc[head]) | (place != place[head])
    key = np.where(settled, mix(doc.view(np.uint64) + place.view(np.uint64)), suffix)
    return pa.RecordBatch.from_arrays(
        [signed(key), pa.array(doc), pa.array(place), pa.array([b"" if s else None for s in settled], pa.binary())],
        names=["anchor", "doc", "place", "bytes"],
    )


def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every run of suffixes that remains to be merged, or a row per suffix where too many would meet."""
    for batch in batches:
        docs, anchors, places, parts, single = [], [], [], [], []
        for doc, text, runs in zip(batch["doc"].to_pylist(), batch["text"], batch["runs"]):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            tag = hash_tag(data) & TAG
            for run in runs.as_py():
                place = run["place"]
                if place >> 7 & TAG == tag:
                    start = place >> START
                    if run["crowded"]:
                        grams = gram_hashes(np.frombuffer(data[start : start + (place & COUNT) + DEPTH - 1], np.uint8))
                        at = np.arange(place & COUNT)
                        single.append((suffix_hashes(grams, at, np.uint64(1)), np.full(len(at), doc), ((start + at) << START) | (tag << 7) | 1))
                        continue
                    docs.append(doc), anchors.append(run["anchor"]), places.append(place)
                    parts.append(data[start : start + (place & COUNT) + DEPTH - 1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors, pa.int64()), pa.array(docs, pa.int64()), pa.array(places, pa.int64()), pa.array(parts, pa.binary())],
            names=["anchor", "doc", "place", "bytes"],
        )
        if single:
            yield dealt_out(*(np.concatenate(x) for x in zip(*single)))


def merge_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among the suffixes of runs that share an anchor, from rows sorted by anchor and text order.

    Only hashes of an anchor's earlier suffixes, at most ``MEET``, are kept from
    batch to batch, and of suffixes that were dealt out only the last first one.
    """
    seen, current = np.zeros(0, np.uint64), None
    first_one = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch["bytes"]), -1).to_numpy(zero_copy_only=False)
        done, alone = batch.filter(pa.array(size == 0)), batch.filter(pa.array(size == -1))
        yield pa.RecordBatch.from_arrays([done["doc"], done["place"]], names=["doc", "place"])
        if len(alone):
            key, doc, place = (np.concatenate([f, alone[c].to_numpy()]) for f, c in zip(first_one, ("anchor", "doc", "place")))
            head = first_of_run(key)
            again = (doc != doc[head]) | (place != place[head])
            again[: len(first_one[0])] = False
            yield pa.RecordBatch.from_arrays([pa.array(doc[again]), pa.array(place[again])], names=["doc", "place"])
            first_one = [x[head[-1:]] for x in (key, doc, place)]
        batch = batch.filter(pa.array(size > 0))
        if not len(batch):
            continue
        anchor, doc, place = (batch[c].to_numpy() for c in ("anchor", "doc", "place"))
        grams = gram_hashes(np.frombuffer(b"".join(batch["bytes"].to_pylist()), np.uint8))
        count = place & COUNT
        size = count + DEPTH - 1
        offset = np.repeat(np.cumsum(size) - size - np.cumsum(count) + count, count) + np.arange(count.sum())
        row = np.repeat(np.arange(len(anchor)), count)
        suffix = suffix_hashes(grams, offset, mix(anchor[row].view(np.uint64)))
        where = np.arange(len(suffix)) - np.repeat(np.cumsum(count) - count, count) + (place >> START)[row]
        order = np.lexsort((where, doc[row], suffix))
        head = order[first_of_run(suffix[order])]
        again = np.zeros(len(suffix), bool)
        again[order] = (head != order) & ((doc[row][head] != doc[row][order]) | (where[head] != where[order]))
        if current is not None and anchor[0] == current:
            again |= np.isin(suffix, seen)
        else:
            seen = seen[:0]
        tail = anchor[row] == anchor[-1]
        seen = np.union1d(seen if anchor[0] == anchor[-1] else seen[:0], suffix[tail])
        current = anchor[-1]
        # neighbouring repeats of a run make one row
        at = np.flatnonzero(again)
        if not len(at):
            continue
        first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (row[at][1:] != row[at][:-1])]))
        length = np.diff(np.append(first, len(at)))
        start = at[first]
        packed = (where[start] << START) | (place[row[start]] & (TAG << 7)) | length
        yield pa.RecordBatch.from_arrays([pa.array(doc[row[start]]), pa.array(packed)], names=["doc", "place"])


def covered(data: bytes, places: list[int] | None) -> np.ndarray:
    """Which bytes the repeated strings at ``places`` cover."""
    change = np.zeros(len(data) + 1, np.int32)
    if places:
        p = np.array(places, np.int64)
        p = p[(p >> 7 & TAG) == (hash_tag(data) & TAG)]
        np.add.at(change, p >> START, 1)
        np.add.at(change, (p >> START) + (p & COUNT) + DEPTH - 1, -1)
    return np.cumsum(change[:-1]) > 0


def whole_characters(data: bytes, gone: np.ndarray) -> np.ndarray:
    """``gone`` with all bytes of every UTF-8 character that it holds a byte of."""
    character = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    return np.isin(character, character[gone])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", meet: int = MEET, whole: bool = False) -> DataFrame:
    """Cut out of every text each byte that a string of ``DEPTH`` bytes covers which also starts earlier.

    Earlier means in a text with a smaller key, or earlier in the same text.
    Strings are compared as UTF-8 and never cross texts, and are judged on the
    input. Adds ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans``, replacing columns of those names; all rows stay. Keys are whole
    numbers. Null texts count as empty, rows with a null key are left whole,
    and rows that share a key are not compared at equal places. Where more than
    ``meet`` suffixes would meet in one task, they are dealt out by their text.
    With ``whole``, ``kept`` lacks the rest of characters that a cut splits.
    """
    spark = docs.sparkSession
    source = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    named = source.mapInArrow(name_samples, "anchor long, run long, doc long, place long")
    order = ["anchor", "run", "doc", "place"]
    settled = materialize(spark, named.repartition("anchor").sortWithinPartitions(*order).mapInArrow(settle_samples, "doc long, place long, anchor long"))
    waiting = settled.where("anchor is not null")
    suffixes = F.sum(F.col("place").bitwiseAND(F.lit(COUNT)))
    crowded = waiting.groupBy("anchor").agg(suffixes.alias("n")).where(F.col("n") > meet).select("anchor", F.lit(True).alias("crowded"))
    marked = waiting.join(crowded, "anchor", "left").select("doc", F.struct("anchor", "place", F.coalesce("crowded", F.lit(False)).alias("crowded")).alias("run"))
    remain = marked.groupBy("doc").agg(F.collect_list("run").alias("runs"))
    spelled = source.join(remain, "doc").mapInArrow(spell_out, "anchor long, doc long, place long, bytes binary")
    merged = spelled.repartition("anchor").sortWithinPartitions("anchor", "doc", "place").mapInArrow(merge_suffixes, "doc long, place long")
    repeats = settled.where("anchor is null").select("doc", "place").unionByName(merged)
    kept = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    of, found_at = unused(kept, "doc"), unused(kept, "places")
    places = materialize(spark, repeats.groupBy(F.col("doc").alias(of)).agg(F.collect_list("place").alias(found_at)))
    added = [("kept", T.BinaryType()), ("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType())]
    schema = T.StructType([*kept.schema.fields, *(T.StructField(n, t) for n, t in added)])
    at, width = kept.columns.index(text), len(kept.columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest, sizes, removed, spans = [], [], [], []
            for body, found in zip(batch.column(at), batch[found_at]):
                data = (body.as_py() or "").encode("utf-8", "surrogatepass")
                gone = covered(data, found.as_py())
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
                if whole and removed[-1]:
                    gone = whole_characters(data, gone)
                rest.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if removed[-1] else data)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:width], pa.array(rest, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))],
                names=schema.names,
            )

    joined = kept.join(places, F.col(key) == F.col(of), "left").drop(of)
    return joined.mapInArrow(cut, schema)
