"""Removes passages that occur more than once, byte for byte.

A byte goes when some string of ``LENGTH`` bytes that covers it also starts elsewhere.
Sorting all suffixes would move hundreds of times the text, so the sort keeps to
suffixes that can matter:

1. Every string of ``LENGTH`` bytes has an anchor, the place with the smallest hash near
   its start.  Equal strings have equal anchors, so only anchors whose surroundings
   occur twice go on.  Strings with one anchor that are equal as a whole, such as the
   inside of copied passages, are settled by that.
2. The suffixes at the other anchors, where repeats begin or end, are sorted: tasks
   send front-coded sorted runs, and their receivers merge them with a tree of losers.
   From the common prefixes of neighbours, and the bytes before each anchor, follows
   exactly which strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weft.llm.bytearrays import Spans, mix, text_chunks
from weft.llm.storage import saved
from weft.llm.suffixmerge import decode, front_code, merge

LENGTH = 400
REACH = 256  # an anchor lies in the first REACH places of a string; a power of two
SEED = 16
RECORDS_PER_PART = 20_000


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``LENGTH`` bytes within one text.

    Returns the text of each anchor, its position, the first and last start of its
    strings, and hashes of what follows it in all of them and of all they cover.
    """
    size = np.diff(offsets)
    long = np.flatnonzero(size >= LENGTH)
    if not len(long):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    spans = Spans(data)
    at = np.arange(len(data) - SEED + 1)
    bits = np.uint64(int(len(data)).bit_length())
    least = spans.hash(at, at + SEED) >> bits << bits | at.astype(np.uint64)
    step = 1
    while step < REACH:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    n = size[long] - LENGTH + 1
    text = np.repeat(long, n)
    start = np.repeat(offsets[:-1][long] - np.cumsum(n) + n, n) + np.arange(n.sum())
    anchor = (least[start] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    last = np.concatenate([first[1:], [len(start)]]) - 1
    text, anchor, low, high = text[first], anchor[first], start[first], start[last]
    after = spans.hash(anchor, anchor + LENGTH - REACH + 1)
    around = mix(spans.hash(low, high + LENGTH) ^ (anchor - low).astype(np.uint64) ^ after)
    base = offsets[text]
    return text, anchor - base, low - base, high - base, after, around


def anchors(texts: DataFrame) -> DataFrame:
    """``(row, anchor, low, high, after, around)`` for all anchors of ``(row, text)``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for row, _, data, offsets in text_chunks(batch, "text"):
                text, anchor, low, high, after, around = _anchors(data, offsets)
                yield pa.record_batch(
                    {
                        "row": rows[row + text],
                        "anchor": anchor.astype(np.int32),
                        "low": low.astype(np.int32),
                        "high": high.astype(np.int32),
                        "after": after.view(np.int64),
                        "around": around.view(np.int64),
                    }
                )

    return texts.mapInArrow(find, "row long, anchor int, low int, high int, after long, around long")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts the suffixes at the listed anchors into one front-coded run for each part."""
    for batch in batches:
        by_part: dict[int, list] = {}
        for row, text, places in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "places"))):
            text = text.encode()
            for p in places:
                a, low, high = p["anchor"], p["low"], p["high"]
                by_part.setdefault(p["part"], []).append((text[a : high + LENGTH], text[low:a], row, a, high, p["alone"]))
        for part, records in by_part.items():
            records.sort(key=lambda r: r[0])
            shared, tails = front_code([r[0] for r in records])
            yield pa.record_batch(
                {
                    "part": pa.array([part], pa.int64()),
                    "shared": pa.array([shared], pa.list_(pa.int32())),
                    "tails": pa.array([tails], pa.list_(pa.binary())),
                    "before": pa.array([[r[1] for r in records]], pa.list_(pa.binary())),
                    "row": pa.array([[r[2] for r in records]], pa.list_(pa.int64())),
                    "anchor": pa.array([[r[3] for r in records]], pa.list_(pa.int32())),
                    "high": pa.array([[r[4] for r in records]], pa.list_(pa.int32())),
                    "alone": pa.array([[r[5] for r in records]], pa.list_(pa.bool_())),
                }
            )


_RUN = (
    "part long, shared array<int>, tails array<binary>, before array<binary>, row array<long>,"
    " anchor array<int>, high array<int>, alone array<boolean>"
)


def _repeated(part: pa.Table) -> pa.Table:
    """Merges the runs of one part and finds the strings that start twice in it."""
    runs = part.to_pylist()
    order, shared = merge([(r["shared"], decode(r["shared"], r["tails"])) for r in runs])
    take = lambda name: [runs[i][name][j] for i, j in order]
    before, row, anchor, high, alone = (take(c) for c in ("before", "row", "anchor", "high", "alone"))
    shared, row, anchor, alone = np.array(shared), np.array(row, np.int64), np.array(anchor, np.int64), np.array(alone, bool)
    nearest = anchor - np.array(high, np.int64)
    farthest = np.fromiter(map(len, before), np.int64, len(before))
    lefts = np.zeros((len(before), REACH), np.uint8)
    for i, left in enumerate(before):
        lefts[i, : len(left)] = np.frombuffer(left, np.uint8)[::-1]
    found = np.zeros((len(before), REACH + 1), bool)
    left_hash = np.zeros(len(before), np.uint64)
    for back in range(REACH):  # strings that start this many bytes before their anchor
        if back:
            left_hash = mix(left_hash + lefts[:, back - 1] + np.uint64(1))
        there = np.flatnonzero((back >= nearest) & (back <= farthest))
        same_after = np.cumsum(shared < LENGTH - back)[there].astype(np.uint64)
        _, which, n = np.unique(mix(left_hash[there]) + same_after, return_inverse=True, return_counts=True)
        found[there, back] = n[which] > 1
    found &= alone[:, None]
    edges = np.diff(np.pad(found, ((0, 0), (1, 0))).astype(np.int8), axis=1)
    (i, a), (_, b) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    return pa.table({"row": row[i], "start": anchor[i] - b + 1, "end": anchor[i] - a + LENGTH})


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Byte ranges ``(row, start, end)`` covered by repeated strings; they may overlap."""
    all_anchors = saved(anchors(texts), "anchors")
    twice = all_anchors.groupBy("after").agg(F.count("*").alias("n")).where("n > 1").select("after")
    near = saved(all_anchors.join(twice, "after"), "repeated-anchors")
    zones = near.groupBy("after", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "anchor", "low", "high")).alias("one")
    )
    zones = saved(zones, "anchor-zones")
    copied = near.join(zones.where("n > 1").select("after", "around"), ["after", "around"]).select(
        "row", F.col("low").cast("long").alias("start"), (F.col("high") + LENGTH).cast("long").alias("end")
    )
    mixed = zones.groupBy("after").agg(F.count("*").alias("m"), F.min("n").alias("least")).where("m > 1 and least = 1")
    open_ = saved(zones.join(mixed.select("after"), "after"), "open-zones")
    parts = open_.count() // RECORDS_PER_PART + 1
    places = open_.groupBy("one.row").agg(
        F.collect_list(
            F.struct(
                "one.anchor", "one.low", "one.high", F.pmod("after", F.lit(parts)).alias("part"), (F.col("n") == 1).alias("alone")
            )
        ).alias("places")
    )
    sorted_runs = texts.join(places, "row").select("row", "text", "places").mapInArrow(_runs, _RUN)
    edges = sorted_runs.groupBy("part").applyInArrow(_repeated, "row long, start long, end long")
    return copied.unionByName(edges)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Takes repeated passages out of all texts of ``docs`` (``doc_id, text``).

    Returns every row with ``n_bytes``, the size of its UTF-8 text, ``removed``, the cut
    ranges as an array of ``(start, end)`` that neither touch nor overlap, and ``kept``, the
    bytes left, joined, in place of ``text``.  Null counts as empty; texts shorter than
    ``LENGTH`` bytes stay whole; repeated rows are copies of each other.  Other columns
    are carried along, but for those with one of the three names.
    """
    others = [c for c in docs.columns if c not in ("text", "n_bytes", "removed", "kept")]
    texts = docs.select(F.struct(others).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc.doc_id", "text"))
    ranges = repeated_ranges(texts.where(F.octet_length("text") >= LENGTH).select("row", "text"))
    cuts = ranges.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    schema = StructType([texts.schema["doc"], *StructType.fromDDL(_CUT).fields])
    cut = texts.join(cuts, "row", "left").select("doc", "text", "ranges").mapInArrow(_cut, schema)
    return cut.select("doc.*", "n_bytes", "removed", "kept")


_CUT = "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
            text, merged, left, upto = text.encode(), [], [], 0
            for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"start": start, "end": end})
            for r in merged:
                left.append(text[upto : r["start"]])
                upto = r["end"]
            sizes.append(len(text))
            removed.append(merged)
            kept.append(b"".join([*left, text[upto:]]))
        yield pa.record_batch(
            {"doc": batch.column("doc"), "n_bytes": pa.array(sizes, pa.int64()), "removed": pa.array(removed, kind), "kept": pa.array(kept, pa.binary())}
        )
