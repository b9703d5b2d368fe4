"""Finds benchmark passages inside documents by a prefix-filtered set join.

An item's windows (runs of ``window`` words) are the sets to be contained in
documents.  A window can only occur where its rarest word occurs, so documents
are probed with that one word per window, at the offsets it has inside windows
(the positional bound) and only where the whole window still fits (the length
bound).  Candidates that pass are joined with the windows on the exact words.

The probe tables have a fixed size whatever the number of items: more items make
them let through more candidates, which the exact join then removes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.bytearrays import ALNUM_WORDS, Words, mix, text_chunks
from weft.llm.storage import saved

SLOT_BITS = 20


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _placed(hashes: np.ndarray, size: int, offset: int) -> np.ndarray:
    """Hashes of words that stand at ``offset`` in a window of ``size`` words."""
    return mix(hashes ^ np.uint64(size << 32 | offset))


def word_slot_counts(docs: DataFrame) -> DataFrame:
    """How often the words of each hash slot occur in all texts: ``(slot, n)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch, "text"):
                total += np.bincount(_slots(Words(data, offsets, ALNUM_WORDS).hashes), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.record_batch({"slot": slots, "n": total[slots]})

    return docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Every word of every window of the items.

    ``(item_id, phrase, size, window_slot, word_offset, slot, word)``; an item with
    fewer than ``window`` words, but not none, is one shorter window.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_chunks(batch, "text"):
                words = Words(data, offsets, ALNUM_WORDS)
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                    size = min(window, int(b - a))
                    if not size:
                        continue
                    starts, hashes = words.shingles(size)
                    inside = (starts >= a) & (starts < b)
                    starts, hashes = starts[inside], hashes[inside]
                    at = (starts[:, None] + np.arange(size)).ravel()
                    phrases = [words.phrase(s, size) for s in starts]
                    yield pa.record_batch(
                        {
                            "item_id": pa.array([batch.column("item_id")[row + i].as_py()] * len(at), pa.string()),
                            "phrase": pa.array(phrases).take(pa.array(np.repeat(np.arange(len(starts)), size))),
                            "size": np.full(len(at), size, np.int32),
                            "window_slot": np.repeat(_slots(hashes), size),
                            "word_offset": np.tile(np.arange(size, dtype=np.int32), len(starts)),
                            "slot": _slots(words.hashes[at]),
                            "word": words.hashes[at].view(np.int64),
                        }
                    )

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        cut,
        "item_id string, phrase string, size int, window_slot long, word_offset int, slot long, word long",
    )


def contained_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Occurrences of item windows by document.

    ``windows`` as from :func:`item_windows`.  Returns ``(doc_id, n_words, hits)`` with
    ``hits`` an array of ``(start, size, phrase)`` that holds every real occurrence
    and, rarely, a run of words that is in no item.
    """
    rare_first = F.row_number().over(
        Window.partitionBy("phrase").orderBy(F.coalesce("n", F.lit(0)), "word", "word_offset")
    )
    prefixes = (
        windows.drop("item_id")
        .dropDuplicates(["phrase", "word_offset"])
        .join(word_slot_counts(docs), "slot", "left")
        .withColumn("place", rare_first)
        .where("place = 1")
    )
    prefixes = saved(prefixes.select("size", "window_slot", "word_offset", "word"), "window-prefixes")

    def table(rows: list) -> np.ndarray:
        found = np.zeros(1 << SLOT_BITS, bool)
        found[[r[0] for r in rows]] = True
        return found

    # At most one row for each slot of a fixed-size table comes to the driver.
    window_table = table(prefixes.select("window_slot").distinct().collect())
    placed = prefixes.mapInArrow(_placed_slots, "slot long").distinct()
    placed_table = table(placed.collect())
    shapes = sorted(map(tuple, prefixes.select("size", "word_offset").distinct().collect()))
    tables = docs.sparkSession.sparkContext.broadcast((np.packbits(window_table), np.packbits(placed_table)))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_windows, in_places = (np.unpackbits(t).view(bool) for t in tables.value)
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch, "text"):
                words = Words(data, offsets, ALNUM_WORDS)
                last = np.repeat(words.first[1:], np.diff(words.first))
                begin = np.repeat(words.first[:-1], np.diff(words.first))
                found = []
                for size, offset in shapes:
                    at = np.flatnonzero(in_places[_slots(_placed(words.hashes, size, offset))])
                    at = at[(at - offset >= begin[at]) & (at - offset + size <= last[at])] - offset
                    found += [(int(s), size) for s in at[in_windows[_slots(words.spans().hash(at, at + size))]]]
                found = sorted(set(found))
                text = np.searchsorted(words.first, [s for s, _ in found], side="right") - 1
                per_text = np.searchsorted(text, np.arange(end - row + 1))
                hits = pa.StructArray.from_arrays(
                    [
                        pa.array([s - int(words.first[t]) for (s, _), t in zip(found, text)], pa.int64()),
                        pa.array([n for _, n in found], pa.int32()),
                        pa.array([words.phrase(s, n) for s, n in found], pa.string()),
                    ],
                    ["start", "size", "phrase"],
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(row, end - row),
                        "n_words": np.diff(words.first).astype(np.int64),
                        "hits": pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), hits),
                    }
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        probe, f"doc_id {id_type}, n_words long, hits array<struct<start: long, size: int, phrase: string>>"
    )


def _placed_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_numpy(zero_copy_only=False).view(np.uint64)
        key = batch.column("size").to_numpy().astype(np.uint64) << np.uint64(32)
        key |= batch.column("word_offset").to_numpy().astype(np.uint64)
        yield pa.record_batch({"slot": _slots(mix(words ^ key))})


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Which benchmark items each document holds, and how many of its words they cover.

    ``docs`` has ``doc_id, text``; ``items`` has ``item_id, text``; other columns are
    ignored.  Words are runs of ASCII letters and digits (A-Z lower-cased) and
    non-ASCII characters.  Returns one row per document id::

        doc_id, n_words, n_hit, items

    ``n_hit`` counts the words inside any occurrence of an item's window, ``items`` are
    the ids found (strings, sorted).  Null and empty texts have no words and match
    nothing; an item without an id still covers words; rows that repeat a
    document id count as one document with the words of the longest; without items
    nothing is covered.
    """
    windows = saved(item_windows(items, window), "item-windows")
    found = contained_windows(docs, windows)
    known = windows.groupBy("phrase", "item_id").agg(F.lit(True).alias("known"))
    hits = (
        found.select("doc_id", "n_words", F.explode_outer("hits").alias("hit"))
        .select("doc_id", "n_words", "hit.start", "hit.size", "hit.phrase")
        .join(known, "phrase", "left")
    )
    covered = F.when(F.col("known"), F.struct("start", (F.col("start") + F.col("size")).alias("end")))
    return (
        hits.groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.collect_set(covered)).alias("spans"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
        )
        .select("doc_id", "n_words", _union_length("spans").alias("n_hit"), "items")
    )


def _union_length(spans: str) -> F.Column:
    """Length of the union of an array of ``(start, end)`` sorted by start."""
    zero = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(
        spans,
        zero,
        lambda acc, s: F.struct(
            (acc.total + F.greatest(F.lit(0).cast("long"), s.end - F.greatest(s.start, acc.upto))).alias("total"),
            F.greatest(acc.upto, s.end).alias("upto"),
        ),
        lambda acc: acc.total,
    )
