"""Near-duplicate documents by weighted Jaccard similarity of their five-word shingles.

Texts with equal words form one class.  The DartMinHash signature of each class is cut
into bands, and classes that agree on a whole band meet in a bucket.  Signatures estimate
how similar the members of a bucket are, and the strongest links that hold them
together, fewer than there are members, are compared by their shingles first.

Buckets with a crowd are cut up at random for this, so that no task gets a large one.
That joins most copies; what is still apart is settled after it.  If one part holds
nearly all of a crowd, the others are compared with every piece of it.  In other crowds of
up to ``SLICES`` pieces, each piece is compared with each other one.  The shingles of texts
that may be similar across parts are sent to their piece once, and the task that holds the
piece compares them and puts out only the links that join two parts: fewer than there
are texts, however many pairs it refuses.

A larger bucket is split by further bands.  A pair that is just similar enough meets again in
one of them with a probability of 0.99; this goes on until no crowd of separate texts is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.bytearrays import ALNUM_WORDS, Words, mix, text_chunks
from weft.llm.components import components
from weft.llm.darts import signatures, unit_elements
from weft.llm.storage import saved

SHINGLE = 5
BANDS, ROWS = 20, 5
CROWD = 1024  # bucket members that are compared in one piece
BLOCKS = 1 << 17  # 64-bit blocks of the filter that keeps other texts out of the shuffle
SLICES = 16  # pieces of a crowded bucket that are all compared with each other
FINER = 12  # bands that split a crowded bucket again
LIKELY = 0.12  # how far an estimate may stay below the similarity asked for: three deviations


def _elements(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every shingle; a shorter text is one shingle."""
    starts, hashes = words.shingles(SHINGLE)
    text = words.text_of()[starts]
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < SHINGLE))
    whole = words.spans().hash(words.first[short], words.first[short + 1])
    return unit_elements(np.concatenate([text, short]), np.concatenate([hashes, whole]))


def sketches(docs: DataFrame) -> DataFrame:
    """``(doc_id, words_hash, bands, marks)`` for every text that has words: the hashes
    of whole bands, and one byte for each coordinate of the signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch, "text"):
                words = Words(data, offsets, ALNUM_WORDS)
                kept = signatures(*_elements(words), end - row, BANDS * ROWS)
                bands = mix((kept * factors).reshape(-1, BANDS, ROWS).sum(axis=2, dtype=np.uint64)).view(np.int64)
                some = np.flatnonzero(np.diff(words.first))
                marks = (mix(kept[some]) >> np.uint64(56)).astype(np.uint8)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(row, end - row).take(pa.array(some)),
                        "words_hash": words.spans().hash(words.first[some], words.first[some + 1]).view(np.int64),
                        "bands": pa.ListArray.from_arrays(
                            pa.array(np.arange(len(some) + 1) * BANDS, pa.int32()), pa.array(bands[some].ravel())
                        ),
                        "marks": pa.array([row.tobytes() for row in marks], pa.binary()),
                    }
                )

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        sketch, "doc_id long, words_hash long, bands array<long>, marks binary"
    )


def finer_bands(docs: DataFrame, depth: int) -> DataFrame:
    """``(id, finer)``: hashes of ``FINER`` bands from a signature of its own at each depth."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, FINER * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch, "text"):
                texts, elements = _elements(Words(data, offsets, ALNUM_WORDS))
                kept = signatures(texts, mix(elements + np.uint64(depth)), end - row, FINER * ROWS)
                bands = mix((kept * factors).reshape(-1, FINER, ROWS).sum(axis=2, dtype=np.uint64)).view(np.int64)
                first = pa.array(np.arange(end - row + 1) * FINER, pa.int32())
                yield pa.record_batch(
                    {"id": batch.column("doc_id").slice(row, end - row), "finer": pa.ListArray.from_arrays(first, pa.array(bands.ravel()))}
                )

    return docs.select("doc_id", "text").mapInArrow(sketch, "id long, finer array<long>")


def _pack(hashes: np.ndarray) -> np.ndarray:
    """The upper 40 bits of each hash as five bytes."""
    return (hashes >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5]


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return wide.view(np.int64).ravel()


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``(doc_id, shingles)``: the packed hashes of each text's unit elements."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch, "text"):
                texts, hashes = _elements(Words(data, offsets, ALNUM_WORDS))
                order = np.argsort(texts, kind="stable")
                packed, cuts = _pack(hashes[order]), np.searchsorted(texts[order], np.arange(end - row + 1))
                sets = [packed[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(row, end - row), "shingles": pa.array(sets, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id long, shingles binary")


def _strongest_links(least: float):
    """For each row's ``members`` the links of a spanning forest with the highest
    estimated similarities, none of them below ``least``."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((0, 2), np.int64)]
            for members in batch.column("members"):
                ids = members.values.field("id").to_numpy()
                marks = np.frombuffer(b"".join(members.values.field("marks").to_pylist()), np.uint8)
                marks = marks.reshape(len(ids), -1)
                # Grows a tree from the first member: the nearest one outside joins next.
                outside = np.arange(1, len(ids))
                nearest, best, last = np.zeros(len(ids), np.int64), np.full(len(ids), -1.0), 0
                while len(outside):
                    alike = (marks[outside] == marks[last]).mean(axis=1)
                    closer = alike > best[outside]
                    best[outside[closer]], nearest[outside[closer]] = alike[closer], last
                    at = best[outside].argmax()
                    last, outside = outside[at], np.delete(outside, at)
                strong = np.flatnonzero(best >= least)
                found.append(np.sort(np.stack([ids[strong], ids[nearest[strong]]], axis=1), axis=1))
            a, b = np.concatenate(found).T
            yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})

    return link


def _likely_across_parts(least: float):
    """For each row's ``members`` those that have a likely partner in another part, as
    ``(ids, parts)``; ``least`` bounds the estimated similarity."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = [], []
            for members in batch.column("members"):
                order = np.argsort(members.values.field("id").to_numpy())
                own, part = (members.values.field(c).to_numpy()[order] for c in ("id", "part"))
                marks = np.frombuffer(b"".join(members.values.field("marks").to_pylist()), np.uint8)
                marks = marks.reshape(len(own), -1)[order]
                likely = np.zeros(len(own), bool)
                for i in range(len(own) - 1):
                    other = i + 1 + np.flatnonzero(part[i + 1 :] != part[i])
                    other = other[(marks[other] == marks[i]).mean(axis=1) >= least]
                    likely[other] = True
                    likely[i] |= len(other) > 0
                if likely.any():
                    ids.append(own[likely])
                    parts.append(part[likely])
            yield pa.record_batch({"ids": pa.array(ids, pa.list_(pa.int64())), "parts": pa.array(parts, pa.list_(pa.int64()))})

    return choose


def _joining_links(least: float):
    """Compares the texts of one piece across their parts, and gives the links ``(a, b)``
    of similar ones that join two parts."""

    def join(piece: pa.Table) -> pa.Table:
        sets = [_unpack(s) for s in piece["shingles"].to_pylist()]
        order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        sizes = np.array([len(sets[i]) for i in order])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        _, shingles = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
        ids = piece["id"].to_numpy()[order]
        _, part = np.unique(piece["part"].to_numpy()[order], return_inverse=True)
        mine, links = np.zeros(len(shingles), bool), [np.empty((0, 2), np.int64)]
        for i in np.flatnonzero(part != np.bincount(part).argmax()):
            # Only texts of a like size can be similar; they lie side by side.
            low, high = np.searchsorted(sizes, least * sizes[i] - 1), np.searchsorted(sizes, sizes[i] / least + 1)
            if (part[low:high] == part[i]).all():
                continue
            own = shingles[starts[i] : starts[i + 1]]
            mine[own] = True
            common = np.add.reduceat(mine[shingles[starts[low] : starts[high]]], starts[low:high] - starts[low], dtype=np.int64)
            mine[own] = False
            for j in low + np.flatnonzero(common >= least * (sizes[i] + sizes[low:high] - common)):
                if part[j] != part[i]:
                    links.append(np.sort(ids[[i, j]])[None])
                    part[part == part[j]] = part[i]
        a, b = np.concatenate(links).T
        return pa.table({"a": a, "b": b})

    return join


def _similar(least: float):
    """Those of the pairs ``(a, b)`` whose sets have at least this Jaccard similarity."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = np.zeros(len(batch), bool)
            for i, (left, right) in enumerate(zip(batch.column("left"), batch.column("right"))):
                x, y = left.as_buffer().size // 5, right.as_buffer().size // 5
                if min(x, y) >= least * max(x, y):
                    both = np.concatenate([_unpack(left.as_buffer()), _unpack(right.as_buffer())])
                    both.sort()
                    common = np.count_nonzero(both[1:] == both[:-1])
                    alike[i] = common >= least * (len(both) - common)
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    return judge


def _rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One row of ``docs`` for each of ``ids``.

    A bit table of these ids, which never has more than ``BLOCKS`` rows, drops most other
    documents before their texts are shuffled; the join settles the rest.
    """
    block = F.expr(f"pmod(xxhash64(doc_id), {BLOCKS})").alias("block")
    bit = F.expr("shiftleft(1L, pmod(hash(doc_id), 64))")
    bits = ids.select(block, bit.alias("bit")).groupBy("block").agg(F.bit_or("bit").alias("bits"))
    likely = docs.select("doc_id", "text", block).join(F.broadcast(bits), "block").where(F.col("bits").bitwiseAND(bit) != 0)
    return likely.select("doc_id", "text").join(ids, "doc_id").dropDuplicates(["doc_id"])


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, shingles)`` for each of the document ids in ``ids`` (``id``), stored."""
    some = _rows_of(docs, ids.select(F.col("id").alias("doc_id")).distinct())
    return saved(shingle_sets(some).withColumnRenamed("doc_id", "id"), "shingles")


def _confirmed(docs: DataFrame, links: DataFrame, least: float) -> DataFrame:
    """Those of ``links`` ``(a, b)`` whose texts are similar by their shingles."""
    links = saved(links.distinct(), "likely-links")
    sets = _sets_of(docs, links.select(F.explode(F.array("a", "b")).alias("id")))
    pairs = (
        links.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b").select("a", "b", "left", "right")
    )
    return saved(pairs.mapInArrow(_similar(least), "a long, b long"), "links")


def _joined_parts(docs: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """Links ``(a, b)`` of similar texts that join different parts of any row's ``members``.

    Members that several buckets bring together are compared once.
    """
    likely = members.mapInArrow(_likely_across_parts(least - LIKELY), "ids array<long>, parts array<long>")
    likely = saved(likely.dropDuplicates(["ids"]), "likely-members")
    rows = likely.select(F.xxhash64("ids").alias("piece"), F.explode(F.arrays_zip("ids", "parts")).alias("m"))
    rows = rows.select("piece", F.col("m.ids").alias("id"), F.col("m.parts").alias("part"))
    pieces = rows.join(_sets_of(docs, rows), "id").groupBy("piece")
    return saved(pieces.applyInArrow(_joining_links(least), "a long, b long"), "links")


def _meetings(keys: DataFrame, crowd: int) -> DataFrame:
    """``(key, slice, id)`` for the members of all buckets with more than one.

    Buckets of more than ``crowd`` are dealt out at random over slices from 0, others
    are whole and have slice -1.  There are few crowded ones, so each task knows them.
    """
    crowded = keys.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > crowd)
    piece = F.coalesce(F.expr(f"pmod(xxhash64(id, key), ceil(n / {crowd}))"), F.lit(-1)).alias("slice")
    pieces = keys.join(F.broadcast(crowded), "key", "left").groupBy("key", piece).agg(F.collect_list("id").alias("ids"))
    return saved(pieces.where("slice >= 0 or size(ids) > 1").select("key", "slice", F.explode("ids").alias("id")), "meetings")


def _members(placed: DataFrame, marks: DataFrame) -> DataFrame:
    """The ``members`` of each piece of a bucket with their marks."""
    return (
        placed.join(marks, "id")
        .groupBy("key", "slice")
        .agg(F.collect_list(F.struct("id", "part", "marks")).alias("members"))
        .select("members")
    )


def _still_apart(placed: DataFrame, crowd: int) -> tuple[DataFrame, DataFrame]:
    """Where members (``key, slice, id, part``) of different parts can still be compared.

    Returns pieces in the same form, and ``(key, id)`` of crowds of separate texts, which
    must be split.
    """
    sizes = placed.where("slice >= 0").groupBy("key", "part").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("key").agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("size"))
    sizes = saved(sizes.select("key", F.col("main.part").alias("main"), "main.n", (F.col("size") - F.col("main.n")).alias("others")), "crowds")
    crowds = placed.where("slice >= 0").join(F.broadcast(sizes.where("others > 0")), "key")
    few, large = F.col("others") <= crowd, F.col("n") + F.col("others") > SLICES * crowd
    slices = F.when(few, F.expr(f"ceil(n / {crowd})")).otherwise(F.expr(f"ceil((n + others) / {crowd})"))
    own, every = F.pmod(F.xxhash64("id", "key"), slices), F.sequence(F.lit(0).cast("long"), slices - 1)
    where = (
        F.when(few & (F.col("part") == F.col("main")), F.array(own))
        .when(few, every)
        .otherwise(F.transform(every, lambda other: F.least(own, other) * slices + F.greatest(own, other)))
    )
    pieces = crowds.where(few | ~large).select("key", F.explode(where).alias("slice"), "id", "part")
    whole = placed.where("slice < 0").groupBy("key", "slice").agg(
        F.collect_list(F.struct("id", "part")).alias("members"), F.min("part").alias("low"), F.max("part").alias("high")
    )
    pieces = pieces.unionByName(whole.where("low < high").select("key", "slice", F.inline("members")))
    return pieces, crowds.where(~few & large).select("key", "id")


def near_duplicates(docs: DataFrame, least: float = 0.8, crowd: int = CROWD) -> DataFrame:
    """Groups documents (``doc_id, text``) that are at least ``least`` similar.

    Returns ``(doc_id, group_id, kept)`` for every document id: ``group_id`` is the smallest
    document id that can be reached over similar pairs, itself included, and ``kept``
    marks that document.  Words are as in the benchmark search; repeated shingles
    count as often as they occur.  Texts without words (null, empty, signs alone) and
    rows without an id are compared with nothing and kept.  Rows that repeat an id
    count as one document, in the first of its rows' groups.
    """
    found = saved(sketches(docs), "sketches")
    classes = found.groupBy("words_hash").agg(F.min(F.struct("doc_id", "bands", "marks")).alias("c"))
    classes = saved(classes.select("words_hash", F.col("c.doc_id").alias("id"), "c.bands", "c.marks"), "classes")
    marks = classes.select("id", "marks")
    keys = classes.select("id", F.explode("bands").alias("key"))
    links, depth = None, 0
    while True:
        met = _meetings(keys, crowd)
        likely = _members(met.withColumn("part", F.col("id")), marks).mapInArrow(_strongest_links(least - LIKELY), "a long, b long")
        new = _confirmed(docs, likely, least)
        links = new if links is None else links.unionByName(new)
        grouped = components(links).toDF("id", "part")
        placed = met.join(grouped, "id", "left").withColumn("part", F.coalesce("part", "id"))
        pieces, crowds = _still_apart(placed, crowd)
        links = links.unionByName(_joined_parts(docs, _members(pieces, marks), least))
        crowds = saved(crowds, "crowded")
        if crowds.isEmpty():
            break
        depth += 1
        finer = finer_bands(_rows_of(docs, crowds.select(F.col("id").alias("doc_id")).distinct()), depth)
        split = crowds.join(finer, "id").select("id", "key", F.posexplode("finer").alias("band", "part"))
        keys = saved(split.select("id", F.xxhash64("key", "band", "part").alias("key")), "finer-keys")
    grouped = components(links).toDF("id", "group")
    groups = (
        found.join(classes.select("words_hash", "id"), "words_hash")
        .join(grouped, "id", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("group", "id")).alias("group_id"))
    )
    return docs.select("doc_id").distinct().join(groups, "doc_id", "left").select(
        "doc_id",
        F.coalesce("group_id", "doc_id").alias("group_id"),
        F.coalesce(F.col("group_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
