"""Packs tokenized documents into sequences of a fixed length by best fit.

Pieces are sorted by length and placed in bulk, longest first.  In each step all
pieces of one length find their successor, the smallest gap that still holds them;
pieces that want the same gap are told apart by their rank, the gaps shrink, and
the sweep goes on with what is left.  Pieces of equal length are
interchangeable, so the sweeps run over the table of lengths, which has at most
``capacity`` rows for any number of documents; ranking the pieces and handing out
the places is distributed.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.bytearrays import text_chunks
from weft.llm.storage import saved
from weft.llm.wordtokens import WordEncoder

RANK_BUCKETS = 64


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """The encoder of this worker process."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False
) -> DataFrame:
    """Tokenizes whole documents and cuts those longer than ``capacity``.

    Returns ``(doc_id, piece, start, length, ids_crc32)`` and, with ``keep_ids``, the
    piece's ``ids``.  Every document ends with ``end_id``; null and empty texts consist
    of it alone.  Each row is a document of its own, repeated ids too.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        end = np.uint32(end_id).tobytes()
        width = 4 * capacity
        for batch in batches:
            for at, _, data, offsets in text_chunks(batch, "text"):
                tokens, begin = encoder.encode(data, offsets)
                rows, starts, pieces = [], [], []
                for row, (a, b) in enumerate(zip(begin[:-1].tolist(), begin[1:].tolist()), at):
                    ids = tokens[a:b].tobytes() + end
                    cuts = range(0, len(ids), width)
                    rows += [row] * len(cuts)
                    starts += cuts
                    pieces += [ids[a : a + width] for a in cuts]
                out = {
                    "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    "piece": pa.array([s // width for s in starts], pa.int32()),
                    "start": pa.array([s // 4 for s in starts], pa.int64()),
                    "length": pa.array([len(p) // 4 for p in pieces], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(p) for p in pieces], pa.int64()),
                }
                if keep_ids:
                    out["ids"] = pa.array([np.frombuffer(p, np.int32) for p in pieces], pa.list_(pa.int32()))
                yield pa.record_batch(out)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids array<int>" * keep_ids)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places ``counts[length]`` pieces of each length into sequences of ``capacity``.

    Returns rows ``(length, first_rank, end_rank, first_sequence, per_sequence,
    first_offset)``: the piece with rank ``r`` of that length goes to sequence
    ``first_sequence + (r - first_rank) // per_sequence``, at ``first_offset`` plus its
    place there times its length.
    """
    gaps: list[int] = []
    open_at: dict[int, list[tuple[int, int]]] = {}
    places, sequences = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in open_at:
                insort(gaps, gap)
            open_at.setdefault(gap, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            successor = bisect_left(gaps, length)
            if successor < len(gaps):
                gap = gaps[successor]
                first, n = open_at[gap].pop()
                if not open_at[gap]:
                    del open_at[gap]
                    gaps.pop(successor)
            else:
                gap, first = capacity, sequences
                n = -(-(total - rank) // (capacity // length))
                sequences += n
            each = gap // length
            placed = min(total - rank, n * each)
            places.append((length, rank, rank + placed, first, each, capacity - gap))
            full, rest = divmod(placed, each)
            leave(gap - each * length, first, full)
            if rest:
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + bool(rest), n - full - bool(rest))
            rank += placed
    return places


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``.

    Every piece lies whole in one sequence of at most ``capacity`` tokens; sequences are
    filled without gaps from 0.  ``pieces`` is read several times and should be a
    stored table.  Lengths must lie between 1 and ``capacity``.  An empty table stays
    empty.
    """
    spark = pieces.sparkSession
    bucketed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS)))
    sizes = bucketed.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    before = sizes.withColumn(
        "_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("_n")
    )
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    places = spark.createDataFrame(
        best_fit(counts, capacity),
        "length long, _first long, _end long, _sequence long, _each long, _offset long",
    )
    in_bucket = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    rank = F.col("_rank") - F.col("_first")
    return (
        bucketed.withColumn("_row", F.row_number().over(in_bucket) - 1)
        .join(before.drop("_n"), ["length", "_bucket"])
        .withColumn("_rank", F.col("_before") + F.col("_row"))
        # At most a few rows for each possible length.
        .join(F.broadcast(places), "length")
        .where("_rank >= _first and _rank < _end")
        .select(
            *pieces.columns,
            (F.col("_sequence") + F.floor(rank / F.col("_each"))).alias("sequence_id"),
            (F.col("_offset") + F.pmod(rank, F.col("_each")) * F.col("length")).alias("offset"),
        )
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, one row each: ``(sequence_id, ids, doc_ids)``.

    ``packed`` comes from :func:`pack` over pieces that keep their ``ids``.  A row holds at
    most one sequence's tokens and the ids of the documents in it, in order.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"))
    )


def packed_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenizes ``docs`` (``doc_id, text``) and packs all of their pieces.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder named by
    ``TOKENIZER_DIR``.  Returns the columns of :func:`token_pieces` and :func:`pack`.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(saved(token_pieces(docs, file, capacity), "token-pieces"), capacity)
