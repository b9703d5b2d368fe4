"""Scores whole documents with word models learnt from the same collection.

The distinct words of all texts are counted and scored once.  Documents then look up
their words: the ``HEAD`` most frequent ones inside the tasks, all others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.bytearrays import SPACED_WORDS, Words, mix, text_chunks
from weft.llm.contextmixing import word_scores
from weft.llm.storage import saved

HEAD = 200_000
END = np.uint64(0)  # stands for the end of a text, which counts as a word


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes as they first occur, where they do, and which of them each hash is."""
    coded = pa.array(hashes).dictionary_encode()
    which = coded.indices.to_numpy()
    return coded.dictionary.to_numpy(), np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1)), which


def word_counts(docs: DataFrame) -> DataFrame:
    """``(hash, word, n)`` for all distinct words; ``n`` counts rows marked ``learn``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = batch.column("learn").to_numpy(zero_copy_only=False).astype(np.int64)
            hashes, times, words = [np.array([END])], [np.array([learn.sum()])], [b""]
            for row, end, data, offsets in text_chunks(batch, "text", 8 << 20):
                found = Words(data, offsets, SPACED_WORDS)
                distinct, first, which = _distinct(found.hashes)
                hashes.append(distinct)
                times.append(np.bincount(which, learn[row:end][found.text_of()], minlength=len(distinct)).astype(np.int64))
                raw = found.bytes.tobytes()
                words += [raw[a:b] for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist())]
            yield pa.record_batch({"hash": np.concatenate(hashes).view(np.int64), "word": pa.array(words, pa.binary()), "n": np.concatenate(times)})

    return docs.select("text", "learn").mapInArrow(count, "hash long, word binary, n long").groupBy("hash").agg(
        F.min("word").alias("word"), F.sum("n").alias("n")
    )


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """How likely each text of ``docs`` (``doc_id, text``) is.

    The models learn from the rows for which ``learn`` is true.  Words are separated by
    white space, A-Z lower-cased; every text closes with an end that counts as a word.
    Returns one row per document id::

        doc_id, n_bytes, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte

    ``n_known`` words were learnt; ``base_score`` is the log10 probability by word frequency,
    with 0.1 added to every count and one unseen word; ``score`` that of the context-mixing
    model.  Null and empty texts consist of their end.  Rows that repeat a document
    id add up.  With nothing to learn from, all words are unseen.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    words = saved(word_counts(docs), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    base = F.log10((F.col("n") + 0.1) / F.lit(total + 0.1 * (distinct + 1)))
    scored = saved(word_scores(words).select("hash", "n", base.alias("base"), "score"), "word-scores")
    # A fixed number of words.
    head = scored.orderBy(F.desc("n"), "hash").limit(HEAD).toPandas()
    head = head.assign(hash=head.hash.to_numpy(np.int64).view(np.uint64)).sort_values("hash")
    common = docs.sparkSession.sparkContext.broadcast([head[c].to_numpy() for c in ("hash", "n", "base", "score")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, *scores = common.value
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch, "text"):
                found = Words(data, offsets, SPACED_WORDS)
                n = end - row
                text = np.concatenate([found.text_of(), np.arange(n)])
                hashes = np.concatenate([found.hashes, np.full(n, END)])
                distinct, _, which = _distinct(hashes)
                at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
                at, here = at[which], (known[at] == distinct)[which]
                add = lambda values: np.bincount(text[here], values[at[here]], minlength=n)
                rest = np.flatnonzero(~here)
                ids = batch.column("doc_id").slice(row, n)
                none = np.zeros(len(rest))
                # The row of a text's own sums has a key that matches no word.
                own = mix(np.arange(row, end, dtype=np.uint64) + hashes.sum()).view(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": pa.concat_arrays([ids, ids.take(pa.array(text[rest]))]),
                        "hash": np.concatenate([own, hashes[rest].view(np.int64)]),
                        "looked": pa.array(np.arange(n + len(rest)) >= n),
                        "n_bytes": np.concatenate([np.diff(offsets), none]).astype(np.int64),
                        "n_tokens": np.concatenate([np.bincount(text, minlength=n), none]).astype(np.int64),
                        "n_known": np.concatenate([add((counts > 0).astype(float)), none]).astype(np.int64),
                        "base_score": np.concatenate([add(scores[0]), none]),
                        "score": np.concatenate([add(scores[1]), none]),
                    }
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "text").mapInArrow(
        look_up,
        f"doc_id {id_type}, hash long, looked boolean, n_bytes long, n_tokens long, n_known long, base_score double, score double",
    )
    of_word = scored.select("hash", "n", "base", F.col("score").alias("spelled"))
    extra = lambda column: F.sum(F.when(F.col("looked"), column).otherwise(0))
    return (
        parts.join(of_word, "hash", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("n_known") + extra((F.col("n") > 0).cast("long"))).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.sum("base_score") + extra(F.col("base"))).alias("base_score"),
            (F.sum("score") + extra(F.col("spelled"))).alias("score"),
        )
        .withColumn("bits_per_byte", -F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1)))
    )
