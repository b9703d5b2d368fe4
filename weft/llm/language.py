"""Language identification with error-correcting output codes.

Every language has a codeword.  For each bit a binary classifier, made from the
frequencies of hashed three-byte sequences, says which half of the languages a text
belongs to.  The text gets the language whose codeword causes the least loss, where
bits that are sure weigh more; a near tie is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weft.llm.bytearrays import text_chunks

SLOT_BITS = 14
UNKNOWN = "und"

# A-Z lower-cased; all other ASCII characters but letters count as one space.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]
_LETTERS[65:91] = range(97, 123)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The slot of the three bytes from each position on (the last two are padded)."""
    text = np.full(len(data) + 2, 32, np.uint32)
    text[: len(data)] = _LETTERS[data]
    packed = text[:-2] << np.uint32(16) | text[1:-1] << np.uint32(8) | text[2:]
    return (packed * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of +1 and -1, one row each, that differ in many bits.

    Up to five languages get every way to divide them in two; more get
    pseudo-random halves, 12 for each doubling of their number.
    """
    if n <= 5:
        halves = [[1] + [1 if cut >> i & 1 else -1 for i in range(n - 1)] for cut in range(2 ** max(0, n - 1) - 1)]
        return np.array(halves, np.float32).reshape(len(halves), n).T
    rng = np.random.default_rng(n)
    halves = [rng.permutation(np.arange(n) % 2 * 2 - 1) for _ in range(12 * (n - 1).bit_length())]
    return np.array(halves, np.float32).T


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """``(lang, slot, n)``: how often each slot occurs in all texts of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for row, _, data, offsets in text_chunks(batch, "text"):
                slots = _trigrams(data)
                for lang, a, b in zip(langs[row:], offsets[:-1], offsets[1:]):
                    total = totals.setdefault(lang, np.zeros(1 << SLOT_BITS, np.int64))
                    total += np.bincount(slots[a:b], minlength=len(total))
        for lang, total in totals.items():
            slots = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([lang] * len(slots), pa.string()), "slot": slots, "n": total[slots]})

    counts = labelled.where("lang is not null").select("text", "lang").mapInArrow(count, "lang string, slot long, n long")
    return counts.groupBy("lang", "slot").agg(F.sum("n").alias("n"))


class Classifier:
    """One weight per slot and bit, and the codewords of the languages."""

    def __init__(self, langs: list[str], weights: np.ndarray) -> None:
        self.langs, self.weights, self.codes = langs, weights, codewords(len(langs))

    @staticmethod
    def fit(labelled: DataFrame) -> Classifier:
        """Learns from all rows of ``text, lang`` that have a language.

        The driver receives one number per language and slot.
        """
        rows = trigram_counts(labelled).toPandas()
        langs = sorted(rows.lang.unique())
        counts = np.full((len(langs), 1 << SLOT_BITS), 0.5)
        counts[rows.lang.map({x: i for i, x in enumerate(langs)}).to_numpy(int), rows.slot.to_numpy(int)] += rows.n.to_numpy(float)
        shares = counts / counts.sum(axis=1, keepdims=True)
        half = lambda side: (side.T @ shares) / np.maximum(side.sum(axis=0), 1)[:, None]
        codes = codewords(len(langs))
        return Classifier(langs, (np.log(half(codes > 0)) - np.log(half(codes < 0))).T.astype(np.float32))

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The language index, its probability and whether it is a near tie, by text."""
        n = len(offsets) - 1
        if len(self.langs) < 2:
            return np.zeros(n, int), np.ones(n), np.zeros(n, bool)
        size = np.diff(offsets)
        bits = np.zeros((n, self.codes.shape[1]), np.float64)
        some = np.flatnonzero(size)
        if len(some):
            bits[some] = np.add.reduceat(self.weights[_trigrams(data)], offsets[:-1][some], axis=0, dtype=np.float64)
        # Neighbouring sequences overlap: three of them carry about as much as one.
        loss = np.logaddexp(0, -(bits / 3)[:, None, :] * self.codes[None, :, :]).sum(axis=2)
        best = loss.argmin(axis=1)
        chance = np.exp(np.clip((loss.min(axis=1, keepdims=True) - loss), -700, 0) * 2 / self.codes.shape[1])
        order = np.sort(loss, axis=1)
        return best, 1 / chance.sum(axis=1), order[:, 1] - order[:, 0] < 0.05 * self.codes.shape[1]


def _has_letter(data: np.ndarray) -> bool:
    text = data.tobytes()
    return any(c.isalpha() for c in text.decode("utf-8", "replace"))


def identify(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """All columns of ``docs`` and ``lang_pred, lang_score, lang_ambiguous``.

    Only ``text`` is looked at.  Null texts and texts without a letter are ``und`` with score
    0, as is everything when no language was learnt; a single known language is always
    chosen.  Columns of these names that ``docs`` already has are replaced.
    """
    added = ("lang_pred", "lang_score", "lang_ambiguous")
    docs = docs.drop(*added)
    model = docs.sparkSession.sparkContext.broadcast(classifier)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        ascii_letter = np.zeros(256, bool)
        ascii_letter[[*range(65, 91), *range(97, 123)]] = True
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch, "text"):
                letters = np.concatenate([[0], np.cumsum(ascii_letter[data])])[offsets]
                readable = np.diff(letters) > 0
                for i in np.flatnonzero(~readable):
                    readable[i] = _has_letter(data[offsets[i] : offsets[i + 1]])
                readable &= bool(known.langs)
                best, score, tie = known.predict(data, offsets)
                langs = pa.array([known.langs[i] if ok else UNKNOWN for i, ok in zip(best, readable)], pa.string())
                columns = [*batch.slice(row, end - row).columns, langs, np.where(readable, score, 0.0), pa.array(tie & readable)]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [*batch.schema.names, *added])

    schema = StructType([*docs.schema.fields]).add("lang_pred", "string").add("lang_score", "double").add("lang_ambiguous", "boolean")
    return docs.mapInArrow(predict, schema)
