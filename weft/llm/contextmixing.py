"""A language model of words that mixes the predictions of several hashed contexts.

A word is spelled bit by bit.  For each bit, every context (the last one, two or three
bytes, and the word so far) tells how often it was 0 and 1 in the words learnt from.
These predictions are added as log-odds with weights that a gate chooses by how well
the context is known; weights are learnt online, by following the error of each
prediction.  A last table then corrects the mixed probability by what it proved to be.

The short contexts are few and share tables of fixed size.  The word so far has as many
contexts as there are beginnings of words, so its counts stay in Spark: in sorted order
the words that begin alike are neighbours, and each piece of that order counts its
own.  Only the beginnings of a piece's first and last word can go on in other pieces;
those are added up between pieces.  Every pass over the words works piece by piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.bytearrays import Spans
from weft.llm.storage import saved

SLOT_BITS = 20
SHORT = 3
INPUTS = SHORT + 2  # the short contexts, the word so far and a constant
GATES, BINS = 16, 33
PIECE_BYTES = 1 << 16
STEP_BITS = 2048
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


class _Bits:
    """The bits of every word and its end: their word, place in it, value, and the beginning
    of the word they follow, as a hash."""

    def __init__(self, words: pa.Array) -> None:
        words = words.cast(pa.large_binary())
        n = len(words)
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + n + 1] if n else np.zeros(1, np.int64)
        source = np.frombuffer(words.buffers()[2] or b"" if n else b"", np.uint8)[offsets[0] : offsets[-1]]
        begin = offsets[:-1] - offsets[0] + np.arange(n)
        size = np.diff(offsets) + 1
        word = np.repeat(np.arange(n), size)
        text = np.zeros(len(word), np.uint8)
        inside = np.ones(len(word), bool)
        inside[begin + size - 1] = False
        text[inside] = source
        at, start, shift = np.arange(len(text)), begin[word], np.arange(8)
        spans = Spans(text)
        self._seen = ((1 << shift) | (text[:, None].astype(np.int64) >> (8 - shift))).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        self._after = lambda since, salt: spans.hash(since, at) ^ np.uint64(salt)
        self._since = lambda k: np.maximum(start, at - k)
        self.word = np.repeat(word, 8)
        self.place = np.arange(8 * len(word)) - 8 * start.repeat(8)
        self.value = (text[:, None] >> (7 - shift) & 1).ravel().astype(np.int64)
        self.beginning = ((self._after(start, 0)[:, None] ^ self._seen) * _SPREAD).ravel().view(np.int64)

    def slots(self, some: np.ndarray) -> Iterator[np.ndarray]:
        """The slots of some bits in the table of each short context."""
        seen = self._seen.ravel()[some]
        for k in range(1, SHORT + 1):
            yield ((self._after(self._since(k), k)[some >> 3] ^ seen) * _SPREAD >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def short_context_counts(words: DataFrame) -> np.ndarray:
    """How often each slot of the short contexts was followed by 0 and by 1, over all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SHORT, 2 << SLOT_BITS))
        for batch in batches:
            for at in range(0, len(batch), 10_000):
                part = batch.slice(at, 10_000)
                bits = _Bits(part.column("word"))
                times = part.column("n").to_numpy().astype(float)[bits.word]
                for table, slots in zip(total, bits.slots(np.arange(len(bits.value)))):
                    np.add.at(table, 2 * slots + bits.value, times)
        some = np.flatnonzero(total)
        yield pa.record_batch({"slot": some, "n": total.ravel()[some].astype(np.int64)})

    learnt = words.select("word", "n").where("n > 0")
    rows = learnt.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SHORT * 2 << SLOT_BITS, np.float32)
    counts[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return counts.reshape(SHORT, 1 << SLOT_BITS, 2)


def in_pieces(words: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``(piece, hash, word, n)``: the sorted words in pieces of about ``piece_bytes``,
    each named by the hash of its first word."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, last, piece = 0, -1, 0
        for batch in batches:
            if not len(batch):
                continue
            hashes = batch.column("hash").to_numpy()
            ends = done + np.cumsum(pc.binary_length(batch.column("word")).to_numpy().astype(np.int64) + 1)
            number = ends // piece_bytes
            opens = np.diff(number, prepend=last) != 0
            pieces = np.concatenate([[piece], hashes[opens]])[np.cumsum(opens)]
            done, last, piece = ends[-1], number[-1], pieces[-1]
            yield pa.record_batch({"piece": pieces, "hash": hashes, "word": batch.column("word"), "n": batch.column("n")})

    ordered = words.select("hash", "word", "n").repartitionByRange("word").sortWithinPartitions("word")
    return ordered.mapInArrow(cut, "piece long, hash long, word binary, n long")


def _by_beginning(bits: _Bits, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the bits of sorted words, the distinct beginnings, how often 0 and 1 followed each,
    one bit that follows each, and every bit's beginning.

    Sorted words that begin alike are neighbours, so equal beginnings are too once the
    bits are ordered by their place in the word.
    """
    order = np.argsort(bits.place.astype(np.min_scalar_type(bits.place.max())), kind="stable")
    beginning = bits.beginning[order]
    opens = np.ones(len(order), bool)
    opens[1:] = beginning[1:] != beginning[:-1]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(opens) - 1
    one = order[opens]
    return beginning[opens], np.bincount(2 * which + bits.value, n[bits.word], minlength=2 * len(one)).reshape(-1, 2), one, which


def _find(hashes: np.ndarray, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``hashes`` are among the few in ``some``, and where there."""
    likely = np.zeros(1 << 16, bool)
    likely[some & 0xFFFF] = True
    maybe = np.flatnonzero(likely[hashes & 0xFFFF])
    order = np.argsort(some)
    at = order[np.minimum(np.searchsorted(some, hashes[maybe], sorter=order), len(some) - 1)]
    here = some[at] == hashes[maybe]
    return maybe[here], at[here]


def with_shared_beginnings(pieces: DataFrame) -> DataFrame:
    """The rows of ``pieces``, and for each piece a row without a word for every beginning that
    other pieces hold too: its hash, with the ``zeros`` and ``ones`` of all pieces."""

    def outer(table: pa.Table) -> pa.Table:
        table = table.sort_by("word")
        word = table["word"].combine_chunks()
        known, counts, *_ = _by_beginning(_Bits(word), table["n"].to_numpy())
        here, _ = _find(known, _Bits(pa.array([word[0].as_py(), word[-1].as_py()], pa.binary())).beginning)
        piece = np.full(len(here), table["piece"][0].as_py())
        return pa.table({"piece": piece, "hash": known[here], "zeros": counts[here, 0], "ones": counts[here, 1]})

    own = saved(pieces.groupBy("piece").applyInArrow(outer, "piece long, hash long, zeros double, ones double"), "beginnings")
    total = own.groupBy("hash").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.count("*").alias("pieces")).where("pieces > 1")
    return pieces.unionByName(own.select("piece", "hash").join(total.drop("pieces"), "hash"), allowMissingColumns=True)


def _log_odds(counts: np.ndarray) -> np.ndarray:
    """For counts of 0 and 1 in the last dimension, the log-odds of 1: as counted, with
    one 0 less and with one 1 less."""
    zeros, ones = (counts[..., i].astype(np.float32) for i in (0, 1))
    odds = lambda n0, n1: np.log((np.maximum(n1, 0) + 0.02) / (np.maximum(n0, 0) + 0.02))
    return np.stack([odds(zeros, ones), odds(zeros - 1, ones), odds(zeros, ones - 1)], axis=-1).astype(np.float32)


class Mixer:
    """The log-odds of the short contexts, the weights and the correcting table."""

    def __init__(self, short: np.ndarray) -> None:
        self.short = short
        self.weights = np.full((GATES, INPUTS), 1 / (INPUTS - 1), np.float32)
        self.weights[:, -1] = 0
        self.refined = np.tile(1 / (1 + np.exp(-np.linspace(-8, 8, BINS))), (GATES, 1))

    def cases(self, table: pa.Table, learning: bool) -> tuple[pa.Table, _Bits, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The words of a piece and their bits; the log-odds and the gate of each distinct case;
        each bit's case, and one bit of each case.

        All that is known of a bit follows from the beginning before it.  When ``learning``,
        only words learnt from are taken, and each bit is seen as it would look had its word
        occurred once less, so a case is a beginning with the bit after it.
        """
        shared = table.filter(pc.is_null(table["word"]))
        words = table.filter(pc.is_valid(table["word"]))
        if learning:
            words = words.filter(pc.greater(words["n"], 0))
        words = words.sort_by("word")
        bits = _Bits(words["word"].combine_chunks())
        if not len(words):
            return words, bits, np.ones((0, INPUTS), np.float32), bits.value, bits.value, bits.value
        known, counts, one, case = _by_beginning(bits, words["n"].to_numpy())
        beginning, view = np.arange(len(known)), 0
        if learning:
            case = 2 * case + bits.value
            last = np.full(2 * len(known), -1)
            last[case] = np.arange(len(case))
            cells = np.flatnonzero(last >= 0)
            beginning, view, one = cells >> 1, 1 + (cells & 1), last[cells]
            last[cells] = np.arange(len(cells))
            case = last[case]
        if len(shared):
            here, at = _find(known, shared["hash"].to_numpy())
            counts[here] = np.stack([shared[c].to_numpy()[at] for c in ("zeros", "ones")], axis=1)
        odds = np.ones((len(one), INPUTS), np.float32)
        for i, slots in enumerate(bits.slots(one)):
            odds[:, i] = self.short[i][slots, view]
        odds[:, SHORT] = _log_odds(counts)[beginning, view]
        gate = np.minimum(GATES - 1, np.log2(np.maximum(0, counts.sum(axis=1) - learning) + 1)).astype(np.int64)
        return words, bits, odds, gate[beginning], case, one

    def inputs(self, table: pa.Table, learning: bool) -> tuple[pa.Table, _Bits, np.ndarray, np.ndarray]:
        """The words of a piece, their bits, and the log-odds and the gate of each bit."""
        words, bits, odds, gate, case, _ = self.cases(table, learning)
        return words, bits, odds[case], gate[case]

    def followed(self, table: pa.Table, rate: float = 0.5) -> np.ndarray:
        """The weights after following the errors on a piece's bits, times the
        occurrences each gate has seen, and these occurrences."""
        words, bits, odds, gate, case, _ = self.cases(table, learning=True)
        # Every step takes bits from the whole piece; an odd stride reaches all places of a byte.
        steps = len(case) // STEP_BITS | 1
        group = np.arange(len(case)) % steps * GATES + gate[case]
        order = np.argsort(group.astype(np.min_scalar_type(steps * GATES)), kind="stable")
        times = words["n"].to_numpy().astype(float)[bits.word[order]]
        value, odds = bits.value[order], np.ascontiguousarray(odds.T)[:, case[order]]
        sizes = np.bincount(group, minlength=steps * GATES).reshape(steps, GATES)
        seen = np.bincount(group[order], times, minlength=steps * GATES).reshape(steps, GATES)
        weights, end = self.weights.T.copy(), 0
        for step, size in enumerate(sizes):
            i = slice(end, end := end + size.sum())
            here = np.flatnonzero(size)
            if not len(here):
                continue
            mixed = np.einsum("ki,ki->i", odds[:, i], np.repeat(weights, size, axis=1)).astype(float)
            error = times[i] * (value[i] - 1 / (1 + np.exp(-np.clip(mixed, -16, 16))))
            change = np.add.reduceat(error * odds[:, i], (np.cumsum(size) - size)[here], axis=1)
            weights[:, here] += rate / (1 + step / 20) * change / (10 + seen[step, here])
        total = seen.sum(axis=0)[:, None]
        return np.hstack([weights.T * total, total])

    def outcomes(self, table: pa.Table) -> np.ndarray:
        """The ones and all bits of a piece by gate and mixed probability."""
        words, bits, odds, gate, case, one = self.cases(table, learning=True)
        times = np.bincount(case, words["n"].to_numpy().astype(float)[bits.word], minlength=len(one))
        low, share = _bin(_mixed(odds, self.weights[gate]))
        cells = [gate * BINS + low, gate * BINS + low + 1]
        count = lambda some: sum(np.bincount(c, s * some, minlength=GATES * BINS) for c, s in zip(cells, (1 - share, share)))
        return np.stack([count(times * bits.value[one]), count(times)])

    def log10(self, table: pa.Table) -> pa.Table:
        """``(hash, n, score)``: the log10 probability of each word of a piece with its end."""
        words, bits, odds, gate, case, _ = self.cases(table, learning=False)
        p = _mixed(odds, self.weights[gate])
        low, share = _bin(p)
        p = ((p + self.refined[gate, low] * (1 - share) + self.refined[gate, low + 1] * share) / 2)[case]
        score = np.bincount(bits.word, np.log10(np.where(bits.value == 1, p, 1 - p)), minlength=len(words))
        return pa.table({"hash": words["hash"], "n": words["n"], "score": score})


def _mixed(odds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.einsum("ij,ij->i", odds, weights).astype(float), -16, 16)))


def _bin(p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = (np.clip(np.log(p / (1 - p)), -8, 7.999) + 8) * (BINS - 1) / 16
    low = place.astype(np.int64)
    return low, place - low


def _summed(pieces: DataFrame, measure: Callable[[pa.Table], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of an array of fixed shape over all pieces."""

    def each(table: pa.Table) -> pa.Table:
        values = measure(table).ravel().astype(float)
        return pa.table({"cell": np.arange(len(values)), "value": values})

    rows = pieces.groupBy("piece").applyInArrow(each, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.ravel()[rows["cell"].to_numpy()] = rows["value"].to_numpy()
    return total


def word_scores(words: DataFrame) -> DataFrame:
    """``(hash, n, score)``: the log10 probability of every word of ``(hash, word, n)``.

    All words with ``n > 0`` are learnt from, as often as they occur.  Each piece follows
    the errors on its own words; the weights it ends with are averaged over all pieces.
    """
    context = words.sparkSession.sparkContext
    mixer = Mixer(_log_odds(short_context_counts(words)))
    pieces = saved(with_shared_beginnings(saved(in_pieces(words), "sorted-words")), "word-pieces")
    short = context.broadcast(mixer.short)

    def with_model(use: Callable[[Mixer, pa.Table], object]) -> Callable[[pa.Table], object]:
        weights, refined = mixer.weights, mixer.refined

        def apply(table: pa.Table) -> object:
            model = Mixer(short.value)
            model.weights, model.refined = weights, refined
            return use(model, table)

        return apply

    learnt = _summed(pieces, with_model(lambda model, table: model.followed(table)), (GATES, INPUTS + 1))
    seen = learnt[:, -1:]
    mixer.weights = np.where(seen > 0, learnt[:, :-1] / np.maximum(seen, 1), mixer.weights).astype(np.float32)
    ones, total = _summed(pieces, with_model(lambda model, table: model.outcomes(table)), (2, GATES * BINS)).reshape(2, GATES, BINS)
    mixer.refined = (ones + 20 * mixer.refined) / (total + 20)
    return pieces.groupBy("piece").applyInArrow(with_model(lambda model, table: model.log10(table)), "hash long, n long, score double")
