"""Document scores: exact word frequencies, and few bits a byte on new texts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from weft.llm.contextmixing import SHORT, SLOT_BITS, Mixer, in_pieces, with_shared_beginnings
from weft.llm.lmscore import score_documents
from weft.llm.queries import document_scores


def frequencies(rows, learnt):
    tokens = lambda t: [*re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in t or "")), None]
    counts = Counter(w for i, t in rows if i in learnt for w in tokens(t))
    n, v = counts.total(), len(counts)
    return {
        i: (len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), n, sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens(t)))
        for i, t in rows
    }


@pytest.mark.parametrize("head", [1, 1000])
def test_word_frequencies(spark, monkeypatch, head):
    monkeypatch.setattr("weft.llm.lmscore.HEAD", head)
    rows = [(1, "The cat, the\tCAT"), (2, None), (3, ""), (4, "É é x\x00y the\x1fa"), (5, "dog the " * 3000), (6, "new words")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int").repartition(3)
    got = score_documents(docs, F.col("doc_id") < 6).collect()
    want = frequencies(rows, {1, 2, 3, 4, 5})
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens) for r in got} == {i: w[:3] for i, w in want.items()}
    assert all(math.isclose(r.base_score, want[r.doc_id][3], rel_tol=1e-9) and r.score < 0 for r in got)


def test_nothing_to_learn_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    row = score_documents(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (6, 0, 0) and math.isfinite(row.score)
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_held_out_texts(spark):
    scored = document_scores(spark, data_dir("sf0.01"))
    new, learnt = (scored.where(c).agg(F.avg("bits_per_byte")).first()[0] for c in ("held_out", "not held_out"))
    assert learnt < new < 3.2


def test_beginnings_are_counted_across_pieces(spark):
    words = {w: n for n, w in enumerate([b"", b"a", b"ab", b"abc", b"abd", b"b", b"ba", "\u00e9t\u00e9".encode(), b"x" * 50, b"x" * 49, b"abcd" * 9])}
    bits = lambda w: "".join(f"{c:08b}" for c in w + b"\0")
    begins = Counter()
    for w, n in words.items():
        for i in range(len(bits(w)) + 1):
            begins[bits(w)[:i]] += n
    want = {w: [math.log((begins[b[:i] + "1"] + 0.02) / (begins[b[:i] + "0"] + 0.02)) for i in range(len(b))] for w in words for b in [bits(w)]}

    table = spark.createDataFrame([(i, bytearray(w), n) for i, (w, n) in enumerate(words.items())], "hash long, word binary, n long")
    pieces = with_shared_beginnings(in_pieces(table.repartition(3), piece_bytes=8)).toArrow()
    names = set(pieces["piece"].to_pylist())
    assert len(names) > 4
    mixer = Mixer(np.zeros((SHORT, 1 << SLOT_BITS, 3), np.float32))
    for name in names:
        part, found, odds, _ = mixer.inputs(pieces.filter(pc.equal(pieces["piece"], name)), learning=False)
        for i, word in enumerate(part["word"].to_pylist()):
            assert np.allclose(odds[found.word == i, SHORT], want.pop(word), atol=1e-4)
    assert not want


def test_words_that_begin_alike_share_cases():
    words = [b"abd", b"", b"abc", b"b", b"ab", b"abcd"]
    bits = {w: "".join(f"{c:08b}" for c in w + b"\0") for w in words}
    table = pa.table({"hash": range(6), "word": pa.array(words, pa.binary()), "n": [3, 1, 0, 2, 5, 1]})
    mixer = Mixer(np.zeros((SHORT, 1 << SLOT_BITS, 3), np.float32))
    for learning in (False, True):
        taken = [b for w, b in bits.items() if w != b"abc" or not learning]
        want = {b[: i + learning] for b in taken for i in range(len(b))}
        _, found, odds, gate, case, one = mixer.cases(table, learning)
        assert len(odds) == len(gate) == len(one) == len(want) < len(found.value) == sum(map(len, taken))
        assert (case[one] == np.arange(len(one))).all()
