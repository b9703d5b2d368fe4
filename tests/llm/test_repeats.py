"""Repeated passages, against a direct search of all strings of the length."""

import random
from collections import Counter

import pyarrow as pa

from weft.llm.repeats import LENGTH, _repeated, _runs, without_repeats
from weft.llm.suffixmerge import common_prefix, decode, front_code, merge


def test_merge_sorts_and_knows_common_prefixes():
    rng = random.Random(1)
    for k in (0, 1, 3, 8):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 90))) for _ in range(rng.randint(0, 60))) for _ in range(k)]
        coded = [front_code(r) for r in runs]
        assert [decode(*c) for c in coded] == runs
        order, shared = merge([(c[0], r) for c, r in zip(coded, runs)])
        got = [runs[i][j] for i, j in order]
        assert got == sorted(sum(runs, []))
        assert shared[1:] == [common_prefix(a, b) for a, b in zip(got, got[1:])]


def searched(texts):
    starts = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - LENGTH + 1):
            if starts[t[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = [True] * LENGTH
        out.append(bytes(c for c, g in zip(t, gone) if not g))
    return out


def test_matches_direct_search(spark):
    rng = random.Random(7)
    say = lambda n: "".join(rng.choices("abcdé \n", k=n))
    shared = [say(n) for n in (330, 345, 360, 420, 700, 1500)]
    texts = [None, "", "short", "x" * 900, "ab" * 450, say(3000)]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            whole = rng.choice(shared)
            a = rng.choice([0, 0, rng.randint(0, 60)])
            parts += [say(rng.choice([0, 3, 90, 400])), whole[a : len(whole) - rng.choice([0, 0, rng.randint(0, 60)])]]
        texts.append("".join(parts))
    texts += texts[8:10]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(5, "again", 1)], "doc_id long, text string, row int")
    got = without_repeats(docs.repartition(5)).collect()
    want = dict(enumerate(searched([(t or "").encode() for t in texts])))
    assert len(got) == len(texts) + 1
    for r in got:
        if r.n_bytes != 5 or r.doc_id == 2:
            assert bytes(r.kept) == want[r.doc_id], r.doc_id
        assert r.n_bytes - sum(s.end - s.start for s in r.removed) == len(r.kept)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_different_strings_one_byte_before_their_anchors():
    # The byte before each anchor equals the text's place in the sorted order.
    texts = [chr(i) + f"{i:03}" + "x" * LENGTH for i in range(127)]
    places = [[{"anchor": 1, "low": 0, "high": 1, "part": 0, "alone": True}]] * len(texts)
    batch = pa.record_batch({"row": list(range(len(texts))), "text": texts, "places": places})
    assert len(_repeated(pa.Table.from_batches(_runs([batch])))) == 0
    twice = pa.record_batch({"row": [0, 1, 2], "text": [texts[5], texts[5], texts[6]], "places": places[:3]})
    found = _repeated(pa.Table.from_batches(_runs([twice]))).to_pylist()
    assert sorted({r["row"] for r in found}) == [0, 1]
