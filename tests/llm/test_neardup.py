"""Near-duplicate groups and signatures, against exact similarities."""

import random
from collections import Counter

import numpy as np

from weft.llm.components import components
from weft.llm.darts import signatures, unit_elements
from weft.llm.neardup import near_duplicates


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(4)
    for size in (3, 40, 900):
        x = rng.integers(0, size, size)
        y = np.concatenate([x[: size * 3 // 4], rng.integers(0, size, size // 4 + 1)])
        both = np.concatenate([x, y]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        texts, elements = unit_elements(np.repeat([0, 1], [len(x), len(y)]), both)
        a, b = signatures(texts, elements, 2, 4000)
        p, q = Counter(x.tolist()), Counter(y.tolist())
        assert abs((a == b).mean() - (p & q).total() / (p | q).total()) < 0.05


def test_components(spark):
    rng = random.Random(8)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)]
    root = {i: i for i in range(500)}
    for _ in range(70):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: root[i] for i in {x for a, b in links if a != b for x in (a, b)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    docs, expected = [], {}
    for group in range(12):
        base = [word() for _ in range(rng.choice([60, 200, 600]))]
        first = len(docs)
        for copy in range(rng.choice([1, 3, 40])):
            text = list(base)
            if copy % 3:
                text[rng.randrange(len(text))] = word()
            expected[len(docs)] = first
            docs.append((len(docs), " ".join(text), 0))
    odd = [None, "", "?!", "one two", "One, two!", "one three"]
    expected |= {len(docs) + i: len(docs) + (3 if i == 4 else i) for i in range(len(odd))}
    docs += [(len(docs) + i, t, 0) for i, t in enumerate(odd)]
    table = spark.createDataFrame([*docs, docs[0]], "doc_id long, text string, id int")
    got = near_duplicates(table).collect()
    assert {r.doc_id: r.group_id for r in got} == expected and len(got) == len(docs)
    assert all(r.kept == (r.doc_id == r.group_id) for r in got)
    assert near_duplicates(table.limit(0)).count() == 0
    pieces = near_duplicates(table, crowd=16).collect()
    assert {r.doc_id: r.group_id for r in pieces} == expected


def exact_groups(docs, least=0.8):
    """The smallest id reachable over similar pairs, by comparing all
    of them; no text repeats a shingle."""
    grams = {i: set(zip(*(t.split()[k:] for k in range(5)))) for i, t in docs}
    root = {i: i for i in grams}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in grams:
        for b in grams:
            if a < b and len(grams[a] & grams[b]) >= least * len(grams[a] | grams[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: top(i) for i in grams}


def test_pairs_within_a_crowd_that_shares_a_template(spark):
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    template, docs = [word() for _ in range(240)], []
    for _ in range(300):
        own = [word() for _ in range(50)]
        docs.append((len(docs), " ".join(template + own)))
        if len(docs) % 4 == 0:
            docs.append((len(docs), " ".join(template + own[:20] + [word() for _ in range(30)])))
    want = exact_groups(docs)
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), crowd=16).collect()
    assert 100 < len(set(want.values())) < len(docs) and {r.doc_id: r.group_id for r in got} == want


def test_another_link_is_tried_where_the_likeliest_fails(spark):
    rng = random.Random(13)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    docs = []
    for _ in range(12):
        # The second text is just similar enough to the first, its copies are not.
        first = [word() for _ in range(200)]
        second = [word() if i in (20, 40, 60, 80) else w for i, w in enumerate(first)]
        copies = [[word() if i == 100 + 5 * c else w for i, w in enumerate(second)] for c in range(15)]
        docs += [(len(docs) + i, " ".join(text)) for i, text in enumerate([first, second, *copies])]
    want = exact_groups(docs)
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(set(want.values())) == 12 and {r.doc_id: r.group_id for r in got} == want
