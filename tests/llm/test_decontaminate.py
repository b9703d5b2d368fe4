"""Benchmark passages found in documents, against a direct search."""

import random
import re

from weft.llm.decontaminate import contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string"


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return WORD.findall(lower)


def searched(docs, items, window):
    out = {}
    for doc_id, text in docs:
        doc, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(window, len(item))
            for i in range(len(item) - size + 1 if size else 0):
                for s in range(len(doc) - size + 1):
                    if doc[s : s + size] == item[i : i + size]:
                        hit |= set(range(s, s + size))
                        found.add(str(item_id))
        out[doc_id] = (len(doc), len(hit), sorted(found))
    return out


def test_matches_direct_search(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "É", "Ab", "x1", "zorn", "quill", "a"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rng.randint(3, 9))) for i in range(12)] + [(90, None), (91, ""), (92, "zorn"), (93, "THE quill!")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(40)]
    docs += [(100, None), (101, ""), (102, items[0][1] * 3), (103, "x" + items[1][1] + "y"), (104, text(5000) + items[2][1])]
    got = contamination(
        spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id long, text string"), 4
    )
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == searched(docs, items, 4)


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", 7), (1, "a b c", 7), (2, None, 7)], SCHEMA + ", item_id long")
    none = spark.createDataFrame([], "item_id long, text string, doc_id long, n int")
    assert {tuple(r) for r in contamination(docs, none).select("doc_id", "n_words", "n_hit").collect()} == {(1, 3, 0), (2, 0, 0)}
    some = spark.createDataFrame([(5, "b c", 1), (5, "b c", 1), (None, "a", 1)], "item_id long, text string, n int")
    assert {(r.doc_id, r.n_hit, tuple(r["items"])) for r in contamination(docs, some).collect()} == {(1, 3, ("5",)), (2, 0, ())}
    assert contamination(docs.limit(0), some).count() == 0
