"""License phrases and notices, against a direct search."""

import random
import re

from weft.llm.licenses import PHRASES, license_labels

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def searched(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    at = [(i, label) for label, p in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in at]
    return len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at}))


def test_phrases_match_direct_search(spark):
    rng = random.Random(1)
    parts = ["under the MIT License", "cc-by nc", "CC BY NC", "Apache License, Version 2", "the", "é", "under", "version 2", "toKen"]
    texts = [None, "", "...", "cc by nc cc by nc", "mit license"] + [" ".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in license_labels(docs).collect()}
    assert got == {i: searched(t) for i, t in enumerate(texts)}


def test_notices_with_inserted_words(spark):
    texts = {
        1: "x y This work is now licensed under the GNU General Public License, version 3. z",
        2: "the general public read the license of this work",
        3: "Licensed under the Apache License, Version 2.0.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in license_labels(docs).collect()}
    assert got[1].labels == "gpl-3" and 0 < got[1].score < 1 and got[1].n_base == 0
    assert got[2].labels == "" and got[2].score == 0
    assert got[3].labels == "apache-2" and got[3].n_base == 1


def test_one_part_said_often_is_no_notice(spark):
    whole = "under the terms of the GNU General Public License, version 2"
    texts = {
        1: "cc by sa, cc by sa, cc by sa",
        2: "of the gnu " * 7,
        3: "of the gnu " * 7 + whole,
        4: "of the gnu x general public license x " * 5,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in license_labels(docs).collect()}
    assert got == {1: ("", 0), 2: ("", 0), 3: ("gpl-2", 1), 4: ("", 0)}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "cc by nc"), (1, "cc by nc"), (None, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_words, r.base_labels) for r in license_labels(docs).collect()} == {(1, 3, "cc-by-nc"), (None, 0, "")}
    assert license_labels(docs.limit(0)).count() == 0
