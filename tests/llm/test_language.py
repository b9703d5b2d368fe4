"""Language identification: accuracy on texts not learnt from, and odd rows."""

import random

import numpy as np

from tests.support import data_dir
from weft.llm.language import Classifier, codewords, identify
from weft.llm.queries import document_languages


def test_codewords_differ_widely():
    for n in (2, 3, 4, 5, 12, 60):
        codes = codewords(n)
        apart = min((codes[i] != codes[j]).sum() for i in range(n) for j in range(i))
        assert apart >= max(1, codes.shape[1] // 4), n


def test_held_out_accuracy(spark):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").collect()}
    got = [r for r in document_languages(spark, data_dir("sf0.01")).collect() if r.held_out]
    assert len(got) > 100
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in got]) > 0.98
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark):
    rng = random.Random(2)
    say = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(say("abcde"), "x") for _ in range(20)] + [(say("vwxyz"), "y") for _ in range(20)] + [("qq", None), (None, "x")]
    model = Classifier.fit(spark.createDataFrame(rows, "text string, lang string"))
    docs = spark.createDataFrame([(None, 1), ("", 2), ("12 - ...", 3), ("ABC", 4), ("wxy" * 50_000, 5), ("中", 6), ("abc", 4)], "text string, lang_score int")
    got = [(r.lang_pred, r.lang_score) for r in identify(docs, model).collect()]
    assert [g[0] for g in got[:5]] == ["und", "und", "und", "x", "y"] and got[0][1] == 0
    assert got[5][0] in ("x", "y") and got[3] == got[6]


def test_one_or_no_language(spark):
    docs = spark.createDataFrame([("abc",), (None,)], "text string")
    none = Classifier.fit(spark.createDataFrame([], "text string, lang string"))
    one = Classifier.fit(spark.createDataFrame([("abc", "x")], "text string, lang string"))
    assert [r.lang_pred for r in identify(docs, none).collect()] == ["und", "und"]
    assert [r.lang_pred for r in identify(docs, one).collect()] == ["x", "und"]
    assert identify(docs.limit(0), one).count() == 0
