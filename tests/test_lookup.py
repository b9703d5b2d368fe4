"""Suggestions for known texts, what they save, and keywords, on small rows."""

import json
import math
import random

import pytest
from weft.plans import jobs

MODEL = "prefix string, next_word string, cnt long"
REQUESTS = "session_id long, query_id long, typed string, typed_at long"


def some_model(seed=3):
    rng = random.Random(seed)
    phrase = lambda: " ".join("".join(rng.choices("abc", k=rng.randint(1, 3))) for _ in range(rng.randint(1, 3)))
    return sorted({(phrase(), rng.choice("xyz")): rng.randrange(20, 30) for _ in range(600)}.items())


def best(model, lead):
    found = sorted((-n, p, w) for (p, w), n in model if p.startswith(lead))[:10]
    return [(f"{p} {w}", -n) for n, p, w in found]


def test_savings_of_typing_sessions(spark, tmp_path):
    model = spark.createDataFrame([("the cat", "sat", 40), ("the", "cat", 50), ("dog", "ran", 30)], MODEL)
    # Typed texts made up for this test.
    rows = [
        (1, 1, "T", 1), (1, 2, "th", 2), (1, 3, "The cat", 3),
        (2, 4, "xyz", 1), (2, 5, None, 9),
        (3, 7, "dog", 5), (3, 6, "the", 5), (3, 8, "do", 4),
        (4, 9, "", 1), (5, 10, None, 1),
    ]
    got = jobs.autocomplete_evaluation_job(spark.createDataFrame(rows, REQUESTS), model, str(tmp_path / "out")).collect()
    assert {tuple(r) for r in got} == {(1, "the cat", 3, 3, 6), (2, "xyz", 1, 0, 0), (3, "dog", 3, 2, 1), (4, "", 1, 1, 0)}
    report = json.loads(spark.read.text(str(tmp_path / "out/report")).first().value)
    assert report == {"sessions_with_savings": 0.5, "characters_saved": pytest.approx(7 / 13)}
