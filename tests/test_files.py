"""Text readers, and the jobs that start from text files, on small folders."""

import json
import os
from collections import Counter, defaultdict

import pytest
from weft.plans import jobs

CORPUS = {
    "b 50%+x.txt": ["The cat, the dog", "", "", "sat[.,!?;]The", "cat"],
    "2024": ["one[.,!?;]two three", "The"],
    "Blank (copy)": ["", " \t"],
    "Long.txt": [f"word{'' if i % 7 else ' [.,!?;] the'} {i % 13} the cat" * (i % 3) for i in range(800)],
}


@pytest.fixture
def folder(tmp_dir):
    for name, lines in CORPUS.items():
        with open(os.path.join(tmp_dir, name), "w") as f:
            f.write("".join(line + "\n" for line in lines))
    return tmp_dir


@pytest.fixture
def small_splits(spark):
    """Spark cuts files larger than this into several splits."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_text_folder_job(spark, folder, small_splits, tmp_path):
    out = str(tmp_path / "out")
    got = {r.file_name: (r.n_words, r.n_terms, r.n_ngrams) for r in jobs.text_folder_job(spark, folder, out).collect()}
    words, index, grams, want = Counter(), defaultdict(set), Counter(), {}
    for name, lines in CORPUS.items():
        tokens = [t for line in lines for t in line.split()]
        words.update(tokens)
        for t in tokens:
            index[t.lower()].add(name)
        found = []
        for record in "\n".join(lines).split("[.,!?;]"):
            w = "".join(c if "a" <= c <= "z" else " " for c in record.lower()).split()
            if len(w) > 1:
                found += [" ".join(w[i : i + n]) for n in range(1, 6) for i in range(len(w) - n + 1)]
        grams.update(found)
        want[name] = (len(tokens), len({t.lower() for t in tokens}), len(found))
    assert got == want
    written = lambda name: dict(r.value.split("\t") for r in spark.read.text(f"{out}/{name}").collect())
    assert written("words") == {w: str(n) for w, n in words.items()}
    assert {t: set(names.split("->")) for t, names in written("index").items()} == index
    assert written("grams") == {g: str(n) for g, n in grams.items()}


GOOD = ["1,10,4.0", "1,11,2", "2,10,5e0", "-3,10,6", "1,10,4.0"]
BAD = ["1,10,", "1,10", "1,10,3,4", "x,10,3", "1,1.5,3", "1,12,three", "1,12,5d", "", "1,99999999999999999999,3"]


def test_page_graph_document_job(spark, tmp_path):
    text = lambda name, lines: spark.createDataFrame([(x,) for x in lines], "value string").write.text(str(tmp_path / name))
    text("links", ["1\t2, 3,,2", "2\t5000", "3", "5000\t9000", "9000\t9001"])
    text("ranks", ["1\t0.5", "2\t0.25", "3\t0.25"])
    run = lambda name, center: jobs.page_graph_document_job(
        spark, str(tmp_path / "links"), str(tmp_path / "ranks"), str(tmp_path / name), center, radius=10, iterations=1
    )
    (row,) = run("out", 1).collect()
    assert [tuple(n) for n in row.nodes] == [(1, 1), (2, 2), (3, 0), (5000, 2)]
    assert [(e.source, e.target) for e in row.links] == [(1, 2), (1, 2), (1, 3), (2, 5000)]
    assert row.links[0].value == pytest.approx(0.15 * 0.25 + 0.85 * 0.5 * 2 / 3)
    (line,) = [r.value for r in spark.read.text(str(tmp_path / "out/document")).collect()]
    assert set(json.loads(line)) == {"nodes", "links"}
    assert [tuple(r) for r in run("none", 77777).collect()] == [([], [])]
