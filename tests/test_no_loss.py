"""Nothing is lost at unusual settings, after a stopped merge or for odd values."""

from collections import Counter

import pytest

from weft.operators import graph, records
from weft.operators.ngrams import gram_counts
from weft.sources import tables

LINES = [("a", 1, "solo"), ("a", 2, "word"), ("a", 3, "two more"), ("b", 1, ""), ("c", 1, "one two three four"), ("c", 2, ""), ("c", 3, "five six seven")]


@pytest.mark.parametrize("max_n,min_words", [(1, 1), (1, 2), (2, 5), (3, 1), (5, 7), (5, 2)])
def test_gram_counts(spark, max_n, min_words):
    lines = tables.corpus_lines(spark.createDataFrame(LINES, "file_name string, line_no long, line string"))
    want = Counter()
    for name in "abc":
        words = " ".join(t for f, _, t in LINES if f == name).split()
        if len(words) >= min_words:
            want.update(" ".join(words[i : i + n]) for n in range(1, max_n + 1) for i in range(len(words) - n + 1))
    got = gram_counts(records.line_segments(lines), max_n, min_words)
    assert {r.ngram: r.cnt for r in got.collect()} == want


def test_empty_file_is_one_record(spark):
    lines = tables.corpus_lines(spark.createDataFrame(LINES, "file_name string, line_no long, line string"))
    assert records.delimited_records(lines, "#").where("file_name = 'b'").count() == 1


def test_unfinished_or_foreign_ranks_are_refused(spark, tmp_dir):
    links = spark.createDataFrame([(1, 2, 1.0), (2, 1, 0.5), (2, 3, 0.5), (3, 1, 1.0)], "src long, dst long, prob double")
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node long")
    with pytest.raises(RuntimeError, match="still change"):
        graph.pagerank_teleport(links, nodes, max_iter=2)
    start = nodes.selectExpr("node", "1.0D / 3 rank")
    graph.pagerank(links, start, 2, state_dir=tmp_dir)
    with pytest.raises(ValueError, match="holds a run"):
        graph.pagerank(links, start, 4, beta=0.5, state_dir=tmp_dir)
