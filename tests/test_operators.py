"""Operators on small rows built here, checked against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from weft.operators import graph, linalg, ngrams, records
from weft.plans.skew import salted_join
from weft.sources.tables import corpus_lines

# Made-up corpus lines with the awkward cases: blank and tab-only lines, a
# delimiter inside a line and across lines, leading punctuation, capitals, a
# repeated row and a one-word line.
LINES = [
    ("a.txt", 1, "The cat sat"),
    ("a.txt", 2, ""),
    ("a.txt", 3, "on the\tmat [.,!?;] and"),
    ("a.txt", 3, "on the\tmat [.,!?;] and"),
    ("a.txt", 5, "  , the Dog ran"),
    ("a.txt", 6, "away"),
    ("b.txt", 1, "\t  "),
    ("b.txt", 2, "Solo"),
    ("b.txt", 3, "the cat [.,!?;][.,!?;] ran away fast"),
]


@pytest.fixture
def lines(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
    return corpus_lines(df, block_size=2)


def _files():
    seen = {}
    for f, n, line in LINES:
        seen[(f, n)] = line
    docs = {}
    for (f, n), line in sorted(seen.items()):
        docs.setdefault(f, []).append(line)
    return {f: "\n".join(ls) for f, ls in docs.items()}


def _brute_grams(records_, max_n=5, min_words=2):
    c = Counter()
    for rec in records_:
        w = re.findall("[a-z]+", rec.lower())
        if len(w) < min_words:
            continue
        for i in range(len(w)):
            for g in range(1, max_n + 1):
                if i + g <= len(w):
                    c[(" ".join(w[i : i + g]), g)] += 1
    return c


@pytest.mark.parametrize("how", ["delimiter", "pattern", "whole"])
def test_gram_counts_match_brute_force(lines, how):
    docs = _files()
    if how == "delimiter":
        seg = records.line_segments(lines, delimiter="[.,!?;]")
        recs = [p for t in docs.values() for p in t.split("[.,!?;]")]
    elif how == "pattern":
        seg = records.line_segments(lines, pattern="[.,!?;]")
        recs = [p for t in docs.values() for p in re.split("[.,!?;]", t)]
    else:
        seg = records.line_segments(lines)
        recs = list(docs.values())
    got = {(r.ngram, r.n): r.cnt for r in ngrams.gram_counts(seg, max_n=5).collect()}
    assert got == dict(_brute_grams(recs))


def test_record_ngrams_positions(lines):
    seg = records.line_segments(lines, delimiter="[.,!?;]")
    got = sorted((r.file_name, r.start, r.n, r.ngram) for r in ngrams.record_ngrams(seg).collect())
    toks = {(r.file_name, r.record_no): r.tokens for r in ngrams.normalize_tokens(seg).collect()}
    want = sorted(
        (f, i + 1, g, " ".join(w[i : i + g]))
        for (f, _), w in toks.items()
        for i in range(len(w))
        for g in range(1, 6)
        if i + g <= len(w)
    )
    assert got == want


def test_as_shipped_adds_empty_gram_and_opening_repeats(spark):
    df = spark.createDataFrame([("x.txt", 1, "  , hello big world")], "file_name string, line_no long, line string")
    seg = records.line_segments(corpus_lines(df), delimiter="[.,!?;]")
    got = {(r.ngram, r.n): r.cnt for r in ngrams.gram_counts_as_shipped(seg, max_n=3).collect()}
    assert got[("", 0)] == 1
    assert got[("hello", 1)] == 2 and got[("hello big", 2)] == 2
    assert got[("hello big world", 3)] == 1 and got[("world", 1)] == 1


def test_matvec_missing_and_repeated_entries(spark):
    a = spark.createDataFrame([(1, 1, 2.0), (1, 2, 3.0), (2, 3, 4.0), (1, 1, 1.0)], "row long, col long, value double")
    x = spark.createDataFrame([(1, 10.0), (1, 5.0), (2, 1.0)], "idx long, value double")
    got = {r.idx: r.value for r in linalg.matvec(a, x).collect()}
    assert got == {1: 2.0 * 15 + 3.0 + 1.0 * 15, 2: 0.0}


def _graph(spark):
    links = spark.createDataFrame(
        [(1, "2, 3,,3"), (2, "1"), (3, " 4 "), (4, ""), (5, None), (3, "1")],
        "page_id long, out_links string",
    )
    edges = graph.parse_adjacency(links)
    return links, edges, graph.transition_matrix(edges)


def test_teleport_matches_power_iteration(spark):
    links, edges, trans = _graph(spark)
    nodes = graph.graph_node_ids(links, edges)
    got = {r.node: r.rank for r in graph.pagerank_teleport(trans, nodes).collect()}
    ids = sorted(got)
    n = len(ids)
    pos = {v: i for i, v in enumerate(ids)}
    m = np.zeros((n, n))
    for r in trans.collect():
        m[pos[r.dst], pos[r.src]] += r.prob
    dangling = m.sum(axis=0) == 0
    p = np.full(n, 1.0 / n)
    for _ in range(2000):
        p = (1 - 0.85) / n + 0.85 * (m @ p + p[dangling].sum() / n)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for v in ids:
        assert got[v] == pytest.approx(p[pos[v]], rel=1e-6)


def test_resumed_walk_equals_uninterrupted(spark, tmp_dir):
    links, edges, trans = _graph(spark)
    start = graph.uniform_ranks(graph.graph_node_ids(links, edges))
    full = {r.node: r.rank for r in graph.pagerank(trans, start, 7, state_dir=f"{tmp_dir}/a").collect()}
    graph.pagerank(trans, start, 7, state_dir=f"{tmp_dir}/b", stop_after=3)
    assert sorted(graph.completed_steps(spark, f"{tmp_dir}/b")) == [1, 2, 3]
    resumed = {r.node: r.rank for r in graph.pagerank(trans, start, 7, state_dir=f"{tmp_dir}/b").collect()}
    assert resumed == pytest.approx(full, rel=1e-12)
    assert sorted(graph.completed_steps(spark, f"{tmp_dir}/b")) == list(range(1, 8))


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(i % 3, i) for i in range(200)], "k long, v long")
    small = spark.createDataFrame([(0, "a"), (0, "b"), (1, "c")], "k long, s string")
    want = sorted(map(tuple, big.join(small, "k").collect()))
    got = sorted(map(tuple, salted_join(big, small, "k", chunk=7).select("k", "v", "s").collect()))
    assert got == want
