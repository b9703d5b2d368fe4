"""Gram counts take one shuffle, and records go on over any number of line blocks."""

import gzip
from collections import Counter
from glob import glob

import pytest

from weft.operators import ngrams
from weft.operators.records import line_segments
from weft.plans import jobs
from weft.sources.tables import corpus_lines
from weft.streaming import queries

# Line numbers far apart, so that the lines lie in blocks of their own; made up for the test.
LINES = [("f", no, text) for no, text in [(1, "a b"), (1023, ""), (1024, "c"), (3000, "d. e"), (3001, "f"), (5000, "g"), (7000, "h a b. a"), (9999, "b c d e f g")]]


def segments(spark, pattern=None):
    return line_segments(corpus_lines(spark.createDataFrame(LINES + [("g", 1, "x"), ("g", 2000, "a b c")], queries.LINE_SCHEMA)), pattern=pattern)


def records(pattern):
    text = " ".join(line for _, _, line in LINES)
    return [r.split() for r in (text.split(".") if pattern else [text.replace(".", " ")])] + [["x", "a", "b", "c"]]


@pytest.mark.parametrize("pattern", [None, "[.]"])
def test_records_go_on_over_blocks_of_lines(spark, pattern):
    want = Counter(" ".join(r[i : i + n]) for r in records(pattern) for n in range(1, 6) for i in range(len(r) - n + 1))
    assert {r.ngram: r.cnt for r in ngrams.gram_counts(segments(spark, pattern)).collect()} == want
    starts = Counter((i + 1, " ".join(r[i : i + n])) for r in records(pattern) for n in range(1, 6) for i in range(len(r) - n + 1))
    assert Counter((r.start, r.ngram) for r in ngrams.record_ngrams(segments(spark, pattern)).collect()) == starts


def test_grams_are_not_shuffled(spark):
    plan = ngrams.gram_counts(segments(spark))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("ngram" in line for line in shuffles)


def test_written_counts_are_gzipped_and_in_order_within_files(spark, tmp_dir):
    counts = jobs.ngram_count_job(segments(spark), f"{tmp_dir}/out")
    files = [gzip.open(f, "rt").read().splitlines() for f in glob(f"{tmp_dir}/out/*.gz")]
    grams = [[line.split("\t")[0] for line in file] for file in files]
    assert sum(map(len, grams)) == counts.count() > 0 and all(g == sorted(g) for g in grams)
