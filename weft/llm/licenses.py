"""Finds license notices in texts by diagonal voting.

Every run of three words of a text and of a notice is hashed and joined.  Matches of
one occurrence share the difference of their two positions, its diagonal; inserted or
missing words move it by a few places.  Matches are therefore counted by diagonal and
neighbouring diagonals are merged.  A merged span counts if it holds enough different
parts of the notice; saying one part several times adds nothing.  Where a span runs on
for more than twice the notice, parts of separate places could add up, so its best
diagonal must hold enough alone.

The scan uses built-in expressions only, and reads each text once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MOST_DRIFT = 4
LEAST_SHARE = 0.6

# Short phrases that name a license on their own wherever their words stand together.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Opening words of widely used license notices.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("gpl-2", "under the terms of the GNU General Public License, version 2"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
]


def _words(text: str) -> Column:
    # Lower-casing turns the Kelvin sign, a letter of its own, into an ASCII k.
    lower = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def _grams(words: str) -> Column:
    """The hash of the words from each position on, ``GRAM`` of them or what is left."""
    following = lambda i: [F.get(F.col(words), i + k) for k in range(1, GRAM)]
    return F.transform(words, lambda word, i: F.xxhash64(word, *following(i)))


def notice_grams(spark: SparkSession, phrases: Iterable[tuple[str, str]], notices: Iterable[tuple[str, str]]) -> DataFrame:
    """``(gram, place, notice, label, exact, n_grams)`` for every gram of every notice."""
    rows = [(label, text, exact) for exact, some in ((True, phrases), (False, notices)) for label, text in some]
    literal = F.array(*(F.struct(F.lit(i).alias("notice"), *(F.lit(x).alias(c) for x, c in zip(r, ("label", "text", "exact")))) for i, r in enumerate(rows)))
    split = spark.range(1).select(F.inline(literal)).withColumn("words", _words("text"))
    return (
        split.select("notice", "label", "exact", (F.size("words") - (GRAM - 1)).alias("n_grams"), F.posexplode(_grams("words")).alias("place", "gram"))
        .where("place < n_grams")
        .select("gram", "place", "notice", "label", "exact", "n_grams")
    )


def license_spans(
    docs: DataFrame,
    phrases: Iterable[tuple[str, str]] = tuple(PHRASES),
    notices: Iterable[tuple[str, str]] = tuple(NOTICES),
) -> DataFrame:
    """Occurrences of notices: ``(doc_id, n_words, label, exact, start, end, score)``.

    ``start`` and ``end`` count words; ``score`` is the share of the notice found.  Phrases
    (``exact``) must stand whole; they need at least ``GRAM`` words.  Each document also
    has one row without a label that carries only its ``n_words``.
    """
    grams = notice_grams(docs.sparkSession, phrases, notices)
    # A last, null gram stands for the text's end and brings its length along.
    ended = F.concat(_grams("words"), F.array(F.lit(None).cast("long")))
    placed = docs.select("doc_id", _words("text").alias("words")).select("doc_id", F.posexplode(ended).alias("at", "gram"))
    marks = grams.unionByName(
        docs.sparkSession.range(1).select(
            F.lit(None).cast("long").alias("gram"), F.lit(0).alias("place"), F.lit(-1).alias("notice"),
            F.lit(None).cast("string").alias("label"), F.lit(None).cast("boolean").alias("exact"), F.lit(0).alias("n_grams"),
        )
    )
    # The notices are constants of the caller, never data of the scanned table.
    votes = (
        placed.join(F.broadcast(marks.withColumnRenamed("gram", "_gram")), F.col("gram").eqNullSafe(F.col("_gram")))
        .groupBy("doc_id", "notice", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(
            F.first("label").alias("label"), F.first("exact").alias("exact"), F.first("n_grams").alias("n_grams"),
            F.collect_set("place").alias("places"), F.min("at").alias("start"), F.max("at").alias("last"),
        )
    )
    along = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > MOST_DRIFT)
    merged = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("long"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("doc_id", "notice", "span")
        .agg(
            F.first("label").alias("label"), F.first("exact").alias("exact"), F.first("n_grams").alias("n_grams"),
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("together"),
            F.max(F.size("places")).alias("alone"),
            F.min("start").alias("start"), F.max("last").alias("last"),
        )
        .withColumn(
            "votes",
            F.when(F.col("last") - F.col("start") + GRAM <= 2 * (F.col("n_grams") + GRAM - 1), F.col("together")).otherwise(F.col("alone")),
        )
    )
    enough = F.when(F.col("exact"), F.col("votes") == F.col("n_grams")).otherwise(F.col("votes") >= LEAST_SHARE * F.col("n_grams"))
    end = F.col("notice") == -1
    return merged.where(end | enough).select(
        "doc_id",
        F.when(end, F.col("start")).cast("long").alias("n_words"),
        "label",
        "exact",
        F.when(~end, F.col("start")).cast("long").alias("start"),
        F.when(~end, F.col("last") + GRAM).cast("long").alias("end"),
        F.when(~end, F.col("votes") / F.col("n_grams")).alias("score"),
    )


def license_labels(docs: DataFrame) -> DataFrame:
    """The licenses each document (``doc_id, text``) names.

    Returns ``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)``:
    the number of places of the short phrases with the smallest and largest word they
    start at, their labels, those of all notices found, and the best share of a
    notice found.  Label lists are distinct, sorted and comma-joined.  Null and empty
    texts have no words and no labels; rows that repeat a document id count as one
    document with the places of all of them.
    """
    base = F.col("exact")
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    return (
        license_spans(docs)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.count(F.when(base, 1)).alias("n_base"),
            F.min(F.when(base, F.col("start"))).alias("first_word"),
            F.max(F.when(base, F.col("start"))).alias("last_word"),
            joined(F.when(base, F.col("label"))).alias("base_labels"),
            joined(F.col("label")).alias("labels"),
            F.coalesce(F.max("score"), F.lit(0.0)).alias("score"),
        )
    )
