"""N-gram records, gram generation and gram counts.

A record (see ``weft.operators.records``) is lower-cased and cut into words;
records with fewer than ``min_words`` words are dropped; a gram is a run of 1
to ``max_n`` consecutive words of one record, joined by single spaces.

Records may span many lines, but no record is ever gathered into one row.  Each segment
(one piece of one line) gets the few words that follow it in its record: from the next
segments of its block of lines or, at the end of a block, from a small table that says
how the records at the edges of blocks go on.

Every word then opens one *window*: itself and up to ``max_n - 1`` words after it.  The
grams are the leading words of the windows.  Windows are dealt out by their first two
words, so one shuffle of the windows serves the grams of all lengths.  Single words are
counted within tasks first, as some are very frequent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.functions.text import LETTER_WORD, words
from weft.plans.storage import stored

REC = ["file_name", "record_no"]
WORDS_IN_PART, SMALL_PART, FEW_PARTS = 1_000_000, 20_000, 64
AT_ONCE = 1 << 20  # words


def _following(batch: pa.RecordBatch, max_n: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[pa.Array]]]:
    """For the first ``own`` of each row's ``words``: their rows, their places in the row, and
    the word itself and each of the ``max_n - 1`` words after it, null past the row's end."""
    lists = batch.column("words")
    flat, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, own = np.cumsum(sizes), batch.column("own").to_numpy(zero_copy_only=False)
    for low in range(0, len(flat), AT_ONCE):
        at = np.arange(low, min(low + AT_ONCE, len(flat)))
        row = np.searchsorted(ends, at, side="right")
        place = at - ends[row] + sizes[row]
        opens = place < own[row]
        at, row, place = at[opens], row[opens], place[opens]
        yield row, place, [flat.take(pa.array(at + j, mask=at + j >= ends[row])) for j in range(max_n)]


def _joined(parts: list[pa.Array]) -> pa.Array:
    return pc.binary_join_element_wise(*parts, " ", null_handling="skip")


def _with_following(placed: DataFrame, *columns: str) -> DataFrame:
    return placed.select(*columns, F.size("words").alias("own"), F.concat("words", "ahead").alias("words"))


def leading_grams(window: Column, least: int, max_n: int) -> Column:
    """The first ``least`` to ``max_n`` words of a window as ``array<struct<ngram, n>>``, with
    a null for each length that it doesn't reach."""
    size = F.length(window) - F.length(F.replace(window, F.lit(" "))) + 1
    gram = lambda n: F.struct(F.substring_index(window, " ", n).alias("ngram"), F.lit(n).alias("n"))
    return F.array(*(F.when(size >= n, gram(n)) for n in range(least, max_n + 1)))


def placed_words(segments: DataFrame, max_n: int, word_pattern: str = LETTER_WORD) -> tuple[DataFrame, int]:
    """The segments with words, ``(file_name, record_no, words, ahead, offset, total)``, and the
    number of all words.

    ``ahead`` has the up to ``max_n - 1`` words that follow in the record, ``offset`` counts
    the record's words before the segment and ``total`` all its words.
    """
    k = max(1, max_n - 1)
    keys = ["file_name", "line_block", "record_no"]
    record = Window.partitionBy(*keys)
    in_order = record.orderBy("line_no")
    before = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    following = lambda column, window: F.slice(F.flatten(F.collect_list(column).over(window.rowsBetween(1, k))), 1, k)
    with_words = segments.where(F.lower("text").rlike(word_pattern)).select(*keys, "line_no", words(F.col("text"), word_pattern).alias("words"))
    sized = with_words.select("*", F.size("words").alias("nw"), F.slice("words", 1, k).alias("head"))
    local = sized.select(
        *keys, "words", before("nw", in_order).alias("offset"), F.sum("nw").over(record).alias("total"), following("head", in_order).alias("ahead")
    )

    # Only the first and the last record of a block of lines can go on in other blocks.
    block, across = Window.partitionBy("file_name", "line_block"), Window.partitionBy(*REC).orderBy("line_block")
    edges = (
        local.where("offset = 0")
        .select(
            *keys, "total", F.slice(F.concat("words", "ahead"), 1, k).alias("head"),
            F.min("record_no").over(block).alias("first"), F.max("record_no").over(block).alias("last"), F.sum("total").over(block).alias("in_block"),
        )
        .where("record_no = first or record_no = last")
    )
    edges = stored(
        edges.select(
            *keys, "total", F.when(F.col("record_no") == F.col("first"), F.col("in_block")).alias("in_block"),
            before("total", across).alias("before"), F.sum("total").over(Window.partitionBy(*REC)).alias("whole"), following("head", across).alias("after"),
        )
    )
    n_words = edges.agg(F.sum("in_block")).first()[0] or 0
    goes_on = edges.where("whole > total").groupBy("file_name", "line_block").agg(
        F.collect_list(F.struct("record_no", "before", "whole", "after")).alias("edges")
    )
    edge = F.get(F.filter("edges", lambda e: e["record_no"] == F.col("record_no")), F.lit(0))
    placed = local.join(goes_on, ["file_name", "line_block"], "left").withColumn("edge", edge).select(
        *REC,
        "words",
        F.when(F.col("edge").isNull(), F.col("ahead")).otherwise(F.slice(F.concat("ahead", "edge.after"), 1, k)).alias("ahead"),
        (F.col("offset") + F.coalesce("edge.before", F.lit(0))).alias("offset"),
        F.coalesce("edge.whole", "total").alias("total"),
    )
    return placed, n_words


def count_grams(placed: DataFrame, max_n: int, n_words: int) -> DataFrame:
    """``(lead, ngram, n, cnt)``: how often each gram begins at one of the ``words`` of
    ``placed``, which go on with the words ``ahead``; there are about ``n_words``.

    ``lead`` is the gram's first two words, by which the rows are partitioned.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, following in _following(batch, max_n):
                words_, times = pc.value_counts(following[0]).flatten()
                yield pa.record_batch({"window": words_, "times": times})
                if max_n > 1:
                    more = following[1].is_valid()
                    longer = pa.table({"window": _joined([part.filter(more) for part in following])})
                    # In order, as neighbours with the same first words compress well.
                    counted = longer.group_by("window").aggregate([([], "count_all")]).sort_by("window")
                    yield from counted.rename_columns(["window", "times"]).to_batches()

    parts = max(math.ceil(n_words / WORDS_IN_PART), min(math.ceil(n_words / SMALL_PART), FEW_PARTS), 1)
    lead = F.substring_index("window", " ", 2)
    dealt = _with_following(placed).mapInArrow(windows, "window string, times long").repartition(parts, lead).withColumn("lead", lead)
    # One word is a window only as counted above; others count from two words on.
    single = F.array(F.struct(F.col("window").alias("ngram"), F.lit(1).alias("n")))
    grams = F.when(F.col("lead").contains(" "), leading_grams(F.col("window"), 2, max_n)).otherwise(single) if max_n > 1 else single
    each = dealt.select("lead", "times", F.explode(grams).alias("g")).where("g is not null")
    return each.groupBy("lead", "g.ngram", "g.n").agg(F.sum("times").alias("cnt"))


def gram_counts(
    segments: DataFrame,
    max_n: int = 5,
    min_words: int = 2,
    word_pattern: str = LETTER_WORD,
    leads: bool = False,
) -> DataFrame:
    """Corpus count of each gram of 1 to ``max_n`` words: ``(ngram, n, cnt)``.

    ``segments`` come from ``weft.operators.records.line_segments``.  Each
    occurrence counts once; records with fewer than ``min_words`` words add
    nothing.  With ``leads``, rows begin with the gram's first two words, ``lead``.
    """
    placed, n_words = placed_words(segments, max_n, word_pattern)
    counts = count_grams(placed.where(F.col("total") >= min_words), max_n, n_words)
    return counts if leads else counts.drop("lead")


def gram_totals(segments: DataFrame, max_n: int = 5, min_words: int = 2) -> DataFrame:
    """``(file_name, n_ngrams)``: how many grams each file's records hold, repeats included.

    A record of ``w`` words has ``w - n + 1`` grams of ``n`` words, so no gram is made.
    """
    sized = segments.select(*REC, F.size(words(F.col("text"))).alias("nw"))
    records = sized.groupBy(*REC).agg(F.sum("nw").alias("w")).where(F.col("w") >= min_words)
    grams = sum(F.greatest(F.lit(0), F.col("w") - n + 1) for n in range(1, max_n + 1))
    return records.groupBy("file_name").agg(F.sum(grams).cast("long").alias("n_ngrams"))


def record_ngrams(segments: DataFrame, max_n: int = 5, min_words: int = 2) -> DataFrame:
    """One row per gram occurrence: ``(file_name, record_no, start, n, ngram)``,
    ``start`` the 1-based word position in the record."""
    placed, _ = placed_words(segments, max_n)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, place, following in _following(batch, max_n):
                of_row = batch.select([*REC, "offset"]).take(pa.array(row))
                start = pc.add(of_row.column("offset"), pa.array(place + 1))
                yield pa.record_batch([*of_row.columns[:2], start, _joined(following)], [*REC, "start", "window"])

    long_enough = _with_following(placed.where(F.col("total") >= min_words), *REC, "offset")
    opened = long_enough.mapInArrow(windows, "file_name string, record_no long, start long, window string")
    grams = opened.select(*REC, "start", F.explode(leading_grams(F.col("window"), 1, max_n)).alias("g"))
    return grams.where("g is not null").select(
        "file_name",
        F.col("record_no").cast("int").alias("record_no"),
        F.col("start").cast("int").alias("start"),
        "g.n",
        "g.ngram",
    )


def normalize_tokens(segments: DataFrame, min_words: int = 2, word_pattern: str = LETTER_WORD) -> DataFrame:
    """One row per record with at least ``min_words`` words:
    ``(file_name, record_no, tokens)``, the record's words in order."""
    sw = segments.select(*REC, "line_no", words(F.col("text"), word_pattern).alias("words")).where(F.size("words") >= 1)
    parts = F.sort_array(F.collect_list(F.struct("line_no", "words")))
    recs = sw.groupBy(*REC).agg(F.flatten(F.transform(parts, lambda p: p["words"])).alias("tokens"))
    return recs.where(F.size("tokens") >= min_words).select(
        "file_name", F.col("record_no").cast("int").alias("record_no"), "tokens"
    )


def frequent_ngrams(counts: DataFrame, threshold: int = 20) -> DataFrame:
    """Grams counted at least ``threshold`` times (inclusive)."""
    return counts.where(F.col("cnt") >= threshold)


def next_word_counts(counts: DataFrame, keep: str = "lead") -> DataFrame:
    """``(prefix, next_word, cnt)`` for every gram of two or more words: the
    words before the last, and the last word.  Raw counts, no smoothing.  The
    column ``keep`` of the counts is kept, if they have it."""
    return counts.where(F.col("n") >= 2).select(
        *(c for c in counts.columns if c == keep),
        F.expr("substring_index(ngram, ' ', n - 1)").alias("prefix"),
        F.substring_index("ngram", " ", -1).alias("next_word"),
        F.col("cnt").cast("long").alias("cnt"),
    )


def gram_counts_as_shipped(segments: DataFrame, max_n: int = 5) -> DataFrame:
    """Gram counts exactly as the original counter produced them.

    That counter trimmed each record (characters up to U+0020), lower-cased it,
    turned every run of non ``a-z`` characters into one space and split on
    spaces.  A record whose first kept character is not a letter ``a-z`` thus
    starts with an empty word, which (a) lets a one-word record pass the
    two-word check, (b) emits one empty gram ``""``, and (c) emits the record's
    opening grams of 1 to ``max_n - 1`` words a second time.  This function
    adds those effects to the clean counts.
    """
    first_char = F.regexp_extract(F.col("text"), "^[\\x00-\\x20]*([^\\x00-\\x20])", 1)
    firsts = (
        segments.select(*REC, "line_no", first_char.alias("c"))
        .where(F.col("c") != "")
        .groupBy(*REC)
        .agg(F.min_by("c", "line_no").alias("c"))
        .where(~F.lower(F.col("c")).rlike("^[a-z]"))
        .select(*REC)
    )
    placed, n_words = placed_words(segments, max_n)
    # The opening words count again, from the first one only.
    opening = F.slice(F.concat("words", "ahead"), 1, max_n - 1)
    first, none = F.slice("words", 1, 1), F.array().cast("array<string>")
    again = lambda own, ahead: F.struct(own.alias("words"), ahead.alias("ahead"))
    extra = F.array(
        again(F.array(F.lit("")), none),
        F.when(F.lit(max_n > 1), again(first, F.slice(opening, 2, max_n))),
        F.when(F.col("total") == 1, again(first, none)),
    )
    extra = placed.where("offset = 0").join(firsts, REC, "left_semi").select(F.inline(F.array_compact(extra)))
    counts = count_grams(placed.where("total >= 2").select("words", "ahead").unionByName(extra), max_n, n_words)
    return counts.select("ngram", F.when(F.col("ngram") == "", 0).otherwise(F.col("n")).alias("n"), "cnt")
