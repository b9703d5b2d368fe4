"""Prepares a document collection for training a language model.

The stages run in this order, each on all rows the one before it kept:

1. ``language``: drops texts without a recognisable language.
2. ``near duplicates``: keeps one document of each group of similar ones.
3. ``repeated passages``: cuts passages that occur more than once out of the texts.
4. ``benchmark``: drops documents that hold passages of benchmark items.
5. ``packing``: lays the tokenized documents out in sequences of fixed length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.decontaminate import contamination
from weft.llm.language import UNKNOWN, Classifier, identify
from weft.llm.neardup import near_duplicates
from weft.llm.packing import packed_documents
from weft.llm.repeats import without_repeats
from weft.llm.storage import saved
from weft.sources.tables import read_table


def _others(docs: DataFrame) -> dict[str, str]:
    return {c: f"rest.c{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}


def _packed(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, rest)`` with all other columns in ``rest``, out of reach of the
    names that an operator gives its results."""
    rest = [F.col(f"`{c}`").alias(name.removeprefix("rest.")) for c, name in _others(docs).items()]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("row"), *rest).alias("rest"))


def _unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` for the rows of ``found``."""
    return found.select(*(F.col(_others(docs).get(c, c)).alias(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language; the languages are learnt from ``lang``."""
    found = identify(_packed(docs), Classifier.fit(docs))
    return _unpacked(found.where(F.col("lang_pred") != UNKNOWN), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the near copies of one with a smaller id.

    Of rows that repeat a document id, or a text without an id, one is kept: the next
    stage would take them for copies of each other and cut all of their text.
    """
    same = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.sha2(F.coalesce("text", F.lit("")), 256)))
    marked = _packed(docs).withColumn("same", same)
    repeated = saved(marked.groupBy("same").agg(F.count("*").alias("n")).where("n > 1").select("same"), "repeated-rows")
    first = F.min(F.struct("text", "doc_id", "rest")).alias("row")
    one_each = marked.join(repeated, "same", "left_semi").groupBy("same").agg(first).select("row.doc_id", "row.text", "row.rest")
    rows = marked.join(repeated, "same", "left_anti").drop("same").unionByName(one_each)
    copies = near_duplicates(rows).where(~F.col("kept")).select("doc_id")
    return _unpacked(rows.join(copies, "doc_id", "left_anti"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their texts without passages that occur more than once."""
    # A cut can leave part of a character, which is marked as such.
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    left = _unpacked(without_repeats(_packed(docs)).withColumn("text", text), docs)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten-word window with the benchmark items in ``sf_dir``."""
    # Rows without an id are judged too, so rows are told apart by id and text.
    rows = _packed(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    texts = rows.select(F.col("row").alias("doc_id"), "text")
    hit = contamination(texts, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0").select(F.col("doc_id").alias("row"))
    return _unpacked(rows.join(hit, "row", "left_anti"), docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir`` and returns the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
