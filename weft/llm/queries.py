"""The operators of this package applied to a folder of tables.

Each function takes ``(spark, tables_dir)``, runs one operator with production
settings over its whole table and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.decontaminate import contamination
from weft.llm.htmltext import extract_text
from weft.llm.language import Classifier, identify
from weft.llm.licenses import license_labels
from weft.llm.lmscore import score_documents
from weft.llm.neardup import near_duplicates
from weft.llm.negatives import hard_negatives
from weft.llm.packing import packed_documents
from weft.llm.repeats import without_repeats
from weft.llm.tokencounts import line_token_counts
from weft.llm.urlfilter import judge_urls
from weft.llm.vectors import near_equal_vectors
from weft.llm.whitening import whiten
from weft.sources.tables import read_table

# Host, path and verdict of the listed URLs.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def id_remainder(divisor: int) -> Column:
    """The CRC-32 of the document id, written as text, modulo ``divisor``: a fixed
    split of the documents into parts to learn from and to hold out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document tokenized and packed into sequences of at most 2,048 tokens."""
    return packed_documents(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_remainder(5) == 0
    return identify(docs.select("doc_id", "text"), Classifier.fit(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_ambiguous").alias("ambiguous")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_labels(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed under the listed hosts and paths."""
    rules = F.array(*(F.struct(*(F.lit(x).alias(c) for x, c in zip(r, ("host", "path", "verdict")))) for r in URL_RULES))
    return judge_urls(read_table(spark, tables_dir, "pages"), spark.range(1).select(F.inline(rules)))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in any ten-word window of a benchmark item,
    with a digest of the item ids found."""
    found = contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 0.8 similar."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur twice."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of each text, learnt from nine tenths of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_documents(docs, id_remainder(10) != 0)
    return scored.select(
        "doc_id", (id_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def near_equal_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more, and their groups."""
    return near_equal_vectors(read_table(spark, tables_dir, "embeddings"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens in each line of each document."""
    return line_token_counts(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding on the four leading principal components, at unit variance."""
    return whiten(read_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, a seventh of all labels being moved on
    by one so that some near neighbours differ in label."""
    vectors = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
