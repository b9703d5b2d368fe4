"""Structured Streaming queries that keep stored tables current.

Each query reads arriving rows from a folder of Parquet files, keeps its
running aggregate in Spark's state store, and after every micro-batch upserts
the changed rows into a stored table (``weft.streaming.tables``).  Progress
lives in the query's checkpoint folder: a stopped query started again on the
same checkpoint continues with the files it has not processed, and a retried
micro-batch rewrites its own batch of the table, so no row is lost or counted
twice.

Counts of n-grams have no running state, as most grams are rare: each micro-batch stores
the counts of its own new lines, and reading the table adds them up.

Lines are identified by ``(file_name, line_no)``; a line delivered again, in
the same or a later micro-batch, is dropped by a streaming de-duplication
whose state holds one key per distinct line (use the RocksDB state store for
large corpora).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.functions.text import LETTER_WORD, whitespace_tokens, words
from weft.operators.ngrams import count_grams, next_word_counts
from weft.plans.storage import stored

LETTERS_IN_WORD = 6  # about, with the space after it
LINE_SCHEMA = "file_name string, line_no bigint, line string"
RATING_SCHEMA = (
    "user_id bigint, item_id bigint, rating double, rated_at timestamp, loaded_at timestamp"
)
REQUEST_SCHEMA = (
    "query_id bigint, session_id bigint, typed string, typed_at timestamp, received_at timestamp"
)

WORD_COUNT_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())]
)
GRAM_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("ngram", T.StringType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("cnt", T.LongType()),
    ]
)
MODEL_SCHEMA = T.StructType(
    [
        T.StructField("prefix", T.StringType()),
        T.StructField("next_word", T.StringType()),
        T.StructField("cnt", T.LongType()),
    ]
)
USER_MEAN_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("rating_sum", T.DoubleType()),
        T.StructField("n_ratings", T.LongType()),
    ]
)


def parquet_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of the Parquet files arriving under ``path``, oldest files first."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each ``(file_name, line_no)`` line once, however often delivered."""
    return lines.dropDuplicates(["file_name", "line_no"])


def word_counts(lines: DataFrame) -> DataFrame:
    """Running ``(word, cnt)`` of the case-sensitive whitespace tokens of the
    distinct lines."""
    toks = distinct_lines(lines).select(F.explode(whitespace_tokens(F.col("line"))).alias("word"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def gram_counts(lines: DataFrame, max_n: int = 5, min_words: int = 2) -> DataFrame:
    """``(ngram, n, cnt)`` of a batch of lines with each distinct line one record: lower
    case ``a-z`` words, records under ``min_words`` words dropped, grams of 1
    to ``max_n`` words."""
    texts = stored(distinct_lines(lines).select("line"))
    letters = texts.agg(F.sum(F.length("line"))).first()[0] or 0
    records = texts.select(words(F.col("line"), LETTER_WORD).alias("words"), F.array().cast("array<string>").alias("ahead"))
    return count_grams(records.where(F.size("words") >= min_words), max_n, letters // LETTERS_IN_WORD).drop("lead")


def user_rating_sums(ratings: DataFrame) -> DataFrame:
    """Running ``(user_id, rating_sum, n_ratings)`` over rows with a rating."""
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings"))
    )
