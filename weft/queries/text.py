"""Word counts, term frequencies and inverted indexes over ``article_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.operators import records, text
from weft.operators.search import search_index
from weft.plans import jobs
from weft.plans.storage import new_run_dir
from weft.sources.tables import corpus_lines, read_table


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_lines(read_table(spark, tables_dir, "article_lines"))


_LINES = "WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM article_lines)"
_TOKENS = _LINES + """,
toks AS (SELECT file_name, unnest(regexp_extract_all(line, '[^ \\t\\r\\n]+')) AS word FROM lines)"""


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per whitespace token of every distinct line, with its position."""
    return text.tokenize(lines_of(spark, tables_dir)).select("file_name", "line_no", "pos", "word")


TOKENIZE_WORDS_SQL = _LINES + """
SELECT file_name, line_no, CAST(p AS INTEGER) AS pos, toks[p] AS word
FROM (SELECT file_name, line_no, regexp_extract_all(line, '[^ \\t\\r\\n]+') AS toks FROM lines) t,
     range(1, len(toks) + 1) r(p)
"""


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-count job, writing ``word TAB count`` text to a new folder."""
    out = new_run_dir(spark, "word_count")
    return jobs.word_count_job(lines_of(spark, tables_dir), out)


WORD_COUNT_JOB_SQL = _TOKENS + """
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM toks GROUP BY word
"""


def word_count_lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts after lower-casing each token."""
    return text.word_count(lines_of(spark, tables_dir), lowercase=True)


WORD_COUNT_LOWERCASE_SQL = _LINES + """,
toks AS (SELECT unnest(regexp_extract_all(lower(line), '[^ \\t\\r\\n]+')) AS word FROM lines)
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM toks GROUP BY word
"""


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent case-sensitive tokens."""
    return text.top_words(text.word_count(lines_of(spark, tables_dir)), 100)


TOP_WORDS_SQL = _TOKENS + """,
wc AS (SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM toks GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM wc ORDER BY cnt DESC, word LIMIT 100
"""


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent tokens with their counts as estimates."""
    return text.approx_top_words(lines_of(spark, tables_dir), 100)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tokens per file and for the whole corpus."""
    return text.vocabulary_size(lines_of(spark, tables_dir))


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each lower-cased token in each file."""
    return text.term_frequencies(lines_of(spark, tables_dir))


_TF = _LINES + """,
tf AS (SELECT term, doc_id, CAST(count(*) AS BIGINT) AS tf FROM
  (SELECT file_name AS doc_id, unnest(regexp_extract_all(lower(line), '[^ \\t\\r\\n]+')) AS term FROM lines)
  GROUP BY term, doc_id)"""

TERM_FREQUENCIES_SQL = _TF + """
SELECT term, doc_id, tf FROM tf
"""


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term with its files and term frequencies, most frequent first."""
    return text.inverted_index(text.term_frequencies(lines_of(spark, tables_dir)))


INVERTED_INDEX_SQL = _TF + """
SELECT term, list({'doc_id': doc_id, 'tf': tf} ORDER BY tf DESC, doc_id) AS postings
FROM tf GROUP BY term
"""


def inverted_index_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inverted index keeping the 100 most frequent files per term."""
    return text.inverted_index_capped(text.term_frequencies(lines_of(spark, tables_dir)), 100)


INVERTED_INDEX_CAPPED_SQL = _TF + """
SELECT term, CAST(count(*) AS BIGINT) AS n_docs,
       list({'doc_id': doc_id, 'tf': tf} ORDER BY tf DESC, doc_id)[1:100] AS postings
FROM tf GROUP BY term
"""


def inverted_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inverted-index job, writing ``term TAB file->file`` text."""
    out = new_run_dir(spark, "inverted_index")
    return jobs.inverted_index_job(lines_of(spark, tables_dir), out)


INVERTED_INDEX_JOB_SQL = _TF + """
SELECT term, string_agg(doc_id, '->' ORDER BY tf DESC, doc_id) AS postings FROM tf GROUP BY term
"""


def whole_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file reassembled as one text."""
    return records.whole_documents(lines_of(spark, tables_dir))


WHOLE_DOCUMENTS_SQL = _LINES + """
SELECT file_name, string_agg(line, chr(10) ORDER BY line_no) AS text, CAST(count(*) AS BIGINT) AS n_lines
FROM lines GROUP BY file_name
"""


def inverted_index_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files that hold all words of each typed query, best match first."""
    tf = text.term_frequencies(lines_of(spark, tables_dir))
    return search_index(tf, read_table(spark, tables_dir, "typed_queries"))


# A capital sigma that ends a word becomes the final form, which DuckDB's lower() leaves out.
INVERTED_INDEX_LOOKUP_SQL = _TF + """,
asked AS (
  SELECT DISTINCT list_sort(list_distinct(regexp_extract_all(
    lower(regexp_replace(typed, '(\\p{L})Σ(\\P{L}|$)', '\\1ς\\2', 'g')), '[^ \\t\\r\\n]+'))) AS words
  FROM typed_queries WHERE typed IS NOT NULL),
terms AS (SELECT array_to_string(words, ' ') AS query, len(words) AS n, unnest(words) AS term FROM asked),
hits AS (
  SELECT query, doc_id, CAST(sum(tf) AS BIGINT) AS score FROM terms JOIN tf USING (term)
  GROUP BY query, n, doc_id HAVING count(*) = n)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id) AS INTEGER) AS pos, doc_id, score
FROM hits
"""


def document_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 words that are frequent in a corpus file and rare in the others."""
    return text.document_keywords(text.term_frequencies(lines_of(spark, tables_dir)))


DOCUMENT_KEYWORDS_JOB_SQL = _LINES + """,
toks AS (SELECT file_name AS doc_id, unnest(regexp_extract_all(lower(line), '[^ \\t\\r\\n]+')) AS term FROM lines),
tf AS (SELECT doc_id, term, count(*) AS tf FROM toks GROUP BY ALL),
scored AS (SELECT doc_id, term, tf, tf * ln((SELECT count(DISTINCT doc_id) FROM tf) / count(*) OVER (PARTITION BY term)) AS score FROM tf),
ranked AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 8) DESC, term) AS pos FROM scored)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, term, tf, score FROM ranked WHERE pos <= 10
"""
