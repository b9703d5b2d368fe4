"""Records, n-gram counts and the autocomplete model over ``article_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.functions.text import RECORD_DELIMITER, SENTENCE_CHARS, UNICODE_WORD
from weft.operators import autocomplete as ac
from weft.operators import ngrams, records
from weft.plans import jobs
from weft.plans.storage import new_run_dir, stored
from weft.queries.text import lines_of
from weft.sources.tables import read_table


def _delimited_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.line_segments(lines_of(spark, tables_dir), delimiter=RECORD_DELIMITER)


def _sentence_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.line_segments(lines_of(spark, tables_dir), pattern=SENTENCE_CHARS)


def _file_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.line_segments(lines_of(spark, tables_dir))


_DOCS = """WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM article_lines),
docs AS (SELECT file_name, string_agg(line, chr(10) ORDER BY line_no) AS text FROM lines GROUP BY file_name)"""

_RECORDS = _DOCS + """,
parts AS (SELECT file_name, string_split(text, '[.,!?;]') AS p FROM docs),
recs AS (SELECT file_name, CAST(generate_subscripts(p, 1) AS INTEGER) AS record_no, unnest(p) AS text, len(p) AS n FROM parts)"""

_TOKENS = _RECORDS + """,
toks AS (SELECT file_name, record_no, regexp_extract_all(lower(text), '[a-z]+') AS tokens FROM recs
         WHERE len(regexp_extract_all(lower(text), '[a-z]+')) >= 2)"""


def _positions_sql(max_n: int) -> str:
    """CTEs ``words(rid, pos, len, w1 .. w<max_n>)``: each word of each record
    of ``toks(tokens)`` with the words that follow it."""
    leads = ", ".join(f"lead(w, {k - 1}) OVER r AS w{k}" for k in range(2, max_n + 1))
    return f""",
recs_n AS (SELECT row_number() OVER () AS rid, tokens FROM toks),
flat AS (SELECT rid, len(tokens) AS len, unnest(tokens) AS w, generate_subscripts(tokens, 1) AS pos FROM recs_n),
words AS (SELECT rid, pos, len, w AS w1, {leads} FROM flat WINDOW r AS (PARTITION BY rid ORDER BY pos))"""


def _grams_select(max_n: int, extra: str = "") -> str:
    parts = []
    for g in range(1, max_n + 1):
        ws = ", ".join(f"w{k}" for k in range(1, g + 1))
        parts.append(
            f"SELECT {extra}concat_ws(' ', {ws}) AS ngram, CAST({g} AS INTEGER) AS n FROM words WHERE pos + {g - 1} <= len"
        )
    return "\n    UNION ALL ".join(parts)


def gram_counts_sql(tokens_cte: str, max_n: int) -> str:
    """SQL defining ``counts(ngram, n, cnt)`` over the ``toks(tokens)`` of
    ``tokens_cte``."""
    return tokens_cte + _positions_sql(max_n) + f""",
grams AS ({_grams_select(max_n)}),
counts AS (SELECT ngram, n, CAST(count(*) AS BIGINT) AS cnt FROM grams GROUP BY ngram, n)"""


def model_sql(tokens_cte: str) -> str:
    """SQL of the model (threshold 20, top 10) over the ``toks(tokens)`` of
    ``tokens_cte``."""
    return gram_counts_sql(tokens_cte, 5) + """,
pairs AS (SELECT regexp_extract(ngram, '^(.*) [^ ]+$', 1) AS prefix,
                 regexp_extract(ngram, '([^ ]+)$', 1) AS next_word, cnt
          FROM counts WHERE n >= 2 AND cnt >= 20),
ranked AS (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY cnt DESC, next_word) AS r FROM pairs)
SELECT prefix, next_word, cnt FROM ranked WHERE r <= 10"""


def delimited_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file cut into records at the literal delimiter ``[.,!?;]``."""
    return records.delimited_records(lines_of(spark, tables_dir), RECORD_DELIMITER)


DELIMITED_RECORDS_SQL = _RECORDS + """
SELECT file_name, record_no, text FROM recs WHERE NOT (record_no = n AND n > 1 AND text = '')
"""


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file cut at every sentence punctuation character."""
    return records.split_sentences(lines_of(spark, tables_dir))


SPLIT_SENTENCES_SQL = _DOCS + """,
parts AS (SELECT file_name, string_split_regex(text, '[.,!?;]') AS p FROM docs)
SELECT file_name, CAST(generate_subscripts(p, 1) AS INTEGER) AS pos, unnest(p) AS text FROM parts
"""


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case a-z words of each delimited record with at least two words."""
    return ngrams.normalize_tokens(_delimited_segments(spark, tables_dir))


NORMALIZE_TOKENS_SQL = _TOKENS + """
SELECT file_name, record_no, tokens FROM toks
"""


def record_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gram occurrence of 1 to 5 words, with its record and position."""
    return ngrams.record_ngrams(_delimited_segments(spark, tables_dir))


RECORD_NGRAMS_SQL = (
    _TOKENS
    + """,
flat AS (SELECT file_name, record_no, len(tokens) AS len, unnest(tokens) AS w, generate_subscripts(tokens, 1) AS pos FROM toks),
words AS (SELECT file_name, record_no, pos, len, w AS w1, lead(w, 1) OVER r AS w2, lead(w, 2) OVER r AS w3,
                 lead(w, 3) OVER r AS w4, lead(w, 4) OVER r AS w5
          FROM flat WINDOW r AS (PARTITION BY file_name, record_no ORDER BY pos))
SELECT file_name, record_no, start, n, ngram FROM ("""
    + _grams_select(5, "file_name, record_no, CAST(pos AS INTEGER) AS start, ")
    + ")"
)


def ngram_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The n-gram counting job, writing ``gram TAB count`` text."""
    out = new_run_dir(spark, "ngram_counts")
    return jobs.ngram_count_job(_delimited_segments(spark, tables_dir), out)


NGRAM_COUNT_JOB_SQL = gram_counts_sql(_TOKENS, 5) + """
SELECT ngram, n, cnt FROM counts
"""


def ngram_counts_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of 1- to 3-word grams where any Unicode letter forms words."""
    return ngrams.gram_counts(_delimited_segments(spark, tables_dir), max_n=3, word_pattern=UNICODE_WORD)


NGRAM_COUNTS_UNICODE_SQL = gram_counts_sql(
    _RECORDS
    + """,
toks AS (SELECT regexp_extract_all(lower(text), '\\p{L}+') AS tokens FROM recs
         WHERE len(regexp_extract_all(lower(text), '\\p{L}+')) >= 2)""",
    3,
) + """
SELECT ngram, n, cnt FROM counts
"""


def ngram_counts_as_shipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts with the original counter's quirks (double counting after a
    leading non-letter, the empty gram)."""
    return ngrams.gram_counts_as_shipped(_delimited_segments(spark, tables_dir))


def frequent_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grams of 1 to 5 words occurring at least 20 times."""
    return ngrams.frequent_ngrams(ngrams.gram_counts(_delimited_segments(spark, tables_dir)), 20)


FREQUENT_NGRAMS_SQL = gram_counts_sql(_TOKENS, 5) + """
SELECT ngram, n, cnt FROM counts WHERE cnt >= 20
"""


def next_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every phrase with each word that followed it, and the count."""
    return ngrams.next_word_counts(ngrams.gram_counts(_delimited_segments(spark, tables_dir)))


NEXT_WORD_COUNTS_SQL = gram_counts_sql(_TOKENS, 5) + """
SELECT regexp_extract(ngram, '^(.*) [^ ]+$', 1) AS prefix, regexp_extract(ngram, '([^ ]+)$', 1) AS next_word, cnt
FROM counts WHERE n >= 2
"""


def top_next_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most frequent next words of every phrase, with no threshold."""
    pairs = ngrams.next_word_counts(ngrams.gram_counts(_delimited_segments(spark, tables_dir), leads=True))
    return ac.top_next_words(pairs, 10)


TOP_NEXT_WORDS_SQL = gram_counts_sql(_TOKENS, 5) + """,
pairs AS (SELECT regexp_extract(ngram, '^(.*) [^ ]+$', 1) AS prefix,
                 regexp_extract(ngram, '([^ ]+)$', 1) AS next_word, cnt FROM counts WHERE n >= 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY prefix ORDER BY cnt DESC, next_word) AS INTEGER) AS rank FROM pairs)
SELECT prefix, next_word, cnt, rank FROM ranked WHERE rank <= 10
"""


def model_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The autocomplete model of the corpus (delimited records, threshold 20,
    top 10), stored as its readers use it several times."""
    return stored(ac.autocomplete_model(ngrams.gram_counts(_delimited_segments(spark, tables_dir))))


def autocomplete_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model job: gram counts written as text, then the model.  With no
    database settings the model is returned without being stored."""
    out = new_run_dir(spark, "autocomplete")
    return jobs.autocomplete_model_job(_delimited_segments(spark, tables_dir), out)


AUTOCOMPLETE_MODEL_JOB_SQL = model_sql(_TOKENS)


def autocomplete_model_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model with records cut at sentence punctuation."""
    return ac.autocomplete_model(ngrams.gram_counts(_sentence_segments(spark, tables_dir)))


AUTOCOMPLETE_MODEL_SENTENCES_SQL = model_sql(
    _DOCS
    + """,
parts AS (SELECT file_name, string_split_regex(text, '[.,!?;]') AS p FROM docs),
recs AS (SELECT file_name, unnest(p) AS text FROM parts),
toks AS (SELECT regexp_extract_all(lower(text), '[a-z]+') AS tokens FROM recs
         WHERE len(regexp_extract_all(lower(text), '[a-z]+')) >= 2)"""
)


def autocomplete_model_whole_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model with each whole file as one record."""
    return ac.autocomplete_model(ngrams.gram_counts(_file_segments(spark, tables_dir)))


AUTOCOMPLETE_MODEL_WHOLE_FILES_SQL = model_sql(
    _DOCS
    + """,
toks AS (SELECT regexp_extract_all(lower(text), '[a-z]+') AS tokens FROM docs
         WHERE len(regexp_extract_all(lower(text), '[a-z]+')) >= 2)"""
)


def _suggest_sql(where: str) -> str:
    return (
        "WITH model AS (" + model_sql(_TOKENS) + "),\n"
        + f"""cand AS (SELECT * FROM model WHERE {where} ORDER BY cnt DESC, prefix, next_word LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, prefix, next_word) AS INTEGER) AS pos,
       prefix, next_word, cnt, prefix || ' ' || next_word AS suggestion FROM cand"""
    )


def suggest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestions for the typed text ``Th``."""
    return ac.suggest(model_from_lines(spark, tables_dir), "Th")


SUGGEST_SQL = _suggest_sql("starts_with(prefix, 'th')")


def suggest_wildcards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestions for ``t_e%s`` with SQL LIKE wildcards."""
    return ac.suggest(model_from_lines(spark, tables_dir), "t_e%s", wildcards=True)


SUGGEST_WILDCARDS_SQL = _suggest_sql("prefix LIKE 't_e%s%'")


def autocomplete_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers every typed request from the model of the corpus."""
    model = model_from_lines(spark, tables_dir)
    requests = read_table(spark, tables_dir, "typed_queries")
    return jobs.autocomplete_lookup_job(requests, model=model)


AUTOCOMPLETE_LOOKUP_JOB_SQL = (
    "WITH model AS (" + model_sql(_TOKENS) + """),
reqs AS (SELECT query_id, lower(typed) AS t FROM typed_queries WHERE typed IS NOT NULL),
cand AS (SELECT query_id, prefix || ' ' || next_word AS suggestion, cnt,
                row_number() OVER (PARTITION BY query_id ORDER BY cnt DESC, prefix, next_word) AS pos
         FROM reqs JOIN model ON starts_with(prefix, t))
SELECT query_id, CAST(pos AS INTEGER) AS pos, suggestion, cnt FROM cand WHERE pos <= 10"""
)


def autocomplete_evaluation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much typing the suggestions could have saved in each session."""
    out = new_run_dir(spark, "autocomplete-evaluation")
    return jobs.autocomplete_evaluation_job(read_table(spark, tables_dir, "typed_queries"), model_from_lines(spark, tables_dir), out)


AUTOCOMPLETE_EVALUATION_JOB_SQL = (
    "WITH answers AS (" + AUTOCOMPLETE_LOOKUP_JOB_SQL + """),
reqs AS (SELECT session_id, query_id, lower(typed) AS t, typed_at FROM typed_queries WHERE typed IS NOT NULL),
finals AS (SELECT session_id, t AS final_text FROM reqs
           QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY typed_at DESC, query_id DESC) = 1),
judged AS (SELECT session_id, final_text, t, EXISTS (SELECT 1 FROM answers a WHERE a.query_id = r.query_id AND starts_with(a.suggestion, final_text)) AS served
           FROM reqs r JOIN finals USING (session_id))
SELECT session_id, final_text, count(*) AS n_requests, count(*) FILTER (served) AS n_served,
       CAST(greatest(0, coalesce(length(final_text) - min(length(t)) FILTER (served), 0)) AS INTEGER) AS saved_chars
FROM judged GROUP BY session_id, final_text"""
)
