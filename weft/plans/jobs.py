"""Whole batch jobs: the operators chained with the intermediate and final
outputs the original programs wrote.  Output folders are arguments and are
never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.operators import text
from weft.sources.sinks import write_keyed


def word_count_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Counts case-sensitive whitespace tokens of ``lines`` and writes
    ``word TAB count`` text files ordered by word to ``out_dir`` (which must not
    exist).  Returns the counts as read back from ``out_dir``."""
    counts = text.word_count(lines)
    write_keyed(counts, out_dir, ["word"], ["cnt"])
    from weft.sources.files import read_keyed

    return read_keyed(
        lines.sparkSession, out_dir, ["word"], ["cnt"], types={"cnt": "long"}
    )


def inverted_index_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Builds the inverted index of ``lines`` and writes ``term TAB
    file->file`` text ordered by term to ``out_dir``; returns the text form."""
    index = text.postings_text(text.inverted_index(text.term_frequencies(lines)))
    write_keyed(index, out_dir, ["term"], ["postings"])
    from weft.sources.files import read_keyed

    return read_keyed(lines.sparkSession, out_dir, ["term"], ["postings"])


def ngram_count_job(segments: DataFrame, out_dir: str, max_n: int = 5) -> DataFrame:
    """Counts grams of 1 to ``max_n`` words of the record ``segments`` and
    writes ``gram TAB count`` text to ``out_dir``, gzipped and with each file in gram
    order; returns the counts read back (with ``n``, the gram's number of words)."""
    from pyspark.sql import functions as F

    from weft.operators.ngrams import gram_counts
    from weft.sources.files import read_keyed

    counts = gram_counts(segments, max_n=max_n)
    # Most grams are rare, so the counts are as large as the corpus and stay where they were made.
    write_keyed(counts.sortWithinPartitions("ngram"), out_dir, ["ngram"], ["cnt"], order=False, compression="gzip")
    back = read_keyed(segments.sparkSession, out_dir, ["ngram"], ["cnt"], types={"cnt": "long"})
    return back.select(
        "ngram", F.size(F.split("ngram", " ")).cast("int").alias("n"), "cnt"
    )


def autocomplete_model_job(
    segments: DataFrame,
    counts_dir: str,
    jdbc_url: str | None = None,
    table: str = "output",
    properties: dict | None = None,
    max_n: int = 5,
    threshold: int = 20,
    k: int = 10,
) -> DataFrame:
    """The two-stage model job: gram counts written to ``counts_dir``, then the
    model (grams of two or more words counted at least ``threshold`` times, top
    ``k`` next words per phrase).  With ``jdbc_url`` the model is appended to
    the database ``table`` as ``Starting_words, Following_word, Count``."""
    from weft.operators.autocomplete import autocomplete_model
    from weft.sources.sinks import write_model_jdbc

    counts = ngram_count_job(segments, counts_dir, max_n=max_n)
    model = autocomplete_model(counts, threshold=threshold, k=k)
    if jdbc_url is not None:
        write_model_jdbc(model, jdbc_url, table, properties)
    return model


def autocomplete_lookup_job(
    requests: DataFrame,
    model: DataFrame | None = None,
    jdbc_url: str | None = None,
    table: str = "output",
    properties: dict | None = None,
    limit: int = 10,
) -> DataFrame:
    """Answers every request ``(query_id, typed)`` with the ``limit`` most
    frequent model rows whose phrase starts with the lower-cased typed text.
    The model is read back from the database ``table`` when ``jdbc_url`` is
    given, else taken from ``model``."""
    from weft.operators.autocomplete import look_up, typed_texts
    from weft.plans.skew import salted_join
    from weft.sources.sinks import read_model_jdbc

    if jdbc_url is not None:
        model = read_model_jdbc(requests.sparkSession, jdbc_url, table, properties)
    if model is None:
        raise ValueError("give a model or the database settings to read it from")
    typed = typed_texts(requests).select("query_id", "lead")
    answers = look_up(model, typed.select("lead").distinct(), limit)
    return salted_join(typed, answers, "lead").select("query_id", "pos", "suggestion", "cnt")


def autocomplete_evaluation_job(requests: DataFrame, model: DataFrame, out_dir: str, limit: int = 10) -> DataFrame:
    """Measures how much typing the suggestions of ``model`` could have saved.

    Writes each session's figures (``weft.operators.autocomplete.session_savings``) to
    ``<out_dir>/sessions`` and, as one JSON line in ``<out_dir>/report``, the share of sessions
    with saved characters and the share of all characters saved.  Returns the sessions.
    """
    from pyspark.sql import functions as F

    from weft.operators.autocomplete import look_up, session_savings, typed_texts
    from weft.plans.storage import save_and_reload

    answers = look_up(model, typed_texts(requests).select("lead").distinct(), limit)
    sessions = save_and_reload(session_savings(requests, answers), f"{out_dir}/sessions")
    report = sessions.agg(
        F.avg((F.col("saved_chars") > 0).cast("int")).alias("sessions_with_savings"),
        F.try_divide(F.sum("saved_chars"), F.sum(F.length("final_text"))).alias("characters_saved"),
    )
    report.coalesce(1).write.json(f"{out_dir}/report", ignoreNullFields=False)
    return sessions


def matvec_job(a: DataFrame, x: DataFrame, out_dir: str) -> DataFrame:
    """The two-stage matrix-vector job: product terms written as
    ``row,col,value`` text to ``<out_dir>/terms``, then ``y = A x`` written as
    ``idx,value`` text to ``<out_dir>/result``.  The result is read back with
    the strict vector reader, which fails on a malformed line."""
    from weft.operators.linalg import matvec_terms
    from weft.sources.files import read_matrix, read_vector
    from weft.sources.sinks import write_cells_csv

    spark = a.sparkSession
    write_cells_csv(matvec_terms(a, x), f"{out_dir}/terms", ["row", "col", "value"])
    terms = read_matrix(spark, f"{out_dir}/terms")
    from pyspark.sql import functions as F

    y = terms.groupBy(F.col("row").alias("idx")).agg(F.sum("value").alias("value"))
    write_cells_csv(y, f"{out_dir}/result", ["idx", "value"])
    return read_vector(spark, f"{out_dir}/result")


def matmul_job(a: DataFrame, b: DataFrame, out_dir: str) -> DataFrame:
    """The two-stage matrix-matrix job: every product term written to
    ``<out_dir>/terms`` (``row,k,col,value``), then the sums written as
    ``row,col,value`` text to ``<out_dir>/result`` and read back."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from weft.operators.linalg import matmul_terms
    from weft.sources.files import read_matrix
    from weft.sources.sinks import write_cells_csv

    spark = a.sparkSession
    write_cells_csv(matmul_terms(a, b), f"{out_dir}/terms", ["row", "k", "col", "value"])
    schema = T.StructType(
        [T.StructField(c, T.LongType()) for c in ("row", "k", "col")]
        + [T.StructField("value", T.DoubleType())]
    )
    terms = spark.read.csv(f"{out_dir}/terms", schema=schema, mode="FAILFAST")
    c = terms.groupBy("row", "col").agg(F.sum("value").alias("value"))
    write_cells_csv(c, f"{out_dir}/result", ["row", "col", "value"])
    return read_matrix(spark, f"{out_dir}/result")


def pagerank_export_job(edges: DataFrame, ranks: DataFrame, csv_dir: str, json_dir: str) -> DataFrame:
    """The graph export: each edge ``(src, dst)`` with its target's rank written
    as CSV (header ``source,target,value``) to ``csv_dir``, then that CSV read
    back and written as node-link JSON (``nodes`` with ``id, group = id mod 3``
    and ``links``) under ``json_dir``.  Returns the links read back."""
    from weft.operators.graph import graph_nodes, ranked_links
    from weft.sources.sinks import read_links_csv, write_links_csv, write_node_link_json

    write_links_csv(ranked_links(edges, ranks), csv_dir)
    back = read_links_csv(edges.sparkSession, csv_dir)
    nodes = graph_nodes(back).withColumnRenamed("node_group", "group")
    write_node_link_json(nodes, back, json_dir)
    return back


def recommender_job(ratings: DataFrame, out_dir: str) -> DataFrame:
    """The staged recommender over rating rows ``(user_id, item_id, rating)``.

    Writes under ``out_dir``: ``histories``, ``cooccurrence``, ``weights`` and
    ``means`` as Parquet (each later stage reads the stored earlier one, so a
    lost executor never recomputes the chain), then ``predictions`` as
    ``user:item TAB score`` text, gzipped as there is a line for every user and
    title.  Returns the predictions read back as ``(user_id, item_id, score)``.
    """
    from pyspark.sql import functions as F

    from weft.operators import recommend as rec
    from weft.plans.storage import save_and_reload
    from weft.sources.files import read_keyed

    save_and_reload(rec.user_histories(ratings), f"{out_dir}/histories")
    cooc = save_and_reload(rec.cooccurrence(ratings), f"{out_dir}/cooccurrence")
    weights = save_and_reload(rec.item_weights(cooc), f"{out_dir}/weights")
    means = save_and_reload(rec.user_means(ratings), f"{out_dir}/means")
    scored = rec.scores(ratings, weights=weights, means=means)
    write_keyed(scored, f"{out_dir}/predictions", ["user_id", "item_id"], ["score"], order=False, compression="gzip")
    back = read_keyed(
        ratings.sparkSession, f"{out_dir}/predictions", ["user_id", "item_id"], ["score"], key_sep=":"
    )
    return back.select(
        F.col("user_id").cast("long"), F.col("item_id").cast("long"), F.col("score").cast("double")
    )


def text_folder_job(spark: SparkSession, in_dir: str, out_dir: str, name_column: str | None = None) -> DataFrame:
    """Word count, inverted index and gram count of one folder of text files.

    Writes under ``out_dir``: ``words`` (``word TAB count``), ``index`` (``term TAB
    file->file``) and ``grams`` (``gram TAB count``, 1 to 5 words).  Returns each file's
    totals ``(file_name, n_words, n_terms, n_ngrams)``: tokens, distinct lower-cased
    tokens and gram occurrences.  Files without words have zeros.  ``name_column`` is as
    in ``weft.sources.files.read_corpus``.
    """
    from pyspark.sql import functions as F

    from weft.functions.text import RECORD_DELIMITER
    from weft.operators.ngrams import gram_totals
    from weft.operators.records import line_segments
    from weft.plans.storage import stored
    from weft.sources.files import read_corpus

    # Read once: opening many small files costs more than their text.
    lines = stored(read_corpus(spark, in_dir, name_column))
    word_count_job(lines, f"{out_dir}/words")
    tf = stored(text.term_frequencies(lines))
    write_keyed(text.postings_text(text.inverted_index(tf)), f"{out_dir}/index", ["term"], ["postings"])
    segments = line_segments(lines.repartition("file_name", "line_block"), delimiter=RECORD_DELIMITER)
    ngram_count_job(segments, f"{out_dir}/grams")
    files = lines.select("file_name").distinct()
    terms = tf.groupBy(F.col("doc_id").alias("file_name")).agg(F.sum("tf").alias("n_words"), F.count("*").alias("n_terms"))
    totals = files.join(terms, "file_name", "left").join(gram_totals(segments), "file_name", "left")
    return totals.select("file_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_words", "n_terms", "n_ngrams")))


def rating_files_job(spark: SparkSession, in_dir: str, out_dir: str, strict: bool = False) -> DataFrame:
    """Trains the recommender from a folder of ``user,item,rating`` text.

    Malformed lines are written unchanged to ``<out_dir>/quarantine`` and used nowhere else;
    with ``strict``, the first one found fails the job instead.  Writes ``weights`` and
    ``means`` of the valid lines as Parquet.  Returns what was loaded for each title,
    ``(item_id, n_ratings, mean_rating, n_rejected)``; malformed lines whose title can't be
    read are counted under a null id.
    """
    from pyspark.sql import functions as F

    from weft.operators import recommend as rec
    from weft.plans.storage import stored
    from weft.sources.files import read_rating_lines

    lines = stored(read_rating_lines(spark, in_dir))
    malformed = lines.where(~F.col("valid")).select("line")
    if strict:
        first = malformed.first()
        if first:
            raise ValueError(f"malformed rating line: {first.line}")
    malformed.write.mode("errorifexists").text(f"{out_dir}/quarantine")
    valid = lines.where("valid").select("user_id", "item_id", "rating")
    rec.item_weights(stored(rec.cooccurrence(valid))).write.parquet(f"{out_dir}/weights")
    rec.user_means(valid).write.parquet(f"{out_dir}/means")
    return lines.groupBy("item_id").agg(
        F.count_if("valid").alias("n_ratings"),
        F.avg(F.when(F.col("valid"), F.col("rating"))).alias("mean_rating"),
        F.count_if(~F.col("valid")).alias("n_rejected"),
    )


def page_graph_document_job(
    spark: SparkSession,
    links_dir: str,
    ranks_dir: str,
    out_dir: str,
    center: int,
    radius: int = 1000,
    iterations: int = 30,
    beta: float = 0.15,
) -> DataFrame:
    """Ranks a link graph and delivers the surroundings of one page for a viewer.

    Reads ``page TAB target,target`` text from ``links_dir`` and starting ranks, ``page TAB
    rank``, from ``ranks_dir``.  Links with an end within ``radius`` of the id ``center`` are
    written, with the final ranks of their targets, as one JSON object to
    ``<out_dir>/document``; every step's ranks are saved under ``<out_dir>/ranks``.
    Returns the document as read back: one row ``(nodes, links)``.
    """
    from weft.operators import graph
    from weft.sources.files import read_adjacency, read_keyed
    from weft.sources.sinks import read_graph_document, write_graph_document

    edges = graph.parse_adjacency(read_adjacency(spark, links_dir))
    start = read_keyed(spark, ranks_dir, ["node"], ["rank"], types={"node": "long", "rank": "double"})
    ranks = graph.pagerank(graph.transition_matrix(edges), start, iterations, beta, state_dir=f"{out_dir}/ranks")
    near = graph.id_range_subgraph(edges.toDF("source", "target"), center, radius).toDF("src", "dst")
    write_graph_document(graph.node_link_document(graph.ranked_links(near, ranks)), f"{out_dir}/document")
    return read_graph_document(spark, f"{out_dir}/document")


def recommender_evaluation_job(ratings: DataFrame, out_dir: str) -> DataFrame:
    """Tests the recommender on ratings held out from it.

    Each user's latest title is held out with all of the user's rows for it; the model is
    trained on the remaining rows of ``ratings`` ``(user_id, item_id, rating, loaded_at)``.
    Users without any remaining row are not tested.  Writes each tested user's title, actual
    rating and predictions to ``out_dir``.  Returns the errors of both predictors, the item
    weights and the user's mean: ``(predictor, n_tested, rmse, mae)``.
    """
    from pyspark.sql import functions as F

    from weft.operators import recommend as rec
    from weft.plans.storage import save_and_reload, stored

    latest = stored(rec.latest_titles(ratings))
    held_out = ratings.join(latest, ["user_id", "item_id"]).groupBy("user_id", "item_id").agg(F.avg("rating").alias("actual"))
    training = stored(ratings.join(latest, ["user_id", "item_id"], "left_anti").select("user_id", "item_id", "rating"))
    means = stored(rec.user_means(training))
    weights = stored(rec.item_weights(rec.cooccurrence(training)))
    tested = save_and_reload(rec.predict_pairs(held_out, rec.rated_titles(training), means, weights), out_dir)
    both = F.inline(
        F.array(
            *(F.struct(F.lit(name).alias("predictor"), (F.col(c) - F.col("actual")).alias("error"))
              for name, c in (("item_weights", "score"), ("user_mean", "mean_rating")))
        )
    )
    return tested.select(both).groupBy("predictor").agg(
        F.count("error").alias("n_tested"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg(F.abs("error")).alias("mae")
    )
