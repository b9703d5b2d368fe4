"""Records made of corpus lines: whole files, records cut at a literal
delimiter, and sentence pieces.

A file's text is its distinct lines in ``line_no`` order joined by line feeds.
Records are cut from that text, so a record may span many lines, and the
largest file may be one record.  The cutting is computed per line without
building file texts: each line is split into pieces at the delimiter, and the
record number of a piece is one plus the number of delimiters before it in the
file, from a blocked running sum over the lines
(``weft.plans.prefix.running_offsets``).  The result is a table of *segments*:
``(file_name, record_no, line_no, piece, text)``, one per piece of a line, which
is what the n-gram counting consumes.  Only the operators that must return a
record's text (``whole_documents``, ``delimited_records``, ``split_sentences``)
gather a record's segments into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.text import SENTENCE_CHARS, literal_regex
from weft.plans.prefix import running_offsets


def line_segments(
    lines: DataFrame, delimiter: str | None = None, pattern: str | None = None
) -> DataFrame:
    """Segments ``(file_name, record_no, line_no, line_block, piece, text,
    n_records)`` of the records of each file.

    ``delimiter`` cuts at a literal string, ``pattern`` at each match of a
    regular expression; with neither, each file is one record and each line
    one segment.  ``n_records`` is the number of records of the file.
    ``lines`` are ``corpus_lines`` rows (with their ``line_block``).
    """
    if delimiter is None and pattern is None:
        return lines.select(
            "file_name",
            F.lit(1).cast("long").alias("record_no"),
            "line_no",
            "line_block",
            F.lit(0).alias("piece"),
            F.col("line").alias("text"),
            F.lit(1).cast("long").alias("n_records"),
        )
    regex = pattern if pattern is not None else literal_regex(delimiter)
    d = lines.select(
        "file_name", "line_no", "line_block", F.split(F.col("line"), regex, -1).alias("pieces")
    ).withColumn("n_cuts", F.size("pieces") - 1)
    d = running_offsets(
        d,
        ["file_name"],
        "line_no",
        "n_cuts",
        offset_col="cuts_before",
        total_col="cuts_total",
        block_col="line_block",
    )
    seg = d.select(
        "file_name",
        "line_no",
        "line_block",
        "cuts_before",
        "cuts_total",
        F.posexplode("pieces").alias("piece", "text"),
    )
    return seg.select(
        "file_name",
        (F.col("cuts_before") + F.col("piece") + 1).alias("record_no"),
        "line_no",
        "line_block",
        "piece",
        "text",
        (F.col("cuts_total") + 1).alias("n_records"),
    )


def _assemble(segments: DataFrame) -> DataFrame:
    """One row per record: its segments' texts in line order joined by line feeds."""
    parts = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    return segments.groupBy("file_name", "record_no", "n_records").agg(
        F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text")
    )


def whole_documents(lines: DataFrame) -> DataFrame:
    """Each file as one row ``(file_name, text, n_lines)``: its lines in
    ascending ``line_no`` joined by one line feed, kept exactly."""
    parts = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    return lines.groupBy("file_name").agg(
        F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("text"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def delimited_records(lines: DataFrame, delimiter: str) -> DataFrame:
    """``(file_name, record_no, text)``: each file's text cut at every
    occurrence of the literal ``delimiter``, which is removed.

    Pieces are kept exactly, line feeds included; an empty final piece after a
    trailing delimiter gives no row, other empty pieces are kept; a file without the delimiter is one record.
    """
    recs = _assemble(line_segments(lines, delimiter=delimiter))
    trailing_empty = (F.col("record_no") == F.col("n_records")) & (F.col("n_records") > 1) & (F.col("text") == "")
    return recs.where(~trailing_empty).select(
        "file_name", F.col("record_no").cast("int").alias("record_no"), "text"
    )


def split_sentences(lines: DataFrame, pattern: str = SENTENCE_CHARS) -> DataFrame:
    """``(file_name, pos, text)``: each file's text cut at every single
    character matching ``pattern`` (by default any of ``. , ! ? ;``), the
    character dropped; empty pieces are kept."""
    recs = _assemble(line_segments(lines, pattern=pattern))
    return recs.select("file_name", F.col("record_no").cast("int").alias("pos"), "text")
