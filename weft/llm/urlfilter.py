"""Judges URLs against listed ones with a blocked Bloom filter and an exact join.

A listed entry is a canonical URL: a host and a path prefix; it covers its host, all
subdomains and every path that starts with its path.  Each URL asks for the host
suffixes under which it could be listed.  A blocked Bloom filter answers most of them
with a certain no; the rest goes to a hash join with the entries, which removes the
filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BLOCKS = 1 << 14
BITS_PER_KEY = 4

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased;
    empty for null and for text without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: str) -> Column:
    """From the host's end up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str) -> Column:
    at = F.instr(F.col(url), "://")
    return F.coalesce(F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))), F.lit(""))


def _block(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS))


def _bits(key: str) -> Column:
    """One 64-bit block with the key's bits set."""
    bits = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(F.col(key), F.lit(i)), F.lit(64))))
    return bits


def bloom_filter(keys: DataFrame, key: str) -> DataFrame:
    """The filter's non-empty blocks ``(block, bits)``: at most ``FILTER_BLOCKS`` rows for
    any number of keys."""
    return keys.select(_block(key).alias("block"), _bits(key).alias("_bits")).groupBy("block").agg(F.bit_or("_bits").alias("bits"))


def judge_urls(pages: DataFrame, entries: DataFrame, default: str = "allow") -> DataFrame:
    """The longest entry that covers each page's URL.

    ``pages`` has ``page_id, url``; ``entries`` has ``host, path, verdict``.  Returns every
    row of ``pages`` as ``(page_id, host, path, rule, verdict)``; ``rule`` is the entry's
    host and path, or null with the ``default`` verdict when none fits.  Rows without a
    URL have an empty host and path.  Of equal entries with different verdicts the
    alphabetically last holds; entries without a host or path are ignored.
    """
    entries = entries.where("host is not null and path is not null").select(
        F.col("host").alias("suffix"), F.col("path").alias("_prefix"), F.col("verdict").alias("_verdict")
    )
    depth = entries.agg(F.max(F.size(F.split("suffix", "[.]")))).first()[0] or 0
    urls = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    suffixes = F.array_distinct(F.array(*(F.substring_index("host", ".", -i) for i in range(1, depth + 1))))
    possible = (
        urls.select("page_id", "host", "path", F.explode(suffixes.cast("array<string>")).alias("suffix"))
        .withColumn("block", _block("suffix"))
        .join(F.broadcast(bloom_filter(entries, "suffix")), "block")
        .where(F.col("bits").bitwiseAND(_bits("suffix")) == _bits("suffix"))
    )
    rule = F.concat("suffix", "_prefix")
    best = (
        possible.join(entries, "suffix")
        .where(F.col("path").startswith(F.col("_prefix")))
        .groupBy("page_id", "host", "path")
        .agg(F.max(F.struct(F.length(rule).alias("n"), rule.alias("rule"), F.col("_verdict").alias("verdict"))).alias("best"))
        .select(F.col("page_id").alias("_id"), F.col("host").alias("_host"), F.col("path").alias("_path"), "best")
    )
    same = F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path"))
    return urls.join(best, same, "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
