"""Tokenization and string expressions.

The three text programs use three tokenizations:

* whitespace tokens: maximal runs of characters other than space, tab, CR and
  LF, kept exactly (case, punctuation, any script);
* letter words: the lower-cased text cut into maximal runs of ``a-z`` (every
  other character separates words);
* Unicode words: maximal runs of Unicode letters of the lower-cased text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that separates tokens: space, tab, carriage return, line feed.
WHITESPACE_TOKEN = "[^ \\t\\r\\n]+"
# Letters of the n-gram model: only a to z.
LETTER_WORD = "[a-z]+"
# Any Unicode letter (general category L).
UNICODE_WORD = "\\p{L}+"
# The record delimiter of the n-gram job, matched as a literal string.
RECORD_DELIMITER = "[.,!?;]"
# Sentence punctuation: each of these characters ends a sentence piece.
SENTENCE_CHARS = "[.,!?;]"


def whitespace_tokens(text: Column) -> Column:
    """Array of the whitespace tokens of ``text`` (null text gives null)."""
    return F.regexp_extract_all(text, F.lit(WHITESPACE_TOKEN), 0)


def words(text: Column, pattern: str = LETTER_WORD) -> Column:
    """Array of the words of the lower-cased ``text`` matching ``pattern``."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def literal_regex(s: str) -> str:
    """A Java regular expression that matches ``s`` literally."""
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def like_regex(pattern: str) -> str:
    """A Java regular expression equal to SQL ``LIKE pattern`` with no escape
    character: ``%`` matches any run of characters, ``_`` exactly one."""
    parts = []
    for ch in pattern:
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        else:
            parts.append(literal_regex(ch))
    return "(?s)^" + "".join(parts) + "$"
