"""Tokenizers and the text normalizer, as built-in Spark column expressions.

Two tokenizers exist:

* whitespace tokens: maximal runs of characters other than the five separators
  space, tab, line feed, carriage return and form feed. Case and punctuation stay;
  vertical tab, no-break space, ideographic space and zero-width space stay inside
  tokens. A token is never empty.
* normalized tokens: the line is lower-cased with the full, locale-independent
  Unicode mapping, ASCII apostrophes (U+0027) are deleted, each run of characters
  other than ASCII letters, digits and underscore becomes one space, the ends are
  trimmed and the result is split at spaces. A line without any word character
  yields exactly one empty token, which is a real key.

All of them compile to JVM expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that separate whitespace tokens: space, tab, LF, CR, form feed.
WHITESPACE = " \t\n\r\f"
# A whitespace token: a maximal run of anything but those five characters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
# What normalization turns into a single space: anything but ASCII letters, digits, '_'.
NON_WORD_PATTERN = r"[^a-z0-9_]+"
WORD_PATTERN = r"[a-z0-9_]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(c: str | Column) -> Column:
    """array<string> of the whitespace tokens of ``c``; empty for null or blank text."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def token_count(c: str | Column) -> Column:
    """Number of whitespace tokens in ``c`` (0 for null)."""
    return F.size(whitespace_tokens(c))


def _folded(c: str | Column) -> Column:
    return F.translate(F.lower(_col(c)), "'", "")


def normalize(c: str | Column) -> Column:
    """The normalized form of one line: lower case, no U+0027, single inner spaces.

    Lower-casing comes first, so characters such as the Kelvin sign fold into ASCII
    before the non-word runs are replaced. Spark's ``lower`` uses the root locale.
    """
    return F.trim(F.regexp_replace(_folded(c), NON_WORD_PATTERN, " "))


def normalized_tokens(c: str | Column) -> Column:
    """array<string> of normalized tokens of one line; [""] for a line without words."""
    return F.split(normalize(c), " ")


def normalized_words(c: str | Column) -> Column:
    """array<string> of the normalized tokens of ``c`` but the empty one; null for null text.

    Picking the words out takes less than half the time of replacing what lies between them.
    """
    return F.regexp_extract_all(_folded(c), F.lit(WORD_PATTERN), 0)
