"""Tokenizers as built-in Spark expressions (JVM-side, whole-stage codegen).

Three tokenizers exist because three jobs read text differently:

* content words: lower case, split on runs of Unicode white space, ASCII
  punctuation stripped from both ends, stop words dropped, remaining ASCII
  punctuation deleted, empty pieces dropped;
* title tokens: lower case, split at every single white-space character,
  punctuation kept, stop words dropped;
* literal stream tokens: the raw ``content`` piece of a message split at
  ``": "`` and then at single spaces, case and quotes kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java regex: \p{Punct} without (?U) is exactly the 32 ASCII punctuation marks.
ASCII_PUNCT = r"\p{Punct}"
EDGE_PUNCT = r"^\p{Punct}+|\p{Punct}+$"
# (?U) makes \s match every Unicode white-space character (no-break space too).
WHITESPACE_RUN = r"(?U)\s+"
WHITESPACE_ONE = r"(?U)\s"

# Debris the console word job drops: the empty token, a JSON key and a JSON end.
STREAM_NOISE = ("", '"content"', '"}')


def _not_in(col: Column, words: Iterable[str]) -> Column:
    words = list(words)
    if not words:
        return F.lit(True)
    return ~col.isin(words)


def content_words(df: DataFrame, text_col: str, stop_words: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """One row per word occurrence of ``text_col`` (columns ``keep`` + ``word``).

    Rows with a null text give no words.  The split and clean-up are built-in
    expressions, so the plan stays a single codegen stage up to the explode.
    """
    stop_words = list(stop_words)
    keep = list(keep)
    pieces = df.select(*keep, F.explode(F.split(F.lower(F.col(text_col)), WHITESPACE_RUN)).alias("piece"))
    stripped = pieces.select(*keep, F.regexp_replace("piece", EDGE_PUNCT, "").alias("piece"))
    kept = stripped.where(_not_in(F.col("piece"), stop_words))
    words = kept.select(*keep, F.regexp_replace("piece", ASCII_PUNCT, "").alias("word"))
    return words.where(F.col("word") != "")


def title_token_array(col: Column, stop_words: Iterable[str]) -> Column:
    """Array of title tokens: lower case, split at single white-space
    characters, empty tokens and stop words removed, order and repeats kept."""
    tokens = F.filter(F.split(F.lower(col), WHITESPACE_ONE), lambda t: t != "")
    return F.filter(tokens, lambda t: _not_in(t, stop_words))


def literal_stream_words(df: DataFrame, content_col: str, stop_words: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """The console word job's literal tokens of a raw content piece.

    Split at every ``": "``, then at every single space; the empty token,
    ``"content"``, ``"}`` and stop words (case-sensitive) are dropped.
    """
    keep = list(keep)
    parts = df.select(*keep, F.explode(F.split(F.col(content_col), ": ")).alias("part"))
    tokens = parts.select(*keep, F.explode(F.split("part", " ")).alias("word"))
    return tokens.where(_not_in(F.col("word"), list(STREAM_NOISE) + list(stop_words)))
