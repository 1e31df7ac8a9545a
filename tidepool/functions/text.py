"""Splitting text lines into words.

A line is split at every U+0020 space.  Trailing empty tokens are dropped, so
a line made only of spaces yields nothing, while leading and inner empty tokens
are kept; an empty line yields one empty token.  Tabs and other space
characters stay inside tokens, and tokens are never case-folded or normalized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import col_of


def tokens(line: Column | str) -> Column:
    """``array<string>`` of the line's tokens under the rule above."""
    text = col_of(line)
    stripped = F.rtrim(text)  # removes trailing U+0020 only
    return (F.when(text == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def tokenize(lines: DataFrame, line_col: str = "value", id_col: str = "seq") -> DataFrame:
    """One row per token: ``id_col``, ``position`` (0-based) and ``word``."""
    return lines.select(F.col(id_col), F.posexplode(tokens(line_col)).alias("position", "word"))


def word_counts(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Occurrences per distinct word; partial aggregation absorbs very common words."""
    return words.groupBy(word_col).agg(F.count(F.lit(1)).alias("count"))
