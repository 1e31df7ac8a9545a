"""Word jobs over text lines: tokens, counts and running counts.

Lines split at every U+0020 space; trailing empty tokens are dropped, leading
and inner ones kept, and words are compared exactly.  Document order is the
line's ``seq`` and then the token position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import tokenize, word_counts
from tidepool.operators.scan import Running, ordered_scan
from tidepool.sources.tables import read_table

_TOKENS_SQL = r"""
WITH l AS (SELECT seq, value, rtrim(value, ' ') AS s FROM word_lines),
t AS (SELECT seq, CASE WHEN value = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END AS arr
      FROM l),
tok AS (SELECT seq, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position, unnest(arr) AS word FROM t)
"""


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_lines")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token with its line ``seq`` and 0-based ``position``."""
    return tokenize(lines(spark, folder))


TOKENIZE_LINES_SQL = _TOKENS_SQL + "SELECT seq, position, word FROM tok"


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct word over all lines, the empty word included."""
    return word_counts(tokenize(lines(spark, folder)))


BATCH_WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, count(*) AS count FROM tok GROUP BY word"


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """At each token, its word's count so far in document order (the batch form of the streaming count)."""
    counted = ordered_scan(tokenize(lines(spark, folder)), ["seq", "position"],
                           [Running("count", "sum", F.lit(1).cast("bigint"))], ["word"])
    return counted.select("seq", "position", "word", "count")


RUNNING_WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT seq, position, word, count(*) OVER (PARTITION BY word ORDER BY seq, position ROWS UNBOUNDED PRECEDING) AS count
FROM tok
"""
