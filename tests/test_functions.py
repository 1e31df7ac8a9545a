"""Column functions on small hand-built rows, including odd ones."""

import json

from pyspark.sql import functions as F
from tidepool.functions.render import delimited, event_text, window_report
from tidepool.functions.text import tokenize


def test_tokens_keep_inner_and_leading_empties(spark):
    lines = [(0, "a  b  "), (1, " a"), (2, ""), (3, "   "), (4, "x\ty z"), (5, "Éclair ﬁle")]
    got = {}
    for r in tokenize(spark.createDataFrame(lines, "seq bigint, value string")).collect():
        got.setdefault(r.seq, []).append((r.position, r.word))
    assert got[0] == [(0, "a"), (1, ""), (2, "b")]
    assert got[1] == [(0, ""), (1, "a")]
    assert got[2] == [(0, "")]
    assert 3 not in got
    assert got[4] == [(0, "x\ty"), (1, "z")]
    assert got[5] == [(0, "Éclair"), (1, "ﬁle")]


def test_renderings(spark):
    df = spark.createDataFrame([("333", "/home", 5000), (None, "/x", 5120), ("u", None, -5)],
                               "user_name string, url string, ts_ms bigint")
    rows = df.select(event_text("user_name", "url", "ts_ms").alias("e"),
                     event_text("user_name", "url", "ts_ms", "Asia/Shanghai").alias("local"),
                     delimited("user_name", "url", "ts_ms").alias("d")).collect()
    assert rows[0].e == "Event{user='333', url='/home', timestamp=1970-01-01 00:00:05.0}"
    assert rows[0].local == "Event{user='333', url='/home', timestamp=1970-01-01 08:00:05.0}"
    assert rows[1].e.endswith("timestamp=1970-01-01 00:00:05.12}") and "user='null'" in rows[1].e
    assert rows[2].e.endswith("timestamp=1969-12-31 23:59:59.995}")
    assert [r.d for r in rows] == ["333|/home|5000", "null|/x|5120", "u|null|-5"]
    text = spark.range(1).select(window_report(F.lit(2), F.lit(0), F.lit(5000), F.lit(9), F.lit(-1))).first()[0]
    assert "1970-01-01 00:00:00.0" in text and "1970-01-01 00:00:05.0" in text and "max 9" in text
