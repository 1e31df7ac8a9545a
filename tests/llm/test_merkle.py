"""Hash trees: equal roots for equal texts only, and edits found by their branches."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidepool.llm import merkle


def test_roots_likeness_and_edits(spark):
    text = "\n".join(f"Line {i}, with a clause; and another." for i in range(40))
    edited = text.replace("Line 7,", "Line seven,")
    rows = [(text, text), (text, edited), (text, "Else."), ("", None), ("a\n", "a"), ("a. b", "a.\nb"), ("x " * 20000, "x " * 20000)]
    pairs = spark.createDataFrame(rows, "a string, b string")
    pairs = pairs.select(*(merkle.hash_tree(F.col(c)).alias(c) for c in "ab")).select(*(merkle.finish_tree(F.col(c)).alias(c) for c in "ab"))
    a, b = F.col("a"), F.col("b")
    got = pairs.select((a["root"] == b["root"]).alias("same"), merkle.likeness(a, b).alias("near"), merkle.changed_paragraphs(a, b).alias("where")).collect()
    assert [r.same for r in got] == [True, False, False, True, False, False, True]
    assert got[0].near == 1 and 0.9 < got[1].near < 1 and got[2].near == 0
    assert got[0]["where"] == [] and got[1]["where"] == [7] and len(got[2]["where"]) == 40


def test_stretches_without_punctuation_have_several_leaves(spark):
    """Invented texts of numbered words: the first pair and the last ones share a half; the second differs by the sign that marks cuts."""
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(text, text[: len(text) // 2] + " else" * 100), (text, text.replace(" ", " " + merkle.MARK)), (text, text.replace("word", "other"))]
    rows += [(f"{word} " * 100, f"{word} " * 50 + "else " * 50) for word in ("one", "two", "three", "four", "five", "six")]
    pairs = spark.createDataFrame(rows, "a string, b string")
    pairs = pairs.select(*(merkle.hash_tree(F.col(c)).alias(c) for c in "ab")).select(*(merkle.finish_tree(F.col(c)).alias(c) for c in "ab"))
    got = pairs.select((F.col("a.root") == F.col("b.root")).alias("same"), merkle.likeness(F.col("a"), F.col("b")).alias("near")).collect()
    assert not any(r.same for r in got) and 0.3 < got[0].near < 0.7 and got[2].near == 0
    assert all(r.near > 0 for r in got[3:])
