"""Each stage of the corpus pipeline on small tables: what it keeps, and that the columns last to the final stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tidepool.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, texts: dict[int, str | None]):
    return spark.createDataFrame([(i, text, "en", None, None if text is None else len(text)) for i, text in texts.items()], SCHEMA)


def _words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_one_of_each_group_of_copies_stays(spark, scratch_dir):
    """Made-up texts: a copy, a near copy, others without text."""
    docs = _docs(spark, {5: _words(0, 200), 6: _words(0, 200), 7: _words(0, 199) + " end", 8: _words(300, 400), 9: None, 10: ""})
    kept = jobs.keep_first_of_near_duplicates(spark, docs, scratch_dir)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [5, 8, 9, 10]


def test_only_repeated_passages_go(spark, scratch_dir):
    docs = _docs(spark, {1: _words(0, 60), 2: "own  start " + _words(10, 40) + " own end", 3: "left\n as it  is", 4: None})
    kept = {r.doc_id: r for r in jobs.drop_repeated_passages(spark, docs, scratch_dir).select(*docs.columns).collect()}
    assert {i: r.text for i, r in kept.items()} == {1: _words(0, 60), 2: "own start own end", 3: "left\n as it  is", 4: None}
    assert kept[2].n_chars == len("own start own end")


def test_all_kept_documents_are_packed(spark, scratch_dir):
    docs = _docs(spark, {1: _words(0, 3000), 2: "a b", 3: None})
    pieces = jobs.pack_kept_documents(spark, docs, scratch_dir).collect()
    for doc in (1, 2, 3):
        own = [r for r in pieces if r.doc_id == doc]
        assert sum(r.length for r in own) == own[0].doc_tokens


@pytest.mark.parametrize("rows", ["all", "none"])
def test_whole_pipeline(spark, sf001, scratch_dir, rows):
    for table in ("documents", "labels"):
        found = spark.read.parquet(f"{sf001}/{table}.parquet")
        (found if rows == "all" else found.limit(0)).write.parquet(f"{scratch_dir}/{table}.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    good = {r.doc_id for r in spark.read.parquet(f"{scratch_dir}/labels.parquet").where("quality = 1").collect()}
    assert (len(ids & good) > 0) == (rows == "all")
