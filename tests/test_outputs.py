"""Outputs and shards are folders of their own, hold every row once, and keep what was there before."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidepool.plans import clicks, logs
from tidepool.sinks import outputs


@pytest.fixture()
def folders(spark, scratch_dir, monkeypatch):
    """Has results written below the case's own folder."""
    monkeypatch.setattr(outputs, "shared_folder", lambda spark: scratch_dir)
    return scratch_dir


def test_each_output_is_a_folder_of_its_own(spark, odd, folders):
    both = clicks.click_side_outputs(spark, odd)
    table = spark.read.parquet(f"{odd}/click_stream.parquet").select("seq", "user_name", "url", "ts_ms")
    for name in ("main", "side-output"):
        part = spark.read.parquet(*glob.glob(f"{folders}/click-outputs-*/output={name}"))
        assert part.exceptAll(table).isEmpty() and table.exceptAll(part).isEmpty()
    assert both.count() == 2 * table.count()


def test_a_user_is_wholly_in_one_shard_folder(spark, sf001, folders):
    rows = clicks.shard_by_key(spark, sf001, n=5)
    assert {os.path.basename(x) for x in glob.glob(f"{folders}/click-shards-*/shard=*")} == {f"shard={i}" for i in range(5)}
    assert rows.groupBy("user_name").agg(F.count_distinct("shard").alias("n")).where("n > 1").isEmpty()
    table = spark.read.parquet(f"{sf001}/click_stream.parquet").select(*clicks.ALL_COLS)
    assert rows.drop("shard").exceptAll(table).isEmpty() and rows.count() == table.count()


def test_random_shards_are_balanced_and_repeatable(spark, sf001, folders):
    first, again = (clicks.shard_random(spark, sf001, n=4) for _ in range(2))
    assert first.exceptAll(again).isEmpty()
    sizes = [r["count"] for r in first.groupBy("shard").count().collect()]
    assert len(sizes) == 4 and min(sizes) > 0.9 * sum(sizes) / 4


def test_an_aggregate_is_written_as_one_file(spark, sf001, folders):
    assert clicks.shard_single(spark, sf001).count() > 1
    assert len(glob.glob(f"{folders}/clicks-per-user-*/part-*")) == 1


def test_bad_lines_and_messages_are_set_aside_unchanged(spark, scratch_dir):
    """Invented lines; one message is no UTF-8."""
    log = spark.createDataFrame([("bob,./home,1",), ("bob,./home",), ("",)], "value string")
    topic = spark.createDataFrame([(b"bob,./home,1",), (b"\xffbob,./home,1",), (b"x",), (None,)], "value binary")
    logs.write_click_lines(log, topic, f"{scratch_dir}/lines")
    bad = spark.read.parquet(f"{scratch_dir}/lines/kind=quarantine").collect()
    assert sorted((r.in_file, r.value and bytes(r.value)) for r in bad if r.value is not None) == [
        (0, b"x"), (0, b"\xffbob,./home,1"), (1, b""), (1, b"bob,./home")]
    assert len(bad) == 5
    assert spark.read.parquet(f"{scratch_dir}/lines/kind=clicks").select("user_name", "url", "ts_ms").collect() == [("bob", "./home", 1)] * 2


def test_nothing_is_overwritten_and_empty_results_can_be_read(spark, folders):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "n int, part string")
    outputs.write_by(rows, f"{folders}/x", "part")
    with pytest.raises(AnalysisException):
        outputs.write_by(rows, f"{folders}/x", "part")
    assert sorted(r.n for r in outputs.delivered(rows, "whole", "part", gather=True).collect()) == [1, 2]
    assert outputs.delivered(rows.limit(0), "empty", "part").collect() == []
