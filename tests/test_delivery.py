"""Topics read from saved positions, batches published whole, wall-clock timers and ordered folds, with stops and failures."""

from __future__ import annotations

import json
import os
import random
import time
import uuid
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tidepool.operators.udfs import reduce_in_order
from tidepool.sinks.staged import append_batch, start_atomic_append
from tidepool.streaming import topic, wallclock

MESSAGES = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def made_up_messages() -> list[tuple]:
    """Invented messages of three partitions, some of them invalid."""
    draw, offsets, rows = random.Random(4), Counter(), []
    for i in range(120):
        value = draw.choice((b"a,/x,1", b"a,/x,1", b"b,/y,2,more", b"c,/z,+3", b"a,/x", b"\xff,/x,1", b",,4", b"a,/x, 1"))
        part = draw.randrange(3)
        rows.append((None, value, "clicks", part, offsets[part], datetime(2026, 1, 1) + timedelta(milliseconds=i // 4)))
        offsets[part] += 1
    return sorted(rows, key=lambda x: (x[5], x[3], x[4]))


def test_leader_resumes_after_stops_and_a_failure(spark, scratch_dir):
    rows = made_up_messages()
    counts, best, expected, dead = Counter(), None, Counter(), Counter()
    for _, value, _, part, offset, _ in rows:
        if value in (b"a,/x", b"\xff,/x,1", b"a,/x, 1"):
            dead[part, offset, value] += 1
            continue
        user = value.split(b",")[0].decode()
        counts[user] += 1
        best = (user, counts[user]) if best is None or counts[user] >= best[1] else best
        expected[part, offset, *best] += 1
    early, whole = (spark.createDataFrame(x, MESSAGES) for x in (rows[:60], rows))
    assert topic.follow_leader(early, scratch_dir, 25, most_batches=1) == 1

    def fails(batch, batch_id, prev):
        outputs, state, *used = topic.leader_step(batch, batch_id, prev)
        return {"leaders": outputs["leaders"], "broken": batch.selectExpr("raise_error('stopped')")}, state, *used

    with pytest.raises(Exception, match="stopped"):
        topic.consume(early, scratch_dir, fails, ("visits", "leader"), 10)
    assert topic.follow_leader(early, scratch_dir, 25) >= 1
    assert topic.follow_leader(whole, scratch_dir, 1000) == 1
    assert topic.follow_leader(whole, scratch_dir) == 0
    assert Counter(tuple(x) for x in topic.leaders(spark, scratch_dir).collect()) == expected
    letters = spark.read.parquet(f"{scratch_dir}/out/dead_letters").select("partition", "offset", "value").collect()
    assert Counter((x.partition, x.offset, bytes(x.value)) for x in letters) == dead


def test_batches_show_whole_and_once(spark, scratch_dir):
    class FolderClient:
        """Stages rows in a file of its own; the first attempt on a marked row fails halfway."""

        def __init__(self, root: str):
            self.root, self.path = root, f"{root}/{uuid.uuid4().hex}"
            self.file = open(self.path, "w", encoding="utf-8")

        def stage(self, rows):
            for row in rows:
                self.file.write(json.dumps(row) + "\n")
                if row["n"] == 7 and not os.path.exists(f"{self.root}/failed"):
                    open(f"{self.root}/failed", "w").close()
                    raise OSError("made-up failure")

        def seal(self):
            self.file.flush()
            return self.path

        def close(self):
            self.file.close()

    published: dict[int, list[str]] = {}
    shown = lambda: sorted(json.loads(line)["n"] for paths in published.values() for x in paths for line in open(x, encoding="utf-8"))
    publish = lambda batch_id, tokens: published.setdefault(batch_id, tokens)
    rows = spark.range(40).selectExpr("id as n").repartition(4)
    with pytest.raises(Exception, match="made-up"):
        append_batch(rows, 0, lambda: FolderClient(scratch_dir), publish)
    assert shown() == []
    for _ in range(2):  # the second time as after a stop before the batch was recorded
        append_batch(rows, 0, lambda: FolderClient(scratch_dir), publish, chunk=3)
    assert shown() == list(range(40))
    for n in (40, 41):
        spark.range(n, n + 1).selectExpr("id as n").write.mode("append").parquet(f"{scratch_dir}-in")
        stream = spark.readStream.schema("n long").parquet(f"{scratch_dir}-in")
        start_atomic_append(stream, f"{scratch_dir}-progress", lambda: FolderClient(scratch_dir), lambda i, x: publish(i + 1, x)).awaitTermination()
    assert shown() == list(range(42))


def test_wall_clock_timers_fire_once_across_a_stop(spark, scratch_dir):
    spark.createDataFrame([(i, ("a", "b", None)[i % 3]) for i in range(30)], "seq long, user_name string").write.parquet(f"{scratch_dir}/in")

    def run():
        stream = spark.readStream.schema("seq long, user_name string").parquet(f"{scratch_dir}/in")
        due = wallclock.wall_clock_followups(stream, 6000)
        return (due.writeStream.format("parquet").option("path", f"{scratch_dir}/out").option("checkpointLocation", f"{scratch_dir}/progress")
                .trigger(processingTime="500 milliseconds").start())

    query, end = run(), time.time() + 90
    while time.time() < end and not (query.lastProgress and query.lastProgress["numInputRows"]) and not query.recentProgress:
        time.sleep(0.2)
    query.stop()
    query, rows = run(), []
    while time.time() < end and len(rows) < 30:
        time.sleep(1)
        if os.path.exists(f"{scratch_dir}/out/_spark_metadata"):
            rows = spark.read.schema(wallclock.FOLLOWUPS).parquet(f"{scratch_dir}/out").collect()
    query.stop()
    assert sorted(x.seq for x in rows) == list(range(30))
    assert all(x.due_ms == x.received_ms + 6000 <= x.fired_ms for x in rows)


def test_ordered_fold_equals_folding_row_by_row(spark):
    draw = random.Random(6)
    rows = [(draw.choice(("hot", "hot", "hot", "x", None)), i, draw.choice(("a", "b", None))) for i in range(500)]
    expected: dict = {}
    for user, _, text in rows:
        expected[user] = expected.get(user, "") + (text or "-")
    df = spark.createDataFrame(draw.sample(rows, 500), "user string, n long, text string")
    df = df.selectExpr("user", "n", "coalesce(text, '-') as text")
    for blocks in (1, 9):
        found = reduce_in_order(df, ["user"], ["n"], ["text"], lambda a, b: (a[0] + b[0],), blocks=blocks).collect()
        assert {x.user: x.text for x in found} == expected and len(found) == 3
