"""Counts, count windows and live windows on streams against row-by-row simulations, restarted at every cut."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque

from pyspark.sql import functions as F

from tidepool.streaming import counted, logic, timed

CLICKS = "seq long, user_name string, ts_ms long, arrival_ms long"
READINGS = "seq long, sensor_id int, temperature int, ts_ms long"


def feed(spark, base: str, rows: list[tuple], schema: str, cuts: list[int], start) -> str:
    for low, high in zip([0, *cuts], [*cuts, len(rows)], strict=True):
        spark.createDataFrame(rows[low:high], schema).write.mode("append").parquet(f"{base}/landing")
        query = start(spark.readStream.schema(schema).parquet(f"{base}/landing"), f"{base}/run")
        query.awaitTermination()
        assert query.exception() is None
    return f"{base}/run"


def made_up_readings() -> list[tuple]:
    """Invented readings in time order: one busy sensor, rare ones, lines that are no readings, and pauses."""
    draw, now, rows = random.Random(8), 700, []
    for seq in range(400):
        now += draw.choice((0, 0, 30, 200, 700, 1300, 7000 if draw.random() < 0.3 else 1))
        sensor = draw.choice((0, 0, 0, 0, 1, 2, None))
        rows.append((1000 - seq, sensor, None if sensor is None else draw.randint(-40, 140), now))
    return sorted(rows, key=lambda x: (x[3], x[0]))


def test_both_scans_of_a_micro_batch_share_its_traced_rows(spark):
    batch = spark.createDataFrame([(0, "a", 0, 1), (1, "a", 5, 2), (2, "b", 16, 3), (3, "a", 7, 4)], CLICKS)
    step = counted.expiring_count_step(["user_name"], ["arrival_ms", "seq"], "ts_ms", "seq", 10)
    outputs, _, kept = step(batch, 0, {"watermark": None, "counts": None})
    assert sorted(tuple(x) for x in outputs["counts"].collect()) == [(0, "a", 1), (1, "a", 2), (2, "b", 1), (3, "a", 1)]
    assert [x.count() for x in kept if "wm_before" in x.columns and "__n" not in x.columns] == [4]
    for rows in kept:
        rows.unpersist()


def test_sliding_totals_equal_a_ring_of_values(spark, scratch_dir):
    rows = [x for x in made_up_readings() if x[1] is not None]
    for size, slide, cuts in ((12, 5, [3, 200]), (20, 10, [150])):
        rings, numbers, expected = defaultdict(lambda: deque(maxlen=size)), Counter(), Counter()
        for seq, sensor, value, _ in rows:
            rings[sensor].append(value)
            numbers[sensor] += 1
            if numbers[sensor] % slide == 0:
                ring = rings[sensor]
                expected[sensor, seq, len(ring), sum(ring), max(ring), min(ring)] += 1
        start = lambda stream, root: counted.start_sliding_totals(stream, root, ["sensor_id"], ["ts_ms", "seq"], "temperature",
                                                                  size=size, slide=slide)
        root = feed(spark, f"{scratch_dir}/{size}", rows, READINGS, cuts, start)
        assert Counter(tuple(x) for x in counted.sliding_totals_result(spark, root).collect()) == expected


def test_live_windows_equal_a_simulation(spark, scratch_dir):
    rows = made_up_readings()
    windows, expected, watermark = {}, Counter(), None
    for seq, sensor, value, at in rows:
        if sensor is not None:
            most, least = windows.get((sensor, at // 5000 * 5000), (value, value))
            windows[sensor, at // 5000 * 5000] = max(most, value), min(least, value)
        tick = None if watermark is None else watermark // 1000 * 1000 + 1000
        watermark = at - 1
        for (own, start), found in list(windows.items()):
            if tick is None or (tick <= watermark and tick < start + 5000):
                expected[own, start, False, *found, seq] += 1
            if start + 4999 <= watermark:
                expected[own, start, True, *windows.pop((own, start)), seq] += 1
    expected.update((own, start, True, *found, None) for (own, start), found in windows.items())
    rule, keys, order = logic.live_extremes("temperature"), ["sensor_id"], ["ts_ms", "seq"]
    start = lambda stream, root: timed.start_timed(stream, root, keys, order, "ts_ms", "seq", rule, wanted="sensor_id is not null")
    root = feed(spark, scratch_dir, rows, READINGS, [1, 130, 131], start)
    timed.finish_timed(spark, root, keys, order, "seq", rule, READINGS)
    found = timed.timed_result(spark, root)
    assert found.where(F.col("final")).count() == sum(n for x, n in expected.items() if x[2])
    assert Counter(tuple(x) for x in found.collect()) == expected
