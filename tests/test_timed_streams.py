"""Timed logic on streams against row-by-row simulations, for micro-batches cut anywhere and a restart at every cut."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tidepool.streaming import logic, timed

SCHEMA = "seq long, user_name string, ts_ms long, arrival_ms long"
ORDER = ["arrival_ms", "seq"]


def made_up_clicks(seed: int, count: int = 160) -> list[tuple]:
    """Invented clicks: a busy user, rare ones, a null user, late rows and jumps in time."""
    draw, now, rows = random.Random(seed), 0, []
    for seq in range(count):
        now += draw.choice((0, 1, 400, 3000, 9000, 40_000, 90_000 if draw.random() < 0.3 else 5))
        late = draw.choice((0, 0, 0, 1, 2000, 59_999, 60_000, 61_000, 200_000))
        rows.append((seq * 7 % 1000, draw.choice(("guest", "guest", "a", "b", None)), now - late, seq))
    return rows


def run_in_slices(spark, root: str, rows: list[tuple], cuts: list[int], rule: timed.TimedLogic) -> Counter:
    """Each slice lands after the stream has stopped; it restarts from its checkpoint."""
    for low, high in zip([0, *cuts], [*cuts, len(rows)], strict=True):
        spark.createDataFrame(rows[low:high], SCHEMA).write.mode("append").parquet(f"{root}/landing")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{root}/landing")
        query = timed.start_timed(stream, f"{root}/run", ["user_name"], ORDER, "ts_ms", "seq", rule)
        query.awaitTermination()
        assert query.exception() is None
    timed.finish_timed(spark, f"{root}/run", ["user_name"], ORDER, "seq", rule, SCHEMA)
    return Counter(tuple(x) for x in timed.timed_result(spark, f"{root}/run").collect())


def simulate_timers(rows: list[tuple], delay: int) -> Counter:
    pending, out, watermark = {}, Counter(), None
    for seq, user, at, _ in rows:
        if user not in pending:
            pending[user] = [seq, at + delay, 0]
        pending[user][2] += 1
        before, watermark = watermark, max(at - 1, watermark if watermark is not None else at - 1)
        if before is None or watermark > before:
            for name in [x for x, timer in pending.items() if timer[1] <= watermark]:
                out[name, *pending.pop(name), seq] += 1
    return out + Counter((name, *timer, None) for name, timer in pending.items())


def simulate_sessions(rows: list[tuple], gap: int) -> Counter:
    still_open, out, watermark = [], Counter(), None
    for _, user, at, _ in rows:
        near = [x for x in still_open if x[0] == user and x[1] - gap <= at <= x[2]]
        if near or watermark is None or watermark < at + gap - 1:
            still_open = [x for x in still_open if x not in near]
            still_open.append((user, min([at, *[x[1] for x in near]]), max([at + gap, *[x[2] for x in near]]), 1 + sum(x[3] for x in near)))
        watermark = max(at - 1, watermark if watermark is not None else at - 1)
        out.update(x for x in still_open if x[2] - 1 <= watermark)
        still_open = [x for x in still_open if x[2] - 1 > watermark]
    return out + Counter(still_open)


@pytest.mark.parametrize("seed,cuts", [(1, [1, 60, 61]), (2, [100])])
def test_timers_equal_a_simulation(spark, scratch_dir, seed, cuts):
    rows = made_up_clicks(seed)
    assert run_in_slices(spark, scratch_dir, rows, cuts, logic.clicks_until_timer()) == simulate_timers(rows, 10_000)


@pytest.mark.parametrize("seed,cuts", [(3, [2, 80]), (4, [50, 51, 52])])
def test_sessions_equal_a_simulation(spark, scratch_dir, seed, cuts):
    rows = made_up_clicks(seed)
    found = run_in_slices(spark, scratch_dir, rows, cuts, logic.sessions())
    assert Counter({x[:4]: n for x, n in found.items()}) == simulate_sessions(rows, 60_000)


def test_documented_examples(spark, scratch_dir):
    timer = run_in_slices(spark, f"{scratch_dir}/a", [(1, "u", 1000, 1), (2, "u", 11_000, 2), (3, "u", 11_001, 3)], [1], logic.clicks_until_timer())
    assert timer == Counter({("u", 1, 11_000, 3, 3): 1})
    found = run_in_slices(spark, f"{scratch_dir}/b", [(1, "A", 0, 1), (2, "B", 60_000, 2), (3, "A", 60_000, 3)], [], logic.sessions())
    assert sorted(x[:4] for x in found) == [("A", 0, 60_000, 1), ("A", 60_000, 120_000, 1), ("B", 60_000, 120_000, 1)]


def test_timers_can_set_and_delete_timers(spark, scratch_dir):
    """Each row starts a countdown of three timers, one second apart; a row named stop ends it."""
    def on_row(state, row, context):
        if row["user_name"] == "stop":
            for at in list(context.timers):
                context.delete_timer(at)
            return None
        context.set_timer(row["ts_ms"] + 1000)
        return 3

    def on_timer(state, at, context):
        context.emit(at, state)
        if state > 1:
            context.set_timer(at + 1000)
            return state - 1
        return None

    rule = timed.TimedLogic("at_ms long, left long", on_row, on_timer)
    rows = [(1, "a", 0, 1), (2, "b", 1500, 2), (3, "c", 9000, 3), (4, "stop", 9000, 4)]
    found = run_in_slices(spark, scratch_dir, rows, [1, 2], rule)
    assert found == Counter({("a", 1000, 3, 2): 1, ("a", 2000, 2, 3): 1, ("a", 3000, 1, 3): 1, ("b", 2500, 3, 3): 1, ("b", 3500, 2, 3): 1,
                             ("b", 4500, 1, 3): 1, ("c", 10_000, 3, None): 1, ("c", 11_000, 2, None): 1, ("c", 12_000, 1, None): 1})


def test_a_micro_batch_is_traced_once(spark):
    batch = spark.createDataFrame([(0, "a", 1000, 1), (1, "a", 11001, 2), (2, "b", 12000, 3)], SCHEMA)
    step = timed.timed_step(["user_name"], ORDER, "ts_ms", "seq", logic.clicks_until_timer())
    outputs, _, kept = step(batch, 0, {"watermark": None, "keys": None})
    assert [tuple(x) for x in outputs["emitted"].collect()] == [("a", 0, 11000, 2, 1)]
    assert [x.count() for x in kept if "wm_before" in x.columns] == [3]
    for rows in kept:
        rows.unpersist()
