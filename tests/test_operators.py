"""Operators on hand-built inputs: skewed scans against brute force, windows, shards, sinks, user functions."""

import collections
import json
import random

import pandas as pd
from pyspark.sql import functions as F

from tidepool.operators import scan
from tidepool.operators import sharding, udfs
from tidepool.operators.routing import route
from tidepool.operators.scan import Running, first_reaching, global_rank, ordered_scan
from tidepool.operators.windows import count_sliding, count_tumbling, session_counts, sliding, tumbling, window_counts
from tidepool.sinks import latest

SCHEMA = "seq bigint, user_name string, url string, ts_ms bigint, arrival_ms bigint"


def skewed_rows(n=3000, seed=3):
    """Made-up clicks: one user holds about a third of the rows, ties in arrival time, nulls."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = "hot" if rnd.random() < 0.35 else rnd.choice([None, "a", "b", "B", " b", "c"])
        ts = None if rnd.random() < 0.02 else rnd.randrange(-20_000, 200_000)
        rows.append((i * 7 % 10007, user, rnd.choice([None, "/x", "/y"]), ts, rnd.randrange(0, 400)))
    return rows


def test_keyed_scan_matches_brute_force(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = ordered_scan(df, ["arrival_ms", "seq"],
                       [Running("n", "sum", F.lit(1)), Running("mx", "max", F.col("ts_ms"), before="mx_before"),
                        Running("first", "min", F.struct("arrival_ms", "seq", "url"))], ["user_name"], blocks=7)
    got = {r.seq: (r.n, r.mx, r.mx_before, r.first.url) for r in got.collect()}
    state = {}
    for seq, user, url, ts, arr in sorted(rows, key=lambda r: (r[4], r[0])):
        n, mx, first = state.get(user, (0, None, url))
        before = mx
        mx = ts if mx is None else (mx if ts is None else max(mx, ts))
        state[user] = (n + 1, mx, first)
        assert got[seq] == (n + 1, mx, before, first), seq


def test_global_rank_and_first_reaching(spark):
    rows = skewed_rows(500)
    df = spark.createDataFrame(rows, SCHEMA)
    ranks = {r.seq: r.rank for r in global_rank(df, ["arrival_ms", "seq"], blocks=5).collect()}
    order = sorted(rows, key=lambda r: (r[4], r[0]))
    assert all(ranks[r[0]] == i for i, r in enumerate(order))
    probes = spark.createDataFrame([(u,) for u in (-50_000, 0, 1234, 150_000, 10**9)], "u bigint")
    hits = {r.u: (r.hit.seq if r.hit else None)
            for r in first_reaching(df, F.col("ts_ms"), ["arrival_ms", "seq"], [], probes, F.col("u"),
                                    blocks=4).collect()}
    for u, seq in hits.items():
        expect = next((r[0] for r in order if r[3] is not None and r[3] >= u), None)
        assert seq == expect, u


def test_windows_and_sessions(spark):
    df = spark.createDataFrame([(0, "a", "/", -1, 0), (1, "a", "/", 0, 1), (2, "a", "/", 4999, 2),
                                (3, "a", "/", 64_999, 3), (4, "a", "/", 125_000, 4), (5, None, "/", 5000, 5)], SCHEMA)
    counts = {(r.user_name, r.window_start): r.clicks for r in window_counts(tumbling(df, "ts_ms", 5000),
                                                                             ["user_name"]).collect()}
    assert counts[("a", -5000)] == 1 and counts[("a", 0)] == 2 and counts[(None, 5000)] == 1
    slides = sliding(df.where("seq = 1"), "ts_ms", 3_600_000, 900_000).collect()
    assert sorted(r.window_start for r in slides) == [-2_700_000, -1_800_000, -900_000, 0]
    sessions = sorted(tuple(r) for r in session_counts(df, ["user_name"], "ts_ms", "seq", 60_000).collect()
                      if r.user_name == "a")
    # Rows exactly one gap apart (4999 -> 64999) merge; 125000 starts a new session.
    assert sessions == [("a", -1, 124_999, 4), ("a", 125_000, 185_000, 1)]


def test_count_windows(spark):
    rows = [(i, "k", "/", i, i) for i in range(1, 26)]
    df = spark.createDataFrame(rows, SCHEMA)
    tumbled = sorted(tuple(r) for r in count_tumbling(df, ["user_name"], ["arrival_ms", "seq"], 10).collect())
    assert tumbled == [("k", 0, 1, 10, 10), ("k", 1, 11, 20, 10)]
    slid = sorted(tuple(r) for r in count_sliding(df, ["user_name"], ["arrival_ms", "seq"], 15, 5).collect())
    assert slid == [("k", 1, 1, 5, 5), ("k", 2, 1, 10, 10), ("k", 3, 1, 15, 15), ("k", 4, 6, 20, 15),
                    ("k", 5, 11, 25, 15)]


def test_shards(spark):
    df = spark.createDataFrame([(i, u, "/", 0, i) for i, u in enumerate(["1", "22", "333", None, "1"] * 4)], SCHEMA)
    by_key = by = sharding.by_key(df, ["user_name"], 4).collect()
    per_user = collections.defaultdict(set)
    for r in by:
        per_user[r.user_name].add(r.shard)
    assert all(len(s) == 1 for s in per_user.values()) and len(by_key) == 20
    rr = collections.Counter(r.shard for r in sharding.round_robin(df, ["arrival_ms", "seq"], 3).collect())
    assert max(rr.values()) - min(rr.values()) <= 1
    custom = {r.user_name: r.shard for r in sharding.by_rule(df, F.pmod(F.coalesce(F.length("user_name"), F.lit(0)),
                                                                         F.lit(4))).collect()}
    assert custom == {"1": 1, "22": 2, "333": 3, None: 0}
    assert sharding.replicate(df, 3).count() == 60
    split = sharding.rescale(spark.createDataFrame([(i, "u", "/", 0, i) for i in range(1, 9)], SCHEMA)
                             .withColumn("source", (F.col("seq") % 2 == 1).cast("int")), "source",
                             ["arrival_ms", "seq"], 2)
    groups = collections.defaultdict(set)
    for r in split.collect():
        groups[r.shard].add(r.seq)
    assert groups == {0: {2, 6}, 1: {4, 8}, 2: {1, 5}, 3: {3, 7}}


def test_routes_read_once_and_overlap(spark):
    df = spark.createDataFrame([(1, "a", "/", 1, 1), (2, "b", None, 2, 2)], SCHEMA)
    routed = route(df, {"all": (F.lit(True), ["seq"]), "with_url": (F.col("url").isNotNull(), ["seq"])})
    assert sorted(tuple(r) for r in routed.collect()) == [("all", 1), ("all", 2), ("with_url", 1)]


def test_last_row_tables(spark):
    # An upsert whose later arrival carries the older event time still wins.
    df = spark.createDataFrame([(1, "u", "/new", 1000, 2), (2, "u", "/old", 5000, 1), (3, None, "/z", 1, 3),
                                (4, "v", None, None, 4), (5, "é", "/é", -1, 5)], SCHEMA)
    h = {r.field: r.value for r in latest.hash_entries(df, "user_name", "url", ["arrival_ms", "seq"]).collect()}
    assert h == {"u": "/new", "é": "/é"}
    docs = {r.id: json.loads(r.document) for r in latest.documents(
        df, "user_name", {"user": "user_name", "url": "url", "timestamp": "ts_ms"}, ["arrival_ms", "seq"]).collect()}
    assert docs["v"] == {"user": "v", "url": None, "timestamp": None}
    assert docs["u"] == {"user": "u", "url": "/new", "timestamp": 1000}
    cells = {(bytes(r.row_key), r.qualifier): r.value for r in latest.cells(
        df.select("user_name", "url", "ts_ms", "arrival_ms", "seq"), "user_name", ["arrival_ms", "seq"], "f1",
        {"user": latest.utf8(F.col("user_name")), "url": latest.utf8(F.col("url")),
         "timestamp": latest.big_endian_long(F.col("ts_ms"))}).collect()}
    assert bytes(cells[("é".encode(), "timestamp")]) == (-1).to_bytes(8, "big", signed=True)
    assert bytes(cells[(b"u", "timestamp")]) == (1000).to_bytes(8, "big", signed=True)
    assert cells[(b"v", "url")] is None
    store = spark.createDataFrame([("clicks", "u", "/old"), ("clicks_archive", "u", "/keep"), ("clicks", "w", "/w")],
                                  "hash string, field string, value string")
    updates = latest.hash_entries(df, "user_name", "url", ["arrival_ms", "seq"])
    once = latest.upsert(store, updates, ["hash", "field"])
    twice = latest.upsert(once, updates, ["hash", "field"])
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())
    assert ("clicks_archive", "u", "/keep") in [tuple(r) for r in once.collect()]


def test_user_functions_match_built_ins(spark):
    rows = skewed_rows(800)
    df = tumbling(spark.createDataFrame(rows, SCHEMA).where("ts_ms is not null"), "ts_ms", 5000)
    keys = ["user_name", "window_start", "window_end"]
    expected = {tuple(r[:3]): r[3] for r in window_counts(df, ["user_name"]).collect()}
    folded = udfs.reduce_groups(df.withColumn("one", F.lit(1).cast("bigint")).withColumn("u", F.col("user_name")),
                                keys, ["u", "one"], lambda a, b: (a[0], a[1] + b[1]))
    assert {tuple(r[:3]): r.one for r in folded.collect()} == expected

    class Count:
        state_schema = "n bigint"
        result_schema = "clicks bigint"

        def create(self):
            return (0,)

        def add(self, acc, row):
            return (acc[0] + 1,)

        def merge(self, a, b):
            return (a[0] + b[0],)

        def result(self, acc):
            return (acc[0],)

    aggregated = udfs.aggregate_groups(df, keys, ["ts_ms"], Count())
    assert {tuple(r[:3]): r.clicks for r in aggregated.collect()} == expected
    whole = udfs.process_groups(df, keys, lambda k, pdf: pd.DataFrame([(*k, len(pdf))], columns=[*keys, "clicks"]),
                                "user_name string, window_start bigint, window_end bigint, clicks long")
    assert {tuple(r[:3]): r.clicks for r in whole.collect()} == expected


def test_whole_group_function_sees_exact_values(spark):
    """Whole numbers stay whole and exact beside missing ones, and a function can return plain tuples."""
    df = spark.createDataFrame([("a", (1 << 60) + 1), ("a", None), (None, 3)], "name string, n long")
    found = udfs.process_groups(df, ["name"], lambda key, rows: [(*key, r.n) for r in rows], "name string, n long")
    assert {tuple(r) for r in found.collect()} == {("a", (1 << 60) + 1), ("a", None), (None, 3)}


def test_more_rows_have_more_blocks_and_a_task_for_each(spark, monkeypatch):
    monkeypatch.setattr(scan, "BLOCK_ROWS", 500)
    rows = spark.range(20_000).selectExpr("id", "id % 3 as k", "id * 7919 % 20011 as at")
    assert 35 <= scan.cut(rows, ["at"]).count <= 45
    ranked = scan.global_rank(rows, ["at"])
    tasks = ranked.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 35 and max(r["count"] for r in tasks) < 1000
    assert [r["rank"] for r in ranked.orderBy("at").collect()] == list(range(20_000))
    by_key = scan.global_rank(rows, ["at"], keys=["k"])
    expected = rows.selectExpr("id", "k", "at", "row_number() over (partition by k order by at) - 1 as rank")
    assert by_key.selectExpr("id", "k", "at", "rank").exceptAll(expected).isEmpty()


def test_filters_on_a_block_do_not_repeat_its_search(spark):
    rows = spark.range(5000).withColumn("v", F.col("id") % 7)
    placed = scan.cut(rows, ["v", "id"], blocks=64).place(rows)
    plan = placed.where(f"{scan.BLOCK} > 3 and {scan.BLOCK} < 9")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("CASE WHEN") <= 7
    assert [x[scan.BLOCK] for x in placed.orderBy("v", "id").collect()] == sorted(x[scan.BLOCK] for x in placed.collect())


def test_many_equal_probes_are_spread_over_blocks_and_answered(spark):
    events = spark.createDataFrame([(1, 10), (2, 30), (3, 20), (4, 40)], "seq long, ts long")
    wanted = [None, 5, 10, 11, 31, 41]
    probes = spark.range(6000).withColumn("u", F.get(F.array(*[F.lit(x).cast("long") for x in wanted]), (F.col("id") % 6).cast("int")))
    found = first_reaching(events, F.col("ts"), ["seq"], [], probes, F.col("u"), blocks=16).collect()
    first = {None: None, 5: 1, 10: 1, 11: 2, 31: 4, 41: None}
    assert sorted(x.id for x in found) == list(range(6000))
    assert all((x.hit and x.hit.seq) == first[x.u] for x in found)
