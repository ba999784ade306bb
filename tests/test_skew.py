"""Results stay exact when one address holds a third of all rows."""

import random

from pyspark.sql import functions as F

from botsieve.operators import ordered, partials
from botsieve.operators import windows as win

T0 = 1_709_510_400


def test_hot_address_window_statistics(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(30_000):
        ip = "192.168.100.1" if i % 3 == 0 else f"10.0.{rnd.randrange(4)}.{rnd.randrange(50)}"
        rows.append((T0 + rnd.randrange(600), 1000 + rnd.randrange(25), ip,
                     rnd.choice(["click", "view", "Click"])))
    events = spark.createDataFrame(rows, "unix_time bigint, category_id bigint, ip string, type string") \
        .withColumn("event_time", F.timestamp_seconds("unix_time")).repartition(6)
    got = {(r["ip"], r["window_start"]): (r["event_count"], r["click_count"], tuple(r["categories"]))
           for r in win.window_stats(events, "event_time", 10).select(
               "ip", F.unix_seconds("window_start").alias("window_start"), "event_count",
               "click_count", "categories").collect()}
    want = {}
    for t, c, ip, ty in rows:
        key = (ip, t - t % 10)
        n, k, cats = want.get(key, (0, 0, set()))
        want[key] = (n + 1, k + (ty == "click"), cats | {c})
    assert got == {k: (n, c, tuple(sorted(s))) for k, (n, c, s) in want.items()}


def test_hot_window_partial_merge(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(9_000):
        ip = "192.168.100.1" if i % 3 == 0 else f"10.0.0.{rnd.randrange(30)}"
        ws = T0 + 10 * rnd.randrange(3 if ip.startswith("192") else 50)
        cats = rnd.choice([None, [], [rnd.randrange(40) for _ in range(rnd.randrange(1, 4))]])
        e = rnd.randrange(1, 9)
        rows.append((ip, ws, e, rnd.randrange(e + 1), cats, rnd.randrange(20)))
    rows += rows[:500]  # retried writes repeat rows exactly
    df = spark.createDataFrame(rows, "ip string, ws bigint, event_count bigint, click_count bigint, "
                                     "categories array<bigint>, batch_id bigint") \
        .select("ip", F.timestamp_seconds("ws").alias("window_start"),
                F.timestamp_seconds(F.col("ws") + 10).alias("window_end"), "event_count",
                "click_count", (F.col("event_count") - F.col("click_count")).alias("view_count"),
                "categories", "batch_id")
    got = {(r["ip"], r["ws"]): (r["event_count"], tuple(r["categories"]), r["partials"])
           for r in partials.merged_windows(df.repartition(5)).select(
               "ip", F.unix_seconds("window_start").alias("ws"), "event_count", "categories",
               "partials").collect()}
    want = {}
    for ip, ws, e, c, cats, b in set((r[0], r[1], r[2], r[3], tuple(r[4]) if r[4] is not None else None, r[5])
                                     for r in rows):
        n, s, p = want.get((ip, ws), (0, set(), 0))
        want[(ip, ws)] = (n + e, s | set(cats or ()), p + 1)
    assert got == {k: (n, tuple(sorted(s)), p) for k, (n, s, p) in want.items()}


def test_a_busy_instant_range_is_spread_and_carried(spark):
    """One key has nearly all rows, all within an hour: pieces stay balanced, answers exact."""
    rnd = random.Random(9)
    rows = [("hot" if i % 50 else "rare", rnd.randrange(3600), i, rnd.choice([None, rnd.randrange(10**6)])) for i in range(20_000)]
    df = spark.createDataFrame(rows, "key string, t bigint, id bigint, v bigint").repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pieces = ordered.in_pieces(df, ["key"], ["t", "id"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    sizes = [r["count"] for r in pieces.groupBy("piece").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * len(rows) / 8
    last = ordered.carry(pieces, ["key"], "piece", ["t", "id"], "v", "last", inclusive=False)
    top = ordered.carry(last, ["key"], "piece", ["t", "id"], "v", "top", inclusive=False, highest=True)
    got = {r["id"]: (r["last"], r["top"]) for r in top.collect()}
    want, state = {}, {}
    for key, _, i, v in sorted(rows, key=lambda r: r[:3]):
        want[i] = state.get(key, (None, None))
        if v is not None:
            state[key] = (v, max(v, want[i][1] or 0))
    assert got == want
