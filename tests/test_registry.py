"""Expiring registries: set-if-absent, last-wins and whole-set lives, against plain folds."""

import datetime
import random

from pyspark.sql import functions as F

from botsieve.operators import registry as reg
from botsieve.operators import sets

EPOCH = datetime.datetime(2024, 3, 4)


def _ts(s):
    return EPOCH + datetime.timedelta(seconds=s)


def _writes(spark, rows):
    data = [(i, k, v, _ts(t), ttl) for i, k, v, t, ttl in rows]
    return spark.createDataFrame(data, "write_id bigint, key string, value string, "
                                       "written_at timestamp, ttl_s bigint")


def fold_first_wins(rows):
    """Brute force: walk each key's writes in (time, id) order."""
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    for key, ws in by_key.items():
        live_until = None
        for wid, _, _, t, ttl in sorted(ws, key=lambda r: (r[3], r[0])):
            ok = live_until is None or t >= live_until
            if ok:
                live_until = t + ttl
            out[wid] = ok
    return out


def test_expiry_cases(spark):
    rows = [(1, "k", "A", 0, 600), (2, "k", "B", 300, 600), (3, "k", "C", 900, 600)]
    res = {r["write_id"]: r["accepted"] for r in reg.resolve_first_wins(_writes(spark, rows)).collect()}
    assert res == {1: True, 2: False, 3: True}
    resolved = reg.resolve_first_wins(_writes(spark, rows))
    expect_first = {299: "A", 599: "A", 600: None, 900: "C", 1500: None}
    expect_last = {299: "A", 599: "B", 600: "B", 900: "C", 1500: None}
    for t, want in expect_first.items():
        live = reg.live_at(resolved, F.lit(_ts(t))).collect()
        assert (live[0]["value"] if live else None) == want, t
    for t, want in expect_last.items():
        live = reg.last_wins_live(_writes(spark, rows), F.lit(_ts(t))).collect()
        assert (live[0]["value"] if live else None) == want, t


def test_first_wins_matches_fold_with_hot_key_and_ties(spark):
    rnd = random.Random(7)
    rows, wid = [], 0
    for key, n in (("stat_hot", 3000), ("bot_a", 60), ("stat_b", 40), ("BOT_a", 5)):
        t = 0
        for _ in range(n):
            t += rnd.choice([0, 0, 1, 5, 30, 200, 599, 600, 601, 1200])
            wid += 1
            rows.append((wid, key, f"v{wid}", t, rnd.choice([600, 600, 600, 60, 1, 0])))
    # A few ids out of time order.
    for i in range(0, len(rows) - 1, 97):
        a, b = rows[i], rows[i + 1]
        rows[i], rows[i + 1] = (b[0],) + a[1:], (a[0],) + b[1:]
    got = {r["write_id"]: r["accepted"]
           for r in reg.resolve_first_wins(_writes(spark, rows)).collect()}
    assert got == fold_first_wins(rows)


def fold_lives(rows):
    """Brute force lives: (set, start) -> (last write time, expiry, writes, members)."""
    lives = {}
    by_set = {}
    for r in rows:
        by_set.setdefault(r[1], []).append(r)
    for name, ws in by_set.items():
        expiry, start = None, None
        for wid, _, member, t, ttl in sorted(ws, key=lambda r: (r[3], r[0])):
            if expiry is None or t >= expiry:
                start = t
                lives[(name, start)] = [t, None, 0, set()]
            life = lives[(name, start)]
            expiry = t + ttl
            life[0], life[1] = t, expiry
            life[2] += 1
            life[3].add(member)
    return {k: (v[0], v[1], v[2], len(v[3])) for k, v in lives.items()}


def test_set_lives_match_fold(spark):
    rnd = random.Random(11)
    rows, wid = [], 0
    for name in ("statistics", "bots", "statistic"):
        t = 0
        for _ in range(400 if name != "statistic" else 20):
            t += rnd.choice([0, 0, 10, 60, 600, 1500])
            wid += 1
            rows.append((wid, name, f"m{rnd.randrange(30)}", t, rnd.choice([600, 600, 300, 0])))
    df = spark.createDataFrame([(i, s, m, _ts(t), ttl) for i, s, m, t, ttl in rows],
                               "write_id bigint, set_name string, member string, "
                               "written_at timestamp, ttl_s bigint")
    got = {}
    for r in sets.set_lives(df).collect():
        start = int((r["life_started_at"] - EPOCH).total_seconds())
        got[(r["set_name"], start)] = (int((r["last_write_at"] - EPOCH).total_seconds()),
                                       int((r["expired_at"] - EPOCH).total_seconds()),
                                       r["writes"], r["members"])
    assert got == fold_lives(rows)


def test_whole_set_expiry_cases(spark):
    rows = [(1, "s", "A", 0, 600), (2, "s", "B", 300, 600), (3, "s", "C", 900, 600)]
    df = spark.createDataFrame([(i, s, m, _ts(t), ttl) for i, s, m, t, ttl in rows],
                               "write_id bigint, set_name string, member string, "
                               "written_at timestamp, ttl_s bigint")
    expect = {299: {"A"}, 599: {"A", "B"}, 600: {"A", "B"}, 900: {"C"}, 1500: set()}
    for t, want in expect.items():
        got = {r["member"] for r in sets.live_members(df, F.lit(_ts(t))).collect()}
        assert got == want, t


def test_export_rows_are_the_live_entries(spark, data_root):
    from botsieve.plans import registry
    base = f"{data_root}/odd"
    rows = registry.registry_export_rows(spark, base)
    keys = rows.where("kind = 'key'")
    compact = registry.registry_compact(spark, base)
    assert keys.select(F.col("name").alias("key"), F.col("member").alias("value")) \
        .exceptAll(compact.select("key", "value")).count() == 0
    assert keys.count() == compact.count()
    members = rows.where("kind = 'set'").select(F.col("name").alias("set_name"), "member")
    live = registry.set_expiry(spark, base).select("set_name", "member")
    assert members.exceptAll(live).count() == 0 and live.exceptAll(members).count() == 0
    assert rows.where("ttl_s <= 0").count() == 0


def test_live_counts_at_mark_boundaries(spark):
    import tempfile
    from botsieve.plans import registry
    folder = tempfile.mkdtemp(prefix="live-")
    rows = [(1, "bot_a", "v", 1800, 3600),     # 00:30 to 01:30: live at 01:00 only
            (2, "stat_b", "v", 3600, 3600),    # written on the 01:00 mark, expires on 02:00
            (3, "BOT_c", "v", 0, 3600),        # expires exactly on the 01:00 mark
            (4, "bot_d", "v", 600, 10000),     # 00:10 to 02:56:40: live at 01:00 and 02:00
            (5, "bot_d", "v", 3700, 600),      # rejected: bot_d is still live
            (6, "x_e", "v", 7200, 1)]          # other key, live for one second at 02:00
    _writes(spark, rows).write.parquet(f"{folder}/registry_writes.parquet")
    got = {int((r["as_of"] - EPOCH).total_seconds()) // 3600:
           (r["live_bot_keys"], r["live_stat_keys"], r["live_other_keys"])
           for r in registry.registry_live_counts(spark, folder, "2024-03-04 01:00:00",
                                                  "2024-03-04 03:00:00").collect()}
    assert got == {1: (2, 1, 0), 2: (1, 0, 1), 3: (0, 0, 0)}
