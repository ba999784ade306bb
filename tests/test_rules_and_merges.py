"""Click/view flags, the three rules and their boundaries, and partial merges."""

import datetime

from pyspark.sql import functions as F

from botsieve.functions import rules
from botsieve.operators import events as ev
from botsieve.operators import partials
from botsieve.operators import windows as win
from botsieve.settings import DEFAULT

T0 = 1700000000


def _events(spark, rows):
    df = spark.createDataFrame(rows, "unix_time bigint, category_id bigint, ip string, type string")
    return df.withColumn("event_time", F.timestamp_seconds("unix_time"))


def test_click_view_flags(spark):
    ev_df = _events(spark, [(T0, 1000, "b", "click"), (T0, 1000, "b", "view"),
                            (1, 1, "a", "Click"), (1, 1, "a", " click"), (1, 1, "a", "purchase")])
    got = [(r["type"], r["click_count"], r["view_count"]) for r in ev.classify_events(ev_df).collect()]
    assert got == [("click", 1, 0), ("view", 0, 1), ("Click", 0, 1), (" click", 0, 1),
                   ("purchase", 0, 1)]


def test_each_rule_alone_on_stored_aggregates(spark):
    # One row just within and one just beyond each limit: 10 events, quotient 3, 10 categories.
    rows = [("events-in", 10, 0, 10, [7]), ("events-out", 11, 0, 11, [7]), ("ratio-in", 8, 6, 2, [7]), ("ratio-out", 9, 8, 2, [7]),
            ("no-views", 2, 2, 0, [7]), ("categories-in", 10, 0, 10, list(range(10))), ("categories-out", 10, 0, 10, list(range(11)))]
    df = spark.createDataFrame(rows, "ip string, event_count bigint, click_count bigint, "
                                     "view_count bigint, categories array<bigint>")
    df = df.withColumn("category_count", F.size("categories"))
    assert {r["ip"] for r in df.where(rules.is_bot(DEFAULT)).collect()} == {"events-out", "ratio-out", "no-views", "categories-out"}


def test_rule_boundaries_from_events(spark):
    rows = [(T0, 1000, "10.0.0.1", "click")] + [(T0, 1000, "10.0.0.1", "view")] * 3
    rows += [(T0, 1000, "10.0.0.2", "click")]
    rows += [(T0, 1000, "10.0.0.3", "click")] * 7 + [(T0, 1000, "10.0.0.3", "view")] * 2
    rows += [(T0, 1000, "10.0.0.4", "click")] * 8 + [(T0, 1000, "10.0.0.4", "view")] * 2
    rows += [(T0, 1000 + k, "10.0.0.5", "view") for k in range(10)]
    rows += [(T0, 1000, "10.0.0.6", "view")] * 11
    rows += [(T0, 1000 + k, "10.0.0.7", "view") for k in range(11)]
    rows += [(T0, 1000, "10.0.0.8", "Click"), (T0, 1000, "10.0.0.8", "purchase")]
    rows += [(T0 + 9, 1000, "10.0.0.9", "click"), (T0 + 10, 1000, "10.0.0.9", "view")]
    stats = win.with_verdict(win.window_stats(_events(spark, rows), "event_time", 10), DEFAULT)
    got = {(r["ip"], int(r["window_start"].replace(tzinfo=datetime.timezone.utc).timestamp())):
           (r["event_count"], r["click_count"], r["view_count"], r["category_count"], r["is_bot"])
           for r in stats.collect()}
    w0 = T0 - T0 % 10
    assert got[("10.0.0.1", w0)] == (4, 1, 3, 1, False)
    assert got[("10.0.0.2", w0)] == (1, 1, 0, 1, True)
    assert got[("10.0.0.3", w0)] == (9, 7, 2, 1, False)
    assert got[("10.0.0.4", w0)] == (10, 8, 2, 1, True)
    assert got[("10.0.0.5", w0)] == (10, 0, 10, 10, False)
    assert got[("10.0.0.6", w0)] == (11, 0, 11, 1, True)
    assert got[("10.0.0.7", w0)] == (11, 0, 11, 11, True)
    assert got[("10.0.0.8", w0)] == (2, 0, 2, 1, False)
    assert got[("10.0.0.9", w0)] == (1, 1, 0, 1, True)
    assert got[("10.0.0.9", w0 + 10)] == (1, 0, 1, 1, False)


def test_capped_categories_keep_the_smallest_and_the_verdict(spark):
    rows = [(T0, c, "a", "view") for c in (5, 3, 9, 1, 7, 3)]
    capped = win.window_stats(_events(spark, rows), "event_time", 10, cap=2).first()
    exact = win.window_stats(_events(spark, rows), "event_time", 10).first()
    assert list(capped["categories"]) == [1, 3]
    assert list(exact["categories"]) == [1, 3, 5, 7, 9]
    # With limit 1 both the capped and exact sets are over the limit.
    assert len(capped["categories"]) > 1 and len(exact["categories"]) > 1


def _partials(spark, rows):
    return spark.createDataFrame(rows, "ip string, window_start timestamp, window_end timestamp, "
                                       "event_count bigint, click_count bigint, view_count bigint, "
                                       "categories array<bigint>, batch_id bigint")


def test_merge_adds_counters_and_unites_sets(spark):
    ws, we = datetime.datetime(2024, 3, 4), datetime.datetime(2024, 3, 4, 0, 0, 10)
    rows = [("x", ws, we, 7, 3, 4, [40, 20], 1), ("x", ws, we, 2, 2, 0, [30, 20], 2),
            ("x", ws, we, 2, 2, 0, [30, 20], 2),  # a retried write: counted once
            ("x", ws, we, 5, 0, 4, None, 3), ("x", ws, we, 0, 0, 0, [], 4)]
    m = partials.merged_windows(_partials(spark, rows)).first()
    assert (m["event_count"], m["click_count"], m["view_count"]) == (14, 5, 8)
    assert list(m["categories"]) == [20, 30, 40] and m["partials"] == 4 and m["last_batch_id"] == 4


def test_merge_ignores_row_order_and_partitioning(spark, data_root):
    from botsieve.sources import tables
    stats = tables.window_stats(spark, f"{data_root}/odd")
    a = partials.merged_windows(stats)
    b = partials.merged_windows(stats.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_small_windows_merge_into_the_large_one(spark, data_root):
    """Merging 10-second statistics per hour equals aggregating the events per hour."""
    from botsieve.plans import topic
    base = f"{data_root}/sf0.001"
    small = topic.event_window_stats(spark, base).withColumn("batch_id", F.lit(1).cast("bigint"))
    hourly_from_small = partials.merge_partials(
        small.withColumn("h", win.epoch_bucket("window_start", 3600)), ["ip", "h"]) \
        .select("ip", "h", "event_count", "click_count", "view_count", "categories")
    hourly = win.window_stats(topic.parse_events(spark, base), "event_time", 3600) \
        .select("ip", F.col("window_start").alias("h"), "event_count", "click_count",
                "view_count", "categories")
    assert hourly_from_small.exceptAll(hourly).count() == 0
    assert hourly.exceptAll(hourly_from_small).count() == 0


def test_caller_supplied_rules(spark):
    rows = [(T0, 1000, "a", "click")] * 2 + [(T0, 1000, "a", "view")] * 2 + [(T0, 1001, "b", "view")]
    stats = win.window_stats(_events(spark, rows), "event_time", 10)
    settings = DEFAULT.with_(rules=())
    extra = {"many_clicks": "click_count >= 2", "busy": F.col("event_count") > 3}
    judged = win.with_verdict(stats, settings, extra_rules=extra)
    fired = judged.select("ip", "is_bot", rules.rules_fired(settings, extra).alias("fired"))
    got = {r["ip"]: (r["is_bot"], list(r["fired"])) for r in fired.collect()}
    assert got == {"a": (True, ["many_clicks", "busy"]), "b": (False, [])}
    # With no rule enabled and none supplied, nothing is a bot.
    assert win.with_verdict(stats, settings).where("is_bot").count() == 0
