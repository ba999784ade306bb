"""Approximate reports within their stated error, and plan shapes."""

import numpy as np
from pyspark.sql import functions as F

from botsieve.plans import topic


def _rank_bounds(values, q, slack=0.001):
    s = np.sort(np.asarray(values, dtype=float))
    n = len(s)
    lo = s[max(0, min(n - 1, int(np.floor((q - slack) * n)) - 1))]
    hi = s[max(0, min(n - 1, int(np.ceil((q + slack) * n))))]
    return lo, hi


def test_arrival_delay_quantiles_within_rank_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    events = topic.parse_events(spark, base).select(
        "partition", ((F.unix_micros("arrival_ts") - F.unix_micros("event_time")) / 1e6).alias("d"))
    by_part = {}
    for r in events.collect():
        by_part.setdefault(r["partition"], []).append(r["d"])
    for r in topic.arrival_delay_quantiles(spark, base).collect():
        vals = by_part[r["partition"]]
        assert r["events"] == len(vals) and abs(r["max_delay_s"] - max(vals)) < 1e-6
        for q, col in ((0.5, "p50_delay_s"), (0.95, "p95_delay_s"), (0.99, "p99_delay_s")):
            lo, hi = _rank_bounds(vals, q)
            assert lo - 1e-6 <= r[col] <= hi + 1e-6, (r["partition"], q, r[col], lo, hi)


def test_window_load_quantiles_within_rank_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    counts = [r["event_count"] for r in topic.event_window_stats(spark, base).collect()]
    r = topic.window_load_quantiles(spark, base).first()
    assert r["windows"] == len(counts) and r["max_events"] == max(counts)
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")):
        lo, hi = _rank_bounds(counts, q)
        assert lo <= r[col] <= hi, (q, r[col], lo, hi)


def test_distinct_estimates_within_tolerance(spark, data_root):
    base = f"{data_root}/sf0.01"
    exact = {(r["ip"], r["event_date"]): r["category_count"]
             for r in topic.category_sets(spark, base).collect()}
    for r in topic.approx_category_counts(spark, base).collect():
        e = exact[(r["ip"], r["event_date"])]
        assert abs(r["approx_categories"] - e) <= max(1, 0.1 * e)
    ev = topic.parse_events(spark, base)
    hourly = ev.groupBy(F.date_trunc("hour", "event_time").alias("h")) \
        .agg(F.count_distinct("ip").alias("n"), F.count("*").alias("events"))
    exact_h = {r["h"]: (r["n"], r["events"]) for r in hourly.collect()}
    for r in topic.approx_active_ips(spark, base).collect():
        n, events = exact_h[r["hour_start"]]
        assert r["events"] == events and abs(r["approx_ips"] - n) <= 0.05 * n


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_is_jvm_only_and_pruned(spark, data_root):
    df = topic.detect_bots(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    # Only the needed columns are read from the topic table.
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("msg_key" not in line and "topic" not in line for line in scan)


def test_daily_verdicts_parse_once_per_message(spark, data_root):
    df = topic.daily_bot_verdicts(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1 and plan.count("from_json") == 1


def test_quarantine_summary_counts_every_reject(spark, data_root):
    from botsieve.operators import events as ev
    from botsieve.sources import tables
    base = f"{data_root}/odd"
    summary = topic.quarantine_summary(spark, base)
    total = summary.agg(F.sum("messages")).first()[0]
    assert total == ev.rejected_messages(tables.log_messages(spark, base)).count()
    assert summary.where(F.col("reason").isNull()).count() == 0


def test_audit_plan_has_no_sort_aggregate(spark, data_root):
    from botsieve.plans import files
    df = files.file_ingest_audit(spark, f"{data_root}/sf0.001")
    assert "SortAggregate" not in _plan(df)
