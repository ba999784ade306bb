"""Streaming: late data behind the watermark, emission once, restart, idempotent batches."""

import datetime
import json
import os
import tempfile
import time
from pyspark.sql import functions as F

from botsieve.operators import events as ev
from botsieve.operators import sets

SCHEMA = "topic string, partition int, offset bigint, arrival_ts timestamp, msg_key binary, value binary"


def _write_files(spark, folder, groups, first=0):
    """One Parquet file per group of event times, written in order."""
    offset = 0
    for n, times in enumerate(groups, first):
        rows = []
        for t in times:
            offset += 1
            value = json.dumps({"unix_time": t, "category_id": 1000, "ip": "10.0.0.1", "type": "view"})
            rows.append(("bot-logs", 0, offset, datetime.datetime(2024, 3, 4), None, value.encode()))
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/part{n}")
        os.utime(f"{folder}/part{n}", (n, n))
    return folder


def test_quarantine_parses_no_plain_events(spark):
    """Made-up messages: two plain events, a valid one with another member, and five that are no events."""
    event = b'{"unix_time": 5, "category_id": 1000, "ip": "10.0.0.1", "type": "view"}'
    values = [event, b" " + event, event[:-1] + b', "more": 1}', event + b",", event[:-1], b" ", b"\xff", b"[]", b"", None]
    rows = [("bot-logs", 0, n, datetime.datetime(2024, 3, 4), None, v) for n, v in enumerate(values)]
    messages = ev.without_plain_events(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r["offset"] for r in messages.collect()) == list(range(2, 10))
    assert sorted(r["offset"] for r in ev.rejected_messages(messages).collect()) == [3, 4, 5, 6, 7]


def _land_messages(spark, folder, n, batch):
    """Made-up messages (partition, arrival, type) as the n-th file of a topic."""
    rows = [("bot-logs", p, 10 * n + i, t, None, json.dumps(
        {"unix_time": 1, "category_id": 5, "ip": "10.0.0.9", "type": kind}).encode()) for i, (p, t, kind) in enumerate(batch)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/part{n}")
    os.utime(f"{folder}/part{n}", (n, n))


def test_members_of_a_long_life_are_spread_over_tasks(spark):
    writes = spark.range(2000).selectExpr("'bots' set_name", "cast(id as string) member", "timestamp_seconds(id div 20) written_at", "600L ttl_s")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        tasks = [r["count"] for r in sets.life_members(writes).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(tasks) == 2000 and max(tasks) < 1000
