"""Spool ingestion, backfill and compaction jobs, registry state upserts and the store writer."""

import datetime
import glob
import json
import os
import sys
import tempfile
import types

from pyspark.sql import functions as F

from botsieve.plans import files, maintenance, registry, stored
from botsieve.sinks import registry_store
from botsieve.sources import tables
from botsieve.streaming.ingest import start_ingest_to_table


def _land(folder, name, lines, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines))
    os.utime(path, (mtime, mtime))
    return path


# Made-up log files in the shape of a JSON-array spool.
FILE_A = ['[{"unix_time": 1, "category_id": 2, "ip": "a", "type": "view"},',
          '{"unix_time": 2, "category_id": 3, "ip": "b", "type": "click"},\r',
          '{"unix_time": 3, "category_id": 4, "ip": "c", "type": "view"}]']
FILE_B = ["[", '{"unix_time": 4, "category_id": 2, "ip": "a", "type": "view"}', "]"]
FILE_C = ["[]"]


def test_spool_stream_reads_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="spool-")
    spool = os.path.join(root, "spool")
    os.makedirs(spool)
    _land(spool, "a.json", FILE_A, 100)
    _land(spool, "b.json", FILE_B, 200)
    q = start_ingest_to_table(spark, spool, f"{root}/out", f"{root}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 2
    out = spark.read.parquet(f"{root}/out")
    got = sorted((os.path.basename(r["file_name"]), r["line_no"], bytes(r["value"]).decode())
                 for r in out.collect())
    assert got == [("a.json", 1, '{"unix_time": 1, "category_id": 2, "ip": "a", "type": "view"}'),
                   ("a.json", 2, '{"unix_time": 2, "category_id": 3, "ip": "b", "type": "click"},\r'),
                   ("a.json", 3, '{"unix_time": 3, "category_id": 4, "ip": "c", "type": "view"}'),
                   ("b.json", 1, ""),
                   ("b.json", 2, '{"unix_time": 4, "category_id": 2, "ip": "a", "type": "view"}'),
                   ("b.json", 3, "")]
    # A restart reads only new files; a file landing again under its name is not re-read.
    _land(spool, "a.json", FILE_A, 300)
    _land(spool, "c.json", FILE_C, 400)
    q = start_ingest_to_table(spark, spool, f"{root}/out", f"{root}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    out = spark.read.parquet(f"{root}/out")
    assert out.count() == 7
    assert out.where(F.col("file_name").endswith("c.json")).first()["value"] == b""


def test_backfill_rerun_replaces_days(spark, data_root):
    out = tempfile.mkdtemp(prefix="backfill-")
    base = f"{data_root}/sf0.001"
    maintenance.backfill(spark, base, out)
    maintenance.backfill(spark, base, out)
    written = spark.read.parquet(f"{out}/window_stats")
    assert written.count() == files.backfill_window_stats(spark, base).count()
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_backfill_rerun_empties_days_whose_lines_were_mended(spark):
    out, base = tempfile.mkdtemp(prefix="mended-"), tempfile.mkdtemp(prefix="mended-in-")
    good = '{"unix_time": 1, "category_id": 2, "ip": "a", "type": "view"}'

    def land(*lines):
        rows = [("a.log", i, line, datetime.datetime(2024, 3, day)) for i, (line, day) in enumerate(lines)]
        rows = [(f"{d.day}.log", i, line, d) for _, i, line, d in rows]
        spark.createDataFrame(rows, "file_name string, line_no bigint, value string, landed_at timestamp") \
            .write.mode("overwrite").parquet(f"{base}/log_lines.parquet")
        maintenance.backfill(spark, base, out)
        return sorted(r["value"] for r in spark.read.parquet(f"{out}/quarantine").collect())

    assert land(("broken", 4), ("worse", 5)) == ["broken", "worse"]
    # The first line was mended; the second day isn't part of the rerun.
    assert land((good, 4)) == ["worse"]


def test_compaction_merges_in_any_number_of_runs(spark, data_root):
    base = f"{data_root}/odd"
    stats = tables.window_stats(spark, base)
    one = maintenance.merge_partials_into(spark, stats, tempfile.mkdtemp(prefix="c1-"))
    store = tempfile.mkdtemp(prefix="c2-")
    first, second = stats.randomSplit([0.5, 0.5], seed=5)
    maintenance.merge_partials_into(spark, second, store)
    maintenance.merge_partials_into(spark, first, store)
    twice = maintenance.merge_partials_into(spark, first, store)
    expect = stored.compact_window_stats(spark, base)
    cols = expect.columns
    for got in (one.select(*cols), twice.select(*cols)):
        assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def test_registry_state_by_day_equals_whole_log(spark, data_root):
    base = f"{data_root}/sf0.001"
    writes = tables.registry_writes(spark, base)
    state_dir = tempfile.mkdtemp(prefix="state-")
    by_day = maintenance.apply_registry_by_day(spark, writes, state_dir)
    whole = registry.registry_compact(spark, base)
    assert by_day.exceptAll(whole).count() == 0 and whole.exceptAll(by_day).count() == 0
    # Re-applying the whole log changes nothing.
    again = maintenance.apply_registry_writes(spark, writes, state_dir)
    assert again.exceptAll(whole).count() == 0 and whole.exceptAll(again).count() == 0


def recording_client_factory(folder):
    """A factory of stand-in store clients that append each call to a file.

    The class is defined inside the factory so it travels to the workers by value.
    """

    class RecordingClient:
        def __init__(self):
            self.path = os.path.join(folder, f"calls-{os.getpid()}-{id(self)}.jsonl")
            self.fh = open(self.path, "a", encoding="utf-8")

        def set(self, key, value, px=None, nx=False):
            self.fh.write(json.dumps(["set", key, value, px, nx]) + "\n")

        def sadd(self, name, member):
            self.fh.write(json.dumps(["sadd", name, member]) + "\n")

        def expire(self, name, ttl):
            self.fh.write(json.dumps(["expire", name, ttl]) + "\n")

        def close(self):
            self.fh.close()

    return RecordingClient


def _calls(folder):
    out = []
    for p in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(p, encoding="utf-8") as fh:
            out += [json.loads(line) for line in fh]
    return out


def test_store_writer_one_client_per_partition(spark):
    folder = tempfile.mkdtemp(prefix="store-")
    entries = spark.createDataFrame([(f"bot_{i}", f"v{i}", 600) for i in range(50)],
                                    "key string, value string, ttl_s int").repartition(4)
    registry_store.write_keyed(entries, recording_client_factory(folder))
    calls = _calls(folder)
    assert len(calls) == 50 and all(c[0] == "set" and c[3] == 600_000 and c[4] for c in calls)
    assert len(glob.glob(os.path.join(folder, "*.jsonl"))) <= 4
    members = spark.createDataFrame([("bots", f"m{i % 7}", 600) for i in range(30)],
                                    "set_name string, member string, ttl_s int").repartition(3)
    folder2 = tempfile.mkdtemp(prefix="store-")
    registry_store.write_sets(members, recording_client_factory(folder2))
    calls = _calls(folder2)
    assert sum(c[0] == "sadd" for c in calls) == 30
    assert 1 <= sum(c[0] == "expire" for c in calls) <= 3


def test_command_line_report(spark, data_root):
    from botsieve.__main__ import main
    out = tempfile.mkdtemp(prefix="cli-") + "/bots"
    assert main(["report", "detect_bots", "--tables", f"{data_root}/sf0.001", "--out", out]) == 0
    from botsieve.plans import topic
    written = spark.read.parquet(out)
    expect = topic.detect_bots(spark, f"{data_root}/sf0.001")
    assert written.exceptAll(expect).count() == 0 and expect.exceptAll(written).count() == 0


def test_a_second_run_extends_the_stored_sets(spark):
    base, store = tempfile.mkdtemp(prefix="sets-in-"), tempfile.mkdtemp(prefix="sets-")
    at = datetime.datetime(2024, 3, 4, 12, tzinfo=datetime.timezone.utc)

    def run(ip, seconds):
        rows = [(ip, at, at, 3, 1, 2, [1], 1), (f"bot {ip}", at, at, 30, 1, 29, [1], 1)]
        spark.createDataFrame(rows, "ip string, window_start timestamp, window_end timestamp, event_count bigint, click_count bigint, "
                                    "view_count bigint, categories array<bigint>, batch_id bigint").write.mode("overwrite").parquet(f"{base}/window_stats.parquet")
        live = maintenance.fill_sets(spark, base, store, at + datetime.timedelta(seconds=seconds)).collect()
        return sorted((r["set_name"], r["member"].split(",")[0]) for r in live)

    of = lambda *ips: sorted([("bots", f"ip: bot {ip}") for ip in ips] + [("statistics", f"ip: {x}{ip}") for ip in ips for x in ("", "bot ")])
    assert run("a", 0) == of("a")
    # Each run restarts the 600 seconds of all members; a repeated one changes nothing.
    assert run("b", 599) == of("a", "b") == run("b", 599)
    assert run("c", 1198) == of("a", "b", "c")
    assert run("d", 1798) == of("d")


def test_command_line_detectors_write_to_a_store(spark, data_root, monkeypatch):
    from botsieve.__main__ import main
    root = tempfile.mkdtemp(prefix="cli-store-")
    for clock in ("event", "arrival"):
        os.makedirs(f"{root}/{clock}-calls")
        module = types.ModuleType("made_up_store")
        module.connect = recording_client_factory(f"{root}/{clock}-calls")
        monkeypatch.setitem(sys.modules, "made_up_store", module)
        assert main(["detect-stream", "--records", f"{data_root}/sf0.001/log_messages.parquet", "--out", f"{root}/{clock}", "--clock", clock,
                     "--checkpoint", f"{root}/{clock}-checkpoint", "--client", "made_up_store:connect"]) == 0
    keyed, members = _calls(f"{root}/event-calls"), _calls(f"{root}/arrival-calls")
    assert len(keyed) == spark.read.parquet(f"{root}/event/registry").count() and all(c[0] == "set" and c[4] for c in keyed)
    assert sum(c[0] == "sadd" for c in members) == spark.read.parquet(f"{root}/arrival/sets").count()
    assert {c[1] for c in members if c[0] == "expire"} == {"statistics", "bots"}
