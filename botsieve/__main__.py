"""Command line: run a report or a job with spark-submit or python -m botsieve.

    python -m botsieve report detect_bots --tables /data/tables --out /data/out/bots
    python -m botsieve backfill --tables /data/tables --out /data/out/backfill
    python -m botsieve compact --tables /data/tables --store /data/compacted
    python -m botsieve registry-state --tables /data/tables --store /data/registry_state
    python -m botsieve fill-sets --tables /data/tables --store /data/sets
    python -m botsieve detect-stream --records /data/topic_records --out /data/out \\
        --checkpoint /shared/ckpt/detector
    python -m botsieve detect-stream --broker broker:9092 --every 10 --clock arrival --partitions 8 \\
        --client mystore:connect --out /data/out --checkpoint /shared/ckpt/detector

Reports are written as Parquet, replacing the output folder.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from botsieve.plans import files, maintenance, registry, stored, topic
from botsieve.session import build_session
from botsieve.sources import tables

REPORTS = {
    "parse_events": topic.parse_events,
    "rejected_events": topic.rejected_events,
    "parse_events_strict": topic.parse_events_strict,
    "parse_events_compat": topic.parse_events_compat,
    "drop_empty_messages": topic.drop_empty_messages,
    "topic_decode": topic.topic_decode,
    "classify_events": topic.classify_events,
    "event_time": topic.event_time,
    "message_quality_by_partition": topic.message_quality_by_partition,
    "quarantine_summary": topic.quarantine_summary,
    "ip_counters": topic.ip_counters,
    "category_sets": topic.category_sets,
    "category_sets_capped": topic.category_sets_capped,
    "event_window_stats": topic.event_window_stats,
    "arrival_window_stats": topic.arrival_window_stats,
    "detect_bots": topic.detect_bots,
    "daily_bot_verdicts": topic.daily_bot_verdicts,
    "bot_windows_per_ip": topic.bot_windows_per_ip,
    "rule_hit_summary": topic.rule_hit_summary,
    "arrival_time_verdicts": topic.arrival_time_verdicts,
    "clock_verdict_diff": topic.clock_verdict_diff,
    "statistics_registry": topic.statistics_registry,
    "bot_registry": topic.bot_registry,
    "custom_rules": topic.custom_rules,
    "stream_late_data": topic.stream_late_data,
    "arrival_delay_quantiles": topic.arrival_delay_quantiles,
    "window_load_quantiles": topic.window_load_quantiles,
    "approx_category_counts": topic.approx_category_counts,
    "approx_active_ips": topic.approx_active_ips,
    "merge_window_stats": stored.merge_window_stats,
    "compact_window_stats": stored.compact_window_stats,
    "summary_lines": stored.summary_lines,
    "registry_keys": stored.registry_keys,
    "statistics_set": stored.statistics_set,
    "bots_set": stored.bots_set,
    "rule_event_rate": stored.rule_event_rate,
    "rule_click_view": stored.rule_click_view,
    "rule_categories": stored.rule_categories,
    "stored_window_bots": stored.stored_window_bots,
    "clean_log_lines": files.clean_log_lines,
    "topic_records": files.topic_records,
    "ingest_log_files": files.ingest_log_files,
    "ingested_lines": files.ingested_lines,
    "file_ingest_audit": files.file_ingest_audit,
    "backfill_window_stats": files.backfill_window_stats,
    "registry_first_wins": registry.registry_first_wins,
    "registry_last_wins": registry.registry_last_wins,
    "registry_lookup": registry.registry_lookup,
    "registry_compact": registry.registry_compact,
    "registry_live_counts": registry.registry_live_counts,
    "registry_churn": registry.registry_churn,
    "registry_export_rows": registry.registry_export_rows,
    "screened_traffic": registry.screened_traffic,
    "set_expiry": registry.set_expiry,
    "set_lives": registry.set_lives,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="botsieve", description="Click-stream bot detection jobs.")
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("report", help="write one report as Parquet")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    r.add_argument("--out", required=True)
    b = sub.add_parser("backfill", help="backfill window statistics from landed log files")
    b.add_argument("--tables", required=True)
    b.add_argument("--out", required=True)
    c = sub.add_parser("compact", help="merge stored partial statistics into the compacted table")
    c.add_argument("--tables", required=True)
    c.add_argument("--store", required=True)
    s = sub.add_parser("registry-state", help="apply the keyed-registry write log day by day")
    s.add_argument("--tables", required=True)
    s.add_argument("--store", required=True)
    f = sub.add_parser("fill-sets", help="add the lines of the stored windows to the stored sets")
    f.add_argument("--tables", required=True)
    f.add_argument("--store", required=True)
    d = sub.add_parser("detect-stream", help="bot detector over a topic or stored topic records")
    origin = d.add_mutually_exclusive_group(required=True)
    origin.add_argument("--records", help="folder or file of topic records (Parquet)")
    origin.add_argument("--broker", help="bootstrap servers to subscribe to (needs the Kafka connector)")
    d.add_argument("--out", required=True)
    d.add_argument("--checkpoint", required=True)
    d.add_argument("--max-files-per-trigger", type=int, default=None)
    d.add_argument("--clock", choices=["event", "arrival"], default="event",
                   help="event time with a watermark, or arrival time with the named sets")
    d.add_argument("--every", type=float, default=None, metavar="SECONDS",
                   help="keep running, with a batch at this interval (default: stop after the backlog)")
    d.add_argument("--partitions", type=int, default=None,
                   help="partitions of the topic; the arrival clock waits for all of them")
    d.add_argument("--client", default=None, metavar="MODULE:FUNCTION",
                   help="makes a client of the key-value store that the registries are written to as well")
    i = sub.add_parser("ingest", help="publish log files landed in a spool folder")
    i.add_argument("--spool", required=True)
    i.add_argument("--checkpoint", required=True)
    target = i.add_mutually_exclusive_group(required=True)
    target.add_argument("--out", help="Parquet table of topic records")
    target.add_argument("--broker", help="bootstrap servers to publish to (needs the Kafka connector)")
    return p


def _detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a detector until its backlog is read, or for good with ``--every``."""
    from botsieve.sources.topic import broker_stream, stored_records_stream
    from botsieve.streaming import detector
    from botsieve.streaming.arrival import ArrivalDetector
    source = (broker_stream(spark, args.broker) if args.broker
              else stored_records_stream(spark, args.records, args.max_files_per_trigger))
    trigger = {"processingTime": f"{args.every} seconds"} if args.every else {"availableNow": True}
    store = None
    if args.client:
        module, function = args.client.split(":")
        store = getattr(importlib.import_module(module), function)
    if args.clock == "event":
        detector.await_all(detector.start_event_time_detector(source, args.out, args.checkpoint, trigger=trigger, store=store))
    else:
        arrival = ArrivalDetector(args.out, partitions=args.partitions, store=store)
        detector.await_all([arrival.start(source, args.checkpoint, trigger)])
        if args.records:  # a replay ends here; a topic goes on with the next run
            arrival.close(spark)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen report or job; returns the exit code."""
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command == "report":
        REPORTS[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.command == "backfill":
        maintenance.backfill(spark, args.tables, args.out)
    elif args.command == "compact":
        maintenance.merge_partials_into(spark, tables.window_stats(spark, args.tables), args.store)
    elif args.command == "registry-state":
        maintenance.apply_registry_by_day(spark, tables.registry_writes(spark, args.tables),
                                          args.store)
    elif args.command == "fill-sets":
        maintenance.fill_sets(spark, args.tables, args.store)
    elif args.command == "detect-stream":
        _detect(spark, args)
    elif args.command == "ingest":
        from botsieve.streaming import detector, ingest
        start, to = ((ingest.start_ingest_to_broker, args.broker) if args.broker
                     else (ingest.start_ingest_to_table, args.out))
        detector.await_all([start(spark, args.spool, to, args.checkpoint)])
    return 0


if __name__ == "__main__":
    sys.exit(main())
