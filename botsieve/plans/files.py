"""Batch jobs over landed log files (``log_lines``): cleaning, publishing and backfill.

A landed file is identified by its name. A name can land more than once (the same
lines, later); only its earliest landing is ingested, and rows repeated exactly in the
listing count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions import parsing
from botsieve.functions.cleaning import clean_line
from botsieve.operators import windows as win
from botsieve.settings import DEFAULT, TOPIC, DetectorSettings
from botsieve.sources import tables
from botsieve.sources.spool import earliest_landing


def clean_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listed line, repeats included, with its JSON-array framing removed."""
    lines = tables.log_lines(spark, base_dir)
    return lines.select("file_name", "line_no", "landed_at", clean_line("value").alias("value"))


def _as_topic_record(lines: DataFrame) -> DataFrame:
    return lines.withColumn("topic", F.lit(TOPIC)) \
        .withColumn("msg_key", F.lit(None).cast("binary")) \
        .withColumn("value", clean_line("value").cast("binary"))


def topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listed line as a record for the topic: no key, the cleaned line as UTF-8 bytes."""
    recs = _as_topic_record(tables.log_lines(spark, base_dir))
    return recs.select("file_name", "line_no", "landed_at", "topic", "msg_key", "value")


def ingest_log_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic records for the lines of each file's earliest landing, each line once."""
    lines = earliest_landing(tables.log_lines(spark, base_dir))
    recs = _as_topic_record(lines)
    return recs.select("file_name", "line_no", "topic", "msg_key", "value")


def ingested_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw lines of each file's earliest landing, unchanged, each line once."""
    lines = earliest_landing(tables.log_lines(spark, base_dir))
    return lines.select("file_name", "line_no", "value", "landed_at")


def _parsed_lines(lines: DataFrame) -> DataFrame:
    cleaned = lines.withColumn("text", clean_line("value"))
    parsed = parsing.with_event_fields(cleaned, text_col="text")
    return parsed.withColumn("event_time", parsing.event_time("unix_time"))


def file_ingest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: landings, and line counts by outcome for its earliest landing."""
    all_lines = tables.log_lines(spark, base_dir)
    landings = all_lines.groupBy("file_name").agg(
        F.countDistinct("landed_at").alias("landings"),
        F.min("landed_at").alias("first_landed_at"))
    first = all_lines.join(landings, "file_name") \
        .where(F.col("landed_at") == F.col("first_landed_at")) \
        .distinct()
    parsed = _parsed_lines(first)
    status = F.col("status")
    valid_time = F.when(status == parsing.STATUS_VALID, F.col("event_time"))
    return parsed.groupBy("file_name", "landings", "first_landed_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(status == parsing.STATUS_EMPTY, F.lit(1))).alias("empty_lines"),
        F.count(F.when(status == parsing.STATUS_VALID, F.lit(1))).alias("valid_lines"),
        F.count(F.when(status.isin(parsing.STATUS_BLANK, parsing.STATUS_INVALID), F.lit(1)))
        .alias("invalid_lines"),
        F.min(valid_time).alias("min_event_time"), F.max(valid_time).alias("max_event_time"))


def parsed_landed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file's earliest landing, line by line, cleaned and parsed (status, reason, event)."""
    return _parsed_lines(earliest_landing(tables.log_lines(spark, base_dir)))


def split_parsed_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid events and quarantined lines of parsed landed lines.

    Lines that are empty after cleaning are dropped; the others must be valid events.
    """
    events = parsed.where(F.col("status") == parsing.STATUS_VALID)
    quarantined = parsed.where(F.col("status").isin(parsing.STATUS_BLANK, parsing.STATUS_INVALID)) \
        .select("file_name", "line_no", "landed_at", "value", "reason")
    return events, quarantined


def backfill_events(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid events and quarantined lines from each file's earliest landing."""
    return split_parsed_lines(parsed_landed_lines(spark, base_dir))


def backfill_window_stats(spark: SparkSession, base_dir: str,
                          settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Per address and event-time window from the landed files, with verdict and UTC date.

    No watermark applies: every window is kept, however far in the future.
    """
    events, _ = backfill_events(spark, base_dir)
    return window_stats_of_events(events, settings)


def window_stats_of_events(events: DataFrame, settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Backfill statistics of parsed events: windows, verdict and UTC date of the window."""
    stats = win.with_verdict(win.window_stats(events, "event_time", settings.window_s), settings)
    return stats.select(*win.STATS_COLUMNS, "is_bot",
                        win.utc_date("window_start").alias("event_date"))
