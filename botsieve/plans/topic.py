"""Batch reports over the topic table (``log_messages``).

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame. They share the parsing in ``operators.events`` and the window aggregate in
``operators.windows``, so a valid event means the same thing everywhere.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.functions import rules
from botsieve.functions.text import registry_key, summary_line
from botsieve.operators import events as ev
from botsieve.operators import windows as win
from botsieve.operators.ordered import carry, time_bucket
from botsieve.session import shared_dir
from botsieve.settings import BOT_PREFIX, DAILY, DEFAULT, STAT_PREFIX, DetectorSettings
from botsieve.sources import tables


def _events(spark: SparkSession, base_dir: str,
            keep: tuple[str, ...] = ev.POSITION_COLUMNS) -> DataFrame:
    return ev.valid_events(tables.log_messages(spark, base_dir), keep)


# Record columns carried by reports that need none, or only the arrival time.
NO_POSITION: tuple[str, ...] = ()
ARRIVAL_ONLY = ("arrival_ts",)


# ---------------------------------------------------------------- parsing stages

def drop_empty_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages with at least one byte, decoded; blank values pass."""
    return ev.drop_empty_messages(tables.log_messages(spark, base_dir)) \
        .select("partition", "offset", "value")


def topic_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic record with its value decoded from UTF-8 (invalid bytes become U+FFFD)."""
    return ev.decode_messages(tables.log_messages(spark, base_dir)) \
        .select("partition", "offset", "arrival_ts", "value")


def parse_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid log events with their topic position and event time."""
    return _events(spark, base_dir)


def rejected_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-empty messages that are not valid events, with a reason label."""
    return ev.rejected_messages(tables.log_messages(spark, base_dir))


def parse_events_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events; evaluating it fails if any non-empty message is invalid."""
    return ev.strict_events(tables.log_messages(spark, base_dir))


def parse_events_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the way a lenient schema-driven reader does, for comparison with the strict parse.

    unix_time is read as a timestamp (a number means epoch seconds, a string is parsed as
    a date-time), category_id as a 32-bit integer, and anything that does not fit becomes
    null instead of being rejected. Every non-empty message gives a row.
    """
    schema = "unix_time timestamp, category_id int, ip string, type string"
    decoded = ev.drop_empty_messages(tables.log_messages(spark, base_dir))
    parsed = decoded.select("partition", "offset",
                            F.from_json("value", schema, {"mode": "PERMISSIVE"}).alias("e"))
    return parsed.select("partition", "offset", "e.unix_time", "e.category_id", "e.ip", "e.type")


def classify_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid event with a 0/1 click counter and view counter."""
    return ev.classify_events(_events(spark, base_dir)) \
        .select("partition", "offset", "ip", "type", "click_count", "view_count")


def event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid event's epoch seconds and the matching timestamp."""
    return _events(spark, base_dir).select("partition", "offset", "unix_time", "event_time")


def message_quality_by_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: empty, blank, invalid and valid counts, offset and arrival ranges."""
    parsed = ev.parse_messages(tables.log_messages(spark, base_dir))

    def count_status(name: str):
        return F.count(F.when(F.col("status") == name, F.lit(1))).alias(name)

    return parsed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        count_status("empty"), count_status("blank"), count_status("invalid"),
        count_status("valid"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"))


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reject reason and UTC hour of arrival: quarantined messages and partitions hit.

    Shows which producers' dirt dominates and when it started, to route fixes upstream.
    """
    rejected = ev.rejected_messages(tables.log_messages(spark, base_dir))
    return rejected.groupBy("reason", win.epoch_bucket("arrival_ts", 3600).alias("hour_start")) \
        .agg(F.count(F.lit(1)).alias("messages"),
             F.countDistinct("partition").alias("partitions"),
             F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"))


# ---------------------------------------------------------------- counters and sets

def ip_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per address over the whole topic: events, clicks and views."""
    agg = _events(spark, base_dir, NO_POSITION).groupBy("ip").agg(
        F.count(F.lit(1)).alias("event_count"), F.sum(ev.is_click()).alias("click_count"))
    return agg.withColumn("view_count", F.col("event_count") - F.col("click_count"))


def category_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per address and UTC day of event time: the sorted distinct categories."""
    events = _events(spark, base_dir, NO_POSITION) \
        .withColumn("event_date", win.utc_date("event_time"))
    agg = events.groupBy("ip", "event_date").agg(
        F.sort_array(F.collect_set("category_id")).alias("categories"))
    return agg.withColumn("category_count", F.size("categories").cast("bigint"))


def category_sets_capped(spark: SparkSession, base_dir: str,
                         settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Per address and event window: the limit + 1 smallest distinct categories."""
    cap = settings.category_limit + 1
    stats = win.window_stats(_events(spark, base_dir, NO_POSITION), "event_time",
                             settings.window_s, cap=cap)
    return stats.select(
        "ip", "window_start", "categories",
        F.size("categories").cast("bigint").alias("category_count"),
        (F.size("categories") > settings.category_limit).alias("over_limit"))


def event_window_stats(spark: SparkSession, base_dir: str,
                       settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Per address and event-time window, over the whole topic with no watermark."""
    return win.window_stats(_events(spark, base_dir, NO_POSITION), "event_time", settings.window_s)


def arrival_window_stats(spark: SparkSession, base_dir: str,
                         settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Per address and arrival-time window; event time plays no part."""
    return win.window_stats(_events(spark, base_dir, ARRIVAL_ONLY), "arrival_ts", settings.window_s)


def _counted_windows(events: DataFrame, time_col: str, window_s: int) -> DataFrame:
    """Counters and the number of distinct categories per (ip, window), without the list.

    Counting distinct values is planned as two hash aggregates around one exchange,
    which is cheaper than building the sorted lists when only their size matters.
    """
    w = F.window(time_col, f"{int(window_s)} seconds")
    agg = events.groupBy("ip", w.alias("window")).agg(
        F.count(F.lit(1)).alias("event_count"), F.sum(ev.is_click()).alias("click_count"),
        F.countDistinct("category_id").alias("category_count"))
    return agg.select("ip", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "event_count", "click_count",
                      (F.col("event_count") - F.col("click_count")).alias("view_count"),
                      "category_count")


def judged_windows(spark: SparkSession, base_dir: str,
                   settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Event-time windows with counters, category count, each rule's flag and is_bot."""
    stats = _counted_windows(_events(spark, base_dir, NO_POSITION), "event_time",
                             settings.window_s)
    rc = rules.rule_columns(settings)
    return (stats.withColumn("event_rule", rc["events"])
            .withColumn("click_view_rule", rc["click_view"])
            .withColumn("category_rule", rc["categories"])
            .withColumn("is_bot", rules.is_bot(settings)))


def detect_bots(spark: SparkSession, base_dir: str,
                settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Event-time windows per address that break at least one enabled rule."""
    return judged_windows(spark, base_dir, settings).where("is_bot").select(
        "ip", "window_start", "event_count", "click_count", "view_count", "category_count")


def daily_bot_verdicts(spark: SparkSession, base_dir: str,
                       settings: DetectorSettings = DAILY) -> DataFrame:
    """Per address and UTC day: counters and a verdict under the daily limits."""
    stats = _counted_windows(_events(spark, base_dir, NO_POSITION), "event_time",
                             settings.window_s)
    return stats.select("ip", F.col("window_start").alias("day_start"), "event_count",
                        "click_count", "view_count", "category_count",
                        rules.is_bot(settings).alias("is_bot"))


def bot_windows_per_ip(spark: SparkSession, base_dir: str,
                       settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Repeat offenders: active and flagged windows per address, first and last flagged."""
    judged = judged_windows(spark, base_dir, settings)
    bot_start = F.when(F.col("is_bot"), F.col("window_start"))
    per_ip = judged.groupBy("ip").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(bot_start).alias("bot_windows"),
        F.min(bot_start).alias("first_bot_window"),
        F.max(bot_start).alias("last_bot_window"))
    return per_ip.where(F.col("bot_windows") > 0)


def rule_hit_summary(spark: SparkSession, base_dir: str,
                     settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Per UTC hour of window start: windows, bot windows and hits of each rule."""
    judged = judged_windows(spark, base_dir, settings) \
        .withColumn("hour_start", win.epoch_bucket("window_start", 3600))

    def hits(c: str):
        return F.count(F.when(F.col(c), F.lit(1)))

    return judged.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("windows"), hits("is_bot").alias("bot_windows"),
        hits("event_rule").alias("event_rule"), hits("click_view_rule").alias("click_view_rule"),
        hits("category_rule").alias("category_rule"))


def arrival_time_verdicts(spark: SparkSession, base_dir: str,
                          settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Arrival-time windows with capped categories and the verdict the capped set gives."""
    cap = settings.category_limit + 1
    stats = win.window_stats(_events(spark, base_dir, ARRIVAL_ONLY), "arrival_ts",
                             settings.window_s, cap=cap)
    judged = win.with_verdict(stats, settings)
    return judged.select("ip", "window_start", "event_count", "click_count", "view_count",
                         "categories", "is_bot")


def clock_verdict_diff(spark: SparkSession, base_dir: str,
                       settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Address windows whose verdict differs between event-time and arrival-time windows.

    Both clocks are aggregated from one scan: each event is emitted once per clock,
    tagged, and a single aggregate per (clock, ip, window) feeds a second one per
    (ip, window) that lines the clocks up, so no join is needed.
    """
    events = _events(spark, base_dir, ARRIVAL_ONLY)
    both = events.select(
        "ip", "category_id", "type",
        F.explode(F.array(
            F.struct(F.lit("event").alias("clock"), F.col("event_time").alias("t")),
            F.struct(F.lit("arrival").alias("clock"), F.col("arrival_ts").alias("t")))).alias("c"))
    both = both.select("ip", "category_id", "type", "c.clock", "c.t")
    w = F.window("t", f"{int(settings.window_s)} seconds")
    per_clock = both.groupBy("clock", "ip", w.alias("window")).agg(
        F.count(F.lit(1)).alias("event_count"), F.sum(ev.is_click()).alias("click_count"),
        F.countDistinct("category_id").alias("category_count"))
    per_clock = per_clock.select(
        "clock", "ip", F.col("window.start").alias("window_start"), "event_count",
        rules.is_bot(settings, views=F.col("event_count") - F.col("click_count")).alias("is_bot"))

    def pick(clock: str, c: str):
        return F.max(F.when(F.col("clock") == clock, F.col(c)))

    lined = per_clock.groupBy("ip", "window_start").agg(
        F.coalesce(pick("event", "event_count"), F.lit(0).cast("bigint"))
        .alias("events_by_event_time"),
        F.coalesce(pick("arrival", "event_count"), F.lit(0).cast("bigint"))
        .alias("events_by_arrival"),
        F.coalesce(pick("event", "is_bot"), F.lit(False)).alias("bot_by_event_time"),
        F.coalesce(pick("arrival", "is_bot"), F.lit(False)).alias("bot_by_arrival"))
    return lined.where(F.col("bot_by_event_time") != F.col("bot_by_arrival"))


# ---------------------------------------------------------------- registry writes

def _registry_writes(stats: DataFrame, key_prefix: str, ttl_s: int, delay_s: int) -> DataFrame:
    """Registry writes of windows: key, value, written one watermark after the window ends."""
    key = registry_key(key_prefix)
    written = F.col("window_end") + F.make_dt_interval(secs=F.lit(delay_s))
    return stats.select(
        key.alias("key"), "window_start", summary_line().alias("value"),
        written.alias("written_at"),
        (written + F.make_dt_interval(secs=F.lit(ttl_s))).alias("expires_at"))


def statistics_registry(spark: SparkSession, base_dir: str,
                        settings: DetectorSettings = DEFAULT) -> DataFrame:
    """One keyed statistics write per event-time window, written one watermark after it ends."""
    stats = _counted_windows(_events(spark, base_dir, NO_POSITION), "event_time",
                             settings.window_s)
    return _registry_writes(stats, STAT_PREFIX, settings.stat_ttl_s, settings.watermark_s)


def bot_registry(spark: SparkSession, base_dir: str,
                 settings: DetectorSettings = DEFAULT) -> DataFrame:
    """One keyed bot write per event-time window that breaks a rule."""
    judged = judged_windows(spark, base_dir, settings).where("is_bot")
    return _registry_writes(judged, BOT_PREFIX, settings.bot_ttl_s, settings.watermark_s)


# ---------------------------------------------------------------- profiles

def custom_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bot detection once per named profile, reporting which enabled rules fired.

    Events are counted once per address, category and window of the greatest length that
    divides all profiles' window lengths; only these counts are then expanded to each
    length. So one scan serves every profile, and the driver sees window lengths alone.
    """
    profiles = tables.detector_profiles(spark, base_dir)
    lengths = sorted({int(r[0]) for r in profiles.select("window_s").distinct().collect()})
    if not lengths:
        return spark.createDataFrame([], _CUSTOM_RULES_SCHEMA)
    micros = F.unix_micros("event_time")
    counted = _events(spark, base_dir, NO_POSITION).groupBy(
        "ip", "category_id", (micros - F.pmod(micros, F.lit(math.gcd(*lengths) * 1_000_000))).alias("at_us")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(ev.is_click()).alias("clicks"))
    size = F.col("window_s") * F.lit(1_000_000)
    stats = counted.withColumn("window_s", F.explode(F.array(*[F.lit(n).cast("bigint") for n in lengths]))) \
        .groupBy("window_s", "ip", (F.col("at_us") - F.pmod("at_us", size)).alias("start_us")).agg(
            F.sum("n").alias("event_count"), F.sum("clicks").alias("click_count"),
            F.countDistinct("category_id").alias("category_count"))
    stats = stats.withColumn("view_count", F.col("event_count") - F.col("click_count"))
    joined = stats.join(profiles, "window_s")
    fired = {
        "events": rules.event_rule("event_count", F.col("event_limit")),
        "click_view": rules.click_view_rule("click_count", "view_count", F.col("click_view_limit")),
        "categories": rules.category_rule("category_count", F.col("category_limit")),
    }
    names = [F.when(cond & F.array_contains("rules", name), F.lit(name))
             for name, cond in fired.items()]
    out = joined.select(
        "profile", "ip",
        F.timestamp_micros("start_us").alias("window_start"),
        F.timestamp_micros(F.col("start_us") + size).alias("window_end"),
        "event_count", "click_count", "view_count", "category_count",
        F.filter(F.array(*names), lambda x: x.isNotNull()).alias("rules_fired"))
    return out.where(F.size("rules_fired") > 0)


_CUSTOM_RULES_SCHEMA = ("profile string, ip string, window_start timestamp, window_end timestamp, "
                        "event_count bigint, click_count bigint, view_count bigint, "
                        "category_count bigint, rules_fired array<string>")


# ---------------------------------------------------------------- late data and sketches

def stream_late_data(spark: SparkSession, base_dir: str, watermark_s: int = 10,
                     window_s: int = 10) -> DataFrame:
    """Per event window: events, events behind the watermark, and the largest lateness.

    The watermark seen by an event is the greatest event time among events that arrived
    strictly earlier, minus the delay. Events with the same arrival and event time are judged
    alike, so they are counted first, and only one row for each arrival instant is put in
    order. A minute holds no more instants than its clock has ticks, however many events.
    """
    shared_dir(spark)
    points = _events(spark, base_dir, ARRIVAL_ONLY).groupBy("arrival_ts", "event_time") \
        .agg(F.count(F.lit(1)).alias("n")).checkpoint()
    instants = points.groupBy("arrival_ts").agg(F.max("event_time").alias("latest")) \
        .withColumn("minute", time_bucket("arrival_ts", 60))
    seen = carry(instants, [], "minute", ["arrival_ts"], "latest", "seen", inclusive=False, highest=True)
    joined = points.join(seen.select("arrival_ts", "seen"), "arrival_ts")
    mark = F.col("seen") - F.make_dt_interval(secs=F.lit(watermark_s))
    lateness = (F.unix_micros(mark) - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    judged = joined.withColumn("lateness_s", F.when(F.col("event_time") < mark, lateness))
    w = F.window("event_time", f"{int(window_s)} seconds")
    per_window = judged.groupBy(w.alias("window")).agg(
        F.sum("n").alias("events"),
        F.sum(F.when(F.col("lateness_s").isNotNull(), F.col("n")).otherwise(0)).alias("late_events"),
        F.max("lateness_s").alias("max_lateness_s"))
    return per_window.where(F.col("late_events") > 0).select(
        F.col("window.start").alias("window_start"), "events", "late_events", "max_lateness_s")


def arrival_delay_quantiles(spark: SparkSession, base_dir: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Per topic partition: approximate quantiles of arrival delay behind event time.

    ``percentile_approx`` keeps a mergeable sketch per task, so a busy partition is
    combined map-side; its rank error is at most 1/accuracy of the row count.
    """
    events = _events(spark, base_dir, ("partition", "arrival_ts"))
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    qs = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    agg = events.groupBy("partition").agg(
        F.count(F.lit(1)).alias("events"), qs.alias("q"), F.max(delay).alias("max_delay_s"))
    return agg.select("partition", "events", F.col("q")[0].alias("p50_delay_s"),
                      F.col("q")[1].alias("p95_delay_s"), F.col("q")[2].alias("p99_delay_s"),
                      "max_delay_s")


def window_load_quantiles(spark: SparkSession, base_dir: str,
                          settings: DetectorSettings = DEFAULT,
                          accuracy: int = 10_000) -> DataFrame:
    """Distribution of events per (ip, event window): exact count and max, approximate quantiles."""
    w = F.window("event_time", f"{int(settings.window_s)} seconds")
    loads = _events(spark, base_dir, NO_POSITION).groupBy("ip", w).agg(F.count(F.lit(1)).alias("n"))
    qs = F.percentile_approx(F.col("n").cast("double"), [0.5, 0.9, 0.99, 0.999], accuracy)
    agg = loads.agg(F.count(F.lit(1)).alias("windows"), qs.alias("q"),
                    F.max("n").alias("max_events"))
    return agg.select("windows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"), F.col("q")[3].alias("p999"), "max_events")


def approx_category_counts(spark: SparkSession, base_dir: str, log_size: int = 14) -> DataFrame:
    """Per address and UTC day: exact events and a HyperLogLog count of categories.

    Sketches of few categories stay small; full ones have 2 ** ``log_size`` places (error 0.8%).
    """
    events = _events(spark, base_dir, NO_POSITION) \
        .withColumn("event_date", win.utc_date("event_time"))
    return events.groupBy("ip", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("category_id", log_size)).cast("double").alias("approx_categories"))


def approx_active_ips(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour of event time: exact events and a HyperLogLog++ count of addresses."""
    events = _events(spark, base_dir, NO_POSITION) \
        .withColumn("hour_start", win.epoch_bucket("event_time", 3600))
    return events.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("ip", rsd).cast("double").alias("approx_ips"))


# ---------------------------------------------------------------- attacks and clean traffic

def bot_episodes(spark: SparkSession, base_dir: str, settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Bot windows of each address joined into attacks.

    A bot window that starts before the bot entry of the one before it would expire, counted
    from that window's end, continues the attack.
    """
    bots = judged_windows(spark, base_dir, settings).where("is_bot")
    order = Window.partitionBy("ip").orderBy("window_start")
    gap = F.unix_micros("window_start") - F.unix_micros(F.lag("window_end").over(order))
    begins = F.coalesce(gap >= settings.bot_ttl_s * 1_000_000, F.lit(True)).cast("int")
    return (bots.withColumn("_begins", begins).withColumn("_episode", F.sum("_begins").over(order))
            .groupBy("ip", "_episode").agg(
                F.min("window_start").alias("episode_start"), F.max("window_end").alias("episode_end"),
                F.count(F.lit(1)).alias("bot_windows"), F.sum("event_count").alias("event_count"),
                F.sum("click_count").alias("click_count")).drop("_episode"))


def clean_category_traffic(spark: SparkSession, base_dir: str, settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Hourly traffic and click share of each category, with and without the events of bot windows.

    Events are counted per address, window and category first, so only counts meet the verdicts.
    """
    window = F.window("event_time", f"{int(settings.window_s)} seconds")
    counts = (_events(spark, base_dir, NO_POSITION)
              .groupBy("ip", "category_id", window.alias("window"), win.epoch_bucket("event_time", 3600).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("events"), F.sum(ev.is_click()).alias("clicks"))
              .withColumn("window_start", F.col("window.start")))
    bots = judged_windows(spark, base_dir, settings).where("is_bot").select("ip", "window_start", "is_bot")
    clean = lambda c: F.sum(F.when(F.col("is_bot").isNull(), F.col(c)).otherwise(0))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return (counts.join(bots, ["ip", "window_start"], "left").groupBy("hour_start", "category_id").agg(
                F.sum("events").alias("events"), F.sum("clicks").alias("clicks"),
                clean("events").alias("clean_events"), clean("clicks").alias("clean_clicks"))
            .withColumn("click_share", share("clicks", "events"))
            .withColumn("clean_click_share", share("clean_clicks", "clean_events")))
