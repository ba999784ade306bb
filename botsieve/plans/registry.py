"""Reports over the registries' write logs (``registry_writes`` and ``set_writes``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators import events as ev
from botsieve.operators import registry as reg
from botsieve.operators import sets
from botsieve.operators.ordered import time_bucket
from botsieve.settings import BOT_PREFIX, STAT_PREFIX
from botsieve.sources import tables

# Instant at which the registry is inspected by the lookup reports.
DEFAULT_AS_OF = "2024-03-05 12:00:00"


def utc_instant(ts: str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' as a UTC instant."""
    return F.to_timestamp(F.lit(ts + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def registry_first_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each keyed-registry write with its set-if-absent outcome and expiry."""
    resolved = reg.resolve_first_wins(tables.registry_writes(spark, base_dir))
    return resolved.select("write_id", "key", "value", "written_at", "accepted", "expires_at")


def registry_last_wins(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Live entries at ``as_of`` when every write overwrites and restarts the TTL."""
    return reg.last_wins_live(tables.registry_writes(spark, base_dir), utc_instant(as_of))


def registry_lookup(spark: SparkSession, base_dir: str, prefix: str = BOT_PREFIX,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Live first-wins entries at ``as_of`` whose key starts with ``prefix`` (case-sensitive)."""
    # Other keys and later writes change nothing, so they go before keys are resolved.
    writes = tables.registry_writes(spark, base_dir) \
        .where(F.col("key").startswith(prefix) & (F.col("written_at") <= utc_instant(as_of)))
    live = reg.live_at(reg.resolve_first_wins(writes), utc_instant(as_of))
    return live.select("key", "value", "written_at", "expires_at")


def registry_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact state of the registry: live first-wins entries at the latest write."""
    writes = tables.registry_writes(spark, base_dir)
    as_of = writes.agg(F.max(F.unix_micros("written_at"))).first()[0]
    schema = "key string, value string, written_at timestamp, expires_at timestamp, write_id bigint"
    if as_of is None:
        return spark.createDataFrame([], schema)
    live = reg.live_at(reg.resolve_first_wins(writes), F.timestamp_micros(F.lit(as_of)))
    return live.select("key", "value", "written_at", "expires_at", "write_id")


def registry_live_counts(spark: SparkSession, base_dir: str,
                         first_mark: str = "2024-03-04 01:00:00",
                         last_mark: str = "2024-03-06 00:00:00",
                         step_s: int = 3600) -> DataFrame:
    """Live keys at each hour mark, split into bot, statistics and other keys.

    Each accepted entry is expanded into the marks it covers (written_at <= mark <
    expires_at); accepted entries of one key never overlap, so counting entries per mark
    counts keys.
    """
    resolved = reg.resolve_first_wins(tables.registry_writes(spark, base_dir)) \
        .where(F.col("accepted"))
    step_us = int(step_s) * 1_000_000
    start_us = F.unix_micros(utc_instant(first_mark))
    end_us = F.unix_micros(utc_instant(last_mark))
    w_us = F.unix_micros("written_at")
    e_us = F.unix_micros("expires_at")
    # First mark at or after written_at, last mark strictly before expires_at.
    lo = F.greatest(start_us, start_us + F.call_function(
        "div", w_us - start_us + F.lit(step_us - 1), F.lit(step_us)) * F.lit(step_us))
    hi = F.least(end_us, start_us + F.call_function(
        "div", e_us - F.lit(1) - start_us, F.lit(step_us)) * F.lit(step_us))
    covered = resolved.where((e_us > start_us) & (w_us <= end_us)) \
        .select("key", lo.alias("lo"), hi.alias("hi")) \
        .where(F.col("lo") <= F.col("hi")) \
        .select("key", F.explode(F.sequence("lo", "hi", F.lit(step_us))).alias("mark_us"))
    kind = (F.when(F.col("key").startswith(BOT_PREFIX), F.lit("bot"))
            .when(F.col("key").startswith(STAT_PREFIX), F.lit("stat")).otherwise(F.lit("other")))
    counts = covered.groupBy("mark_us").agg(
        F.count(F.when(kind == "bot", F.lit(1))).alias("live_bot_keys"),
        F.count(F.when(kind == "stat", F.lit(1))).alias("live_stat_keys"),
        F.count(F.when(kind == "other", F.lit(1))).alias("live_other_keys"))
    marks = spark.range(1).select(
        F.explode(F.sequence(start_us, end_us, F.lit(step_us))).alias("mark_us"))
    out = marks.join(counts, "mark_us", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(F.timestamp_micros("mark_us").alias("as_of"),
                      *[F.coalesce(F.col(c), zero).alias(c)
                        for c in ("live_bot_keys", "live_stat_keys", "live_other_keys")])


def registry_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key prefix and UTC hour of writing: set-if-absent writes accepted and rejected.

    The prefix is 'bot_', 'stat_' or 'other' (case-sensitive). A high share of rejected
    writes means detectors keep re-reporting addresses whose entries are still live.
    """
    resolved = reg.resolve_first_wins(tables.registry_writes(spark, base_dir))
    prefix = (F.when(F.col("key").startswith(BOT_PREFIX), F.lit(BOT_PREFIX))
              .when(F.col("key").startswith(STAT_PREFIX), F.lit(STAT_PREFIX))
              .otherwise(F.lit("other")))
    hour = F.timestamp_micros(F.unix_micros("written_at")
                              - F.pmod(F.unix_micros("written_at"), F.lit(3_600_000_000)))
    return resolved.groupBy(prefix.alias("prefix"), hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("writes"),
        F.count(F.when(F.col("accepted"), F.lit(1))).alias("accepted"),
        F.count(F.when(~F.col("accepted"), F.lit(1))).alias("rejected"))


def registry_export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a key-value store should hold at the latest write: keys and set members.

    One row per live first-wins key (kind 'key') and per member of each live set (kind
    'set'), with the time to live left at that instant, in whole seconds rounded up. These
    are the rows ``sinks.registry_store`` writes, one client per partition.
    """
    writes = tables.registry_writes(spark, base_dir)
    set_log = tables.set_writes(spark, base_dir)
    key_as_of = writes.agg(F.max(F.unix_micros("written_at"))).first()[0]
    set_as_of = set_log.agg(F.max(F.unix_micros("written_at"))).first()[0]
    schema = "kind string, name string, member string, ttl_s bigint"
    out = spark.createDataFrame([], schema)

    def left_s(as_of_us: int):
        remaining = F.unix_micros("expires_at") - F.lit(as_of_us)
        return F.call_function("div", remaining + F.lit(999_999), F.lit(1_000_000))

    if key_as_of is not None:
        live = reg.live_at(reg.resolve_first_wins(writes), F.timestamp_micros(F.lit(key_as_of)))
        out = out.unionByName(live.select(F.lit("key").alias("kind"), F.col("key").alias("name"),
                                          F.col("value").alias("member"),
                                          left_s(key_as_of).alias("ttl_s")))
    if set_as_of is not None:
        members = sets.live_members(set_log, F.timestamp_micros(F.lit(set_as_of)))
        out = out.unionByName(members.select(F.lit("set").alias("kind"),
                                             F.col("set_name").alias("name"), "member",
                                             left_s(set_as_of).alias("ttl_s")))
    return out


def set_expiry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members of each named set's live life at the latest write in the log."""
    writes = tables.set_writes(spark, base_dir)
    as_of = writes.agg(F.max(F.unix_micros("written_at"))).first()[0]
    if as_of is None:
        return spark.createDataFrame(
            [], "set_name string, member string, life_started_at timestamp, expires_at timestamp")
    return sets.live_members(writes, F.timestamp_micros(F.lit(as_of)))


def set_lives(spark: SparkSession, base_dir: str) -> DataFrame:
    """History of each named set's lives."""
    return sets.set_lives(tables.set_writes(spark, base_dir))


def registry_address_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live registry as a table: each address with its statistics as numbers and its bot entry."""
    live = registry_compact(spark, base_dir)
    form = r"(?s)\Aip: .*, event rate: ([0-9]+), clickRate: ([0-9]+), viewRate: ([0-9]+), categories: ([0-9]+)\z"
    is_stat, is_bot = F.col("key").startswith(STAT_PREFIX), F.col("key").startswith(BOT_PREFIX)
    prefix = F.when(is_stat, len(STAT_PREFIX)).otherwise(len(BOT_PREFIX))
    number = lambda i: F.max(F.when(is_stat & F.col("value").rlike(form), F.regexp_extract("value", form, i).try_cast("bigint")))
    return (live.where(is_stat | is_bot).withColumn("ip", F.col("key").substr(prefix + 1, F.length("key")))
            .groupBy("ip").agg(number(1).alias("event_count"), number(2).alias("click_count"), number(3).alias("view_count"),
                               number(4).alias("category_count"), F.max(is_bot).alias("is_bot"),
                               F.max(F.when(is_bot, F.col("expires_at"))).alias("bot_until")))


def screened_traffic(spark: SparkSession, base_dir: str, bucket_s: int = 3600) -> DataFrame:
    """Each valid event with whether its address is a registered bot when it arrives, and since when.

    Events meet registry entries by key and by the time buckets that an entry lives in, so a busy
    address is split by time. Entries of one key never overlap: an event has one at most.
    """
    writes = tables.registry_writes(spark, base_dir).where(F.col("key").startswith(BOT_PREFIX))
    last = F.timestamp_micros(F.unix_micros("expires_at") - 1)
    bots = (reg.resolve_first_wins(writes).where(F.col("accepted") & (F.col("expires_at") > F.col("written_at")))
            .select("key", F.col("written_at").alias("bot_since"), "expires_at",
                    F.explode(F.sequence(time_bucket("written_at", bucket_s), time_bucket(last, bucket_s))).alias("bucket")))
    events = (ev.valid_events(tables.log_messages(spark, base_dir))
              .withColumn("key", F.concat(F.lit(BOT_PREFIX), "ip")).withColumn("bucket", time_bucket("arrival_ts", bucket_s)))
    live = (F.col("bot_since") <= F.col("arrival_ts")) & (F.col("arrival_ts") < F.col("expires_at"))
    return (events.join(bots, (events["key"] == bots["key"]) & (events["bucket"] == bots["bucket"]) & live, "left")
            .select("partition", "offset", "arrival_ts", "ip", "category_id", "type", F.col("bot_since").isNotNull().alias("is_bot"), "bot_since"))
