"""Jobs that keep stored tables up to date: backfill, partial compaction, registry state.

Each job can be rerun: a rerun replaces the partitions or the state version it writes,
and input already applied changes nothing. Inputs that are also outputs are read into a
checkpoint first, so a job never overwrites a folder it is still reading.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsieve.operators import partials
from botsieve.operators import registry as reg
from botsieve.operators import sets
from botsieve.operators import windows as win
from botsieve.plans import files, stored
from botsieve.sinks.tables import overwrite_partitions, read_or_empty
from botsieve.session import shared_dir
from botsieve.settings import BOTS_SET, DEFAULT, DetectorSettings

PARTIAL_SCHEMA = ("ip string, window_start timestamp, window_end timestamp, event_count bigint, "
                  "click_count bigint, view_count bigint, categories array<bigint>, "
                  "batch_id bigint, window_date date")
COMPACT_SCHEMA = PARTIAL_SCHEMA.replace("batch_id", "last_batch_id")
STATE_SCHEMA = ("key string, value string, written_at timestamp, expires_at timestamp, "
                "write_id bigint")


def backfill(spark: SparkSession, base_dir: str, out_dir: str,
             settings: DetectorSettings = DEFAULT) -> None:
    """Write the backfilled window statistics and the quarantined lines.

    Statistics are partitioned by event_date and quarantined lines by the UTC date they
    landed; a rerun replaces the days it covers and never duplicates them.
    """
    # Both outputs come from one parse of the landed lines, kept for the two writes.
    parsed = files.parsed_landed_lines(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        events, quarantined = files.split_parsed_lines(parsed)
        overwrite_partitions(files.window_stats_of_events(events, settings),
                             f"{out_dir}/window_stats", "event_date")
        landed = win.utc_date("landed_at").alias("landed_date")
        overwrite_partitions(quarantined.select("*", landed), f"{out_dir}/quarantine", "landed_date",
                             covered=parsed.select(landed))
    finally:
        parsed.unpersist()


def merge_partials_into(spark: SparkSession, new_partials: DataFrame, store_dir: str) -> DataFrame:
    """Merge new partial window rows into the compacted table under ``store_dir``.

    The store keeps the distinct partial rows and the merged table, both partitioned by
    the UTC date of window_start. Only dates present in ``new_partials`` are rewritten.
    Because the merged rows are recomputed from the distinct partials, merging rows
    again, in any order or over any number of runs, gives the same table.
    """
    shared_dir(spark)
    new = new_partials.withColumn("window_date", win.utc_date("window_start"))
    dates = [r[0] for r in new.select("window_date").distinct().collect()]
    if not dates:
        return read_or_empty(spark, f"{store_dir}/compact", COMPACT_SCHEMA)
    old = read_or_empty(spark, f"{store_dir}/partials", PARTIAL_SCHEMA) \
        .where(F.col("window_date").isin(dates))
    combined = old.unionByName(new.select(*old.columns)).dropDuplicates().checkpoint(eager=True)
    overwrite_partitions(combined, f"{store_dir}/partials", "window_date")
    merged = partials.merged_windows(combined.drop("window_date"))
    compact = merged.select("ip", "window_start", "window_end", *partials.COUNTERS,
                            "categories", "last_batch_id",
                            win.utc_date("window_start").alias("window_date"))
    overwrite_partitions(compact, f"{store_dir}/compact", "window_date")
    return spark.read.parquet(f"{store_dir}/compact")


def _latest_version(spark: SparkSession, state_dir: str) -> int | None:
    try:
        return spark.read.parquet(f"{state_dir}/progress").select(F.max("version")).first()[0]
    except AnalysisException:
        return None


def apply_registry_writes(spark: SparkSession, writes: DataFrame, state_dir: str) -> DataFrame:
    """Upsert a batch of keyed-registry writes (for example one UTC day) into the state table.

    The state holds one row per live key under set-if-absent. Writes at or before the
    state's high-water mark (written_at, write_id) were applied before and are skipped,
    so re-applying a day changes nothing. Each application writes a new state version;
    entries expired at the newest write time are dropped.
    """
    return resolve_into_state(spark, writes, state_dir)[0]


def resolve_into_state(spark: SparkSession, writes: DataFrame, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """The state after ``apply_registry_writes``, and what became of each write that was new or still held (``resolve_first_wins``)."""
    shared_dir(spark)
    version = _latest_version(spark, state_dir)
    if version is None:
        state = spark.createDataFrame([], STATE_SCHEMA)
        mark = None
    else:
        state = spark.read.schema(STATE_SCHEMA).parquet(f"{state_dir}/state/version={version}")
        mark = spark.read.parquet(f"{state_dir}/progress").where(F.col("version") == version) \
            .select("mark_us", "mark_id").first()
    fresh = writes.select("write_id", "key", "value", "written_at", "ttl_s")
    if mark is not None:
        t = F.unix_micros("written_at")
        fresh = fresh.where((t > F.lit(mark[0]))
                            | ((t == F.lit(mark[0])) & (F.col("write_id") > F.lit(mark[1]))))
    fresh = fresh.checkpoint(eager=True)
    top = fresh.agg(F.max(F.struct(F.unix_micros("written_at").alias("t"),
                                   F.col("write_id").alias("id"))).alias("m")).first()["m"]
    if top is None:
        return state, reg.resolve_first_wins(fresh)
    carried = state.select("write_id", "key", "value", "written_at",
                           (F.unix_seconds("expires_at") - F.unix_seconds("written_at"))
                           .alias("ttl_s"))
    resolved = reg.resolve_first_wins(carried.unionByName(fresh))
    as_of = F.timestamp_micros(F.lit(top["t"]))
    live = reg.live_at(resolved, as_of).select("key", "value", "written_at", "expires_at",
                                                "write_id")
    new_version = 0 if version is None else version + 1
    live.write.mode("overwrite").parquet(f"{state_dir}/state/version={new_version}")
    progress = spark.createDataFrame(
        [(new_version, int(top["t"]), int(top["id"]))],
        T.StructType([T.StructField(n, T.LongType()) for n in ("version", "mark_us", "mark_id")]))
    progress.write.mode("append").parquet(f"{state_dir}/progress")
    return spark.read.schema(STATE_SCHEMA).parquet(f"{state_dir}/state/version={new_version}"), resolved


def apply_registry_by_day(spark: SparkSession, writes: DataFrame, state_dir: str) -> DataFrame:
    """Apply a write log one UTC day at a time, in time order; returns the final state."""
    days = sorted(r[0] for r in writes.select(win.utc_date("written_at").alias("d"))
                  .distinct().collect())
    state = None
    for day in days:
        state = apply_registry_writes(
            spark, writes.where(win.utc_date("written_at") == F.lit(day)), state_dir)
    return state if state is not None else spark.createDataFrame([], STATE_SCHEMA)


def fill_sets(spark: SparkSession, base_dir: str, store_dir: str, at: datetime | None = None,
              settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Add the lines of the stored windows to the stored sets 'statistics' and 'bots'; returns the live members.

    The store is the log of all writes. A run at ``at`` (now by default) restarts the time to live
    of both sets, so earlier members stay if they were still live; a run repeated for the same
    moment replaces its own writes.
    """
    at = int((at or datetime.now(timezone.utc)).timestamp() * 1e6)
    members = stored.statistics_set(spark, base_dir).unionByName(stored.bots_set(spark, base_dir, settings))
    ttl = F.when(F.col("set_name") == BOTS_SET, settings.bot_ttl_s).otherwise(settings.stat_ttl_s)
    members.select("set_name", "member", F.timestamp_micros(F.lit(at)).alias("written_at"), ttl.cast("bigint").alias("ttl_s")) \
        .write.mode("overwrite").parquet(f"{store_dir}/write={at}")
    return live_set_members(spark, store_dir, at)


def live_set_members(spark: SparkSession, store_dir: str, at: int) -> DataFrame:
    """Members of the stored sets that are live at ``at``, in microseconds since the epoch."""
    writes = spark.read.parquet(store_dir).where(F.col("write") <= at)
    return sets.life_members(writes).where(F.unix_micros("expires_at") > at).drop("live")
