"""Reports over stored window statistics (``window_stats``) written by earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions import rules
from botsieve.functions.text import bot_key, stat_key, summary_line
from botsieve.operators import partials
from botsieve.operators import windows as win
from botsieve.settings import BOTS_SET, DEFAULT, STATISTICS_SET, DetectorSettings
from botsieve.sources import tables


def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.window_stats(spark, base_dir)


def merge_window_stats(spark: SparkSession, base_dir: str, bucket_s: int = 3600) -> DataFrame:
    """Roll stored partials up into hourly statistics per address."""
    stats = _stored(spark, base_dir).withColumn(
        "hour_start", win.epoch_bucket("window_start", bucket_s))
    merged = partials.merge_partials(stats, ["ip", "hour_start"])
    return merged.select("ip", "hour_start", *partials.COUNTERS, "categories", "partials")


def compact_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """One merged row per stored (ip, window_start), with the last batch merged."""
    merged = partials.merged_windows(_stored(spark, base_dir))
    return merged.select("ip", "window_start", "window_end", *partials.COUNTERS, "categories",
                         "last_batch_id")


def summary_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored window's merged statistics as the registry's one-line value."""
    merged = partials.merged_windows(_stored(spark, base_dir))
    return merged.select("ip", "window_start", summary_line().alias("line"))


def registry_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and bot registry keys for every stored address, as exact text."""
    ips = _stored(spark, base_dir).select("ip").distinct()
    return ips.select("ip", stat_key().alias("stat_key"), bot_key().alias("bot_key"))


def statistics_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members of the 'statistics' set: distinct summary lines of the stored windows."""
    merged = partials.merged_windows(_stored(spark, base_dir))
    return merged.select(F.lit(STATISTICS_SET).alias("set_name"),
                         summary_line().alias("member")).distinct()


def bots_set(spark: SparkSession, base_dir: str, settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Members of the 'bots' set: distinct summary lines of stored windows that are bots."""
    merged = partials.merged_windows(_stored(spark, base_dir))
    return merged.where(rules.is_bot(settings)).select(
        F.lit(BOTS_SET).alias("set_name"), summary_line().alias("member")).distinct()


def rule_event_rate(spark: SparkSession, base_dir: str,
                    settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Merged stored windows whose event count is over the limit."""
    merged = partials.merged_windows(_stored(spark, base_dir), with_categories=False)
    return merged.where(rules.event_rule("event_count", settings.event_limit)) \
        .select("ip", "window_start", "event_count")


def rule_click_view(spark: SparkSession, base_dir: str,
                    settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Merged stored windows with no views or a whole click/view quotient over the limit."""
    merged = partials.merged_windows(_stored(spark, base_dir), with_categories=False)
    return merged.where(rules.click_view_rule("click_count", "view_count",
                                              settings.click_view_limit)) \
        .select("ip", "window_start", "click_count", "view_count")


def rule_categories(spark: SparkSession, base_dir: str,
                    settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Merged stored windows with more distinct categories than the limit."""
    merged = partials.merged_windows(_stored(spark, base_dir))
    return merged.where(rules.category_rule("category_count", settings.category_limit)) \
        .select("ip", "window_start", "category_count")


def stored_window_bots(spark: SparkSession, base_dir: str,
                       settings: DetectorSettings = DEFAULT) -> DataFrame:
    """Merged stored windows that break a rule, with the rules that fired."""
    merged = partials.merged_windows(_stored(spark, base_dir))
    out = merged.select("ip", "window_start", *partials.COUNTERS, "category_count",
                        rules.rules_fired(settings).alias("rules_fired"))
    return out.where(F.size("rules_fired") > 0)
