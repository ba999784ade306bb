"""Per-address window statistics: events, clicks, views and distinct categories.

One ``groupBy(ip, window)`` computes every measure in a single aggregate, so the plan
has one exchange. Counting and summing combine map-side; ``collect_set`` also keeps a
partial set per task, so a busy address only ships its distinct categories, never its
events. Tumbling windows come from ``F.window`` on a timestamp, aligned to the epoch,
which works on both batch tables and watermarked streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions import rules
from botsieve.operators.events import is_click
from botsieve.settings import DEFAULT, DetectorSettings

STATS_COLUMNS = ["ip", "window_start", "window_end", "event_count", "click_count", "view_count",
                 "categories"]


def _measures(cap: int | None = None) -> list[Column]:
    cats = F.sort_array(F.collect_set("category_id"))
    if cap is not None:
        cats = F.slice(cats, 1, cap)
    return [F.count(F.lit(1)).alias("event_count"),
            F.sum(is_click()).alias("click_count"),
            cats.alias("categories")]


def window_stats(events: DataFrame, time_col: str = "event_time", window_s: int = 10,
                 cap: int | None = None, keys: tuple[str, ...] = ("ip",)) -> DataFrame:
    """Counters and sorted distinct categories per key and tumbling window of ``time_col``.

    With ``cap`` the category list keeps only its ``cap`` smallest values; the verdict of
    a limit below ``cap`` is unchanged by it.
    """
    win = F.window(time_col, f"{int(window_s)} seconds")
    agg = events.groupBy(*keys, win.alias("window")).agg(*_measures(cap))
    return agg.select(*keys, F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "event_count", "click_count",
                      (F.col("event_count") - F.col("click_count")).alias("view_count"),
                      "categories")


def with_verdict(stats: DataFrame, settings: DetectorSettings = DEFAULT,
                 category_count: str | Column | None = None,
                 extra_rules: dict[str, Column | str] | None = None) -> DataFrame:
    """Add category_count (if missing) and is_bot under the settings' rules.

    ``extra_rules`` adds caller-supplied rules (name to a boolean Column or SQL text over
    the window columns); a window is a bot when any enabled or extra rule fires.
    """
    out = stats
    if category_count is None and "category_count" not in stats.columns:
        out = out.withColumn("category_count", F.size("categories").cast("bigint"))
    elif category_count is not None:
        out = out.withColumn("category_count", category_count)
    return out.withColumn("is_bot", rules.is_bot(settings, extra_rules))


def epoch_bucket(time_col: str | Column, bucket_s: int) -> Column:
    """Start of the epoch-aligned bucket of ``bucket_s`` seconds holding the timestamp."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    micros = F.unix_micros(t)
    size = F.lit(int(bucket_s) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def utc_date(time_col: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    micros = F.unix_micros(t)
    day = F.lit(86_400_000_000)
    days = F.call_function("div", micros - F.pmod(micros, day), day)
    return F.date_from_unix_date(days.cast("int"))
