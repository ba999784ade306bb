"""Merging stored partial window statistics.

Streaming runs store one row per (ip, window, micro-batch). Rows equal in every column
are retried writes and count once; the remaining rows of a group are partial aggregates
that add up: counters sum and category lists unite.

The merge is one aggregate with map-side combining: each partial row is exploded into
its categories (one row for a null or empty list), and only the first exploded row of a
partial carries its counters. A busy address therefore never gathers its partial rows or
their lists in one place; each task ships per-group sums and a set of distinct ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTERS = ("event_count", "click_count", "view_count")


def distinct_partials(stats: DataFrame) -> DataFrame:
    """Drop retried writes: rows equal in every column (lists compared in order)."""
    return stats.dropDuplicates()


def merge_partials(stats: DataFrame, keys: list[str | Column], with_categories: bool = True,
                   extra: list[Column] | None = None) -> DataFrame:
    """Merge distinct partial rows per ``keys``.

    Output: the keys, summed counters, ``categories`` (sorted distinct ids, empty if none)
    and ``category_count`` when ``with_categories``, ``partials`` (distinct rows merged)
    and any ``extra`` aggregate columns.
    """
    rows = distinct_partials(stats)
    extra = list(extra or [])
    if not with_categories:
        return rows.groupBy(*keys).agg(
            *[F.sum(c).alias(c) for c in COUNTERS], F.count(F.lit(1)).alias("partials"), *extra)
    exploded = rows.select("*", F.posexplode_outer("categories").alias("_pos", "_cat"))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    merged = exploded.groupBy(*keys).agg(
        *[F.sum(F.when(first, F.col(c))).alias(c) for c in COUNTERS],
        F.sort_array(F.collect_set("_cat")).alias("categories"),
        F.count(F.when(first, F.lit(1))).alias("partials"), *extra)
    return merged.withColumn("category_count", F.size("categories").cast("bigint"))


def merged_windows(stats: DataFrame, with_categories: bool = True) -> DataFrame:
    """One merged row per stored (ip, window_start)."""
    extra = [F.max("window_end").alias("window_end"), F.max("batch_id").alias("last_batch_id")]
    return merge_partials(stats, ["ip", "window_start"], with_categories, extra)
