"""Ordered scans within a key, without putting a whole key in one task.

Several registry questions need "the nearest earlier (or later) row of the same key":
the previous write of a set, the first write at or after an expiry. A window partitioned
by the key alone would send a busy key to one task. Instead the ordered rows are cut into
pieces of about equal row counts (``in_pieces``): a window per (key, piece) answers within
the piece, and a small table with one row per (key, piece) carries the answer across
pieces. A key has at most as many rows there as there are partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.session import shared_dir


def time_bucket(t: str | Column, bucket_s: int) -> Column:
    """Index of the epoch-aligned bucket of ``bucket_s`` seconds holding timestamp ``t``."""
    c = F.col(t) if isinstance(t, str) else t
    micros = F.unix_micros(c)
    size = F.lit(int(bucket_s) * 1_000_000)
    return F.call_function("div", micros - F.pmod(micros, size), size)


def in_pieces(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add ``piece``, which numbers runs of neighbouring rows in the order of ``keys``, then ``order``.

    Range partitioning samples the rows, so a piece holds about as many as any other even if
    one key, or one hour of it, has most of them. Rows that are equal in ``keys`` and ``order``
    share a piece. The result is checkpointed, as the numbers differ from run to run.
    """
    shared_dir(df.sparkSession)
    return df.repartitionByRange(*keys, *order).withColumn("piece", F.spark_partition_id()).checkpoint()


def carry(df: DataFrame, keys: list[str], bucket: str, order: list[str], value: str, out: str,
          inclusive: bool = True, backward: bool = False, highest: bool = False) -> DataFrame:
    """Add ``out``: the nearest non-null ``value`` of the same keys in ``order``.

    Forward (default) looks at rows at or before each row (strictly before when not
    ``inclusive``); ``backward`` looks at rows at or after it; ``highest`` takes the greatest
    value of those rows instead of the nearest. ``bucket`` must not decrease along ``order``
    (a piece of ``in_pieces``, or a time bucket where those have a bounded number of rows).
    Running frames are used in both directions: looking backward reverses the order
    instead of using an unbounded-following frame, whose cost grows quadratically.
    """
    def o(c: str) -> Column:
        return F.col(c).desc() if backward else F.col(c).asc()

    end = 0 if inclusive else -1
    inside = Window.partitionBy(*keys, bucket).orderBy(*[o(c) for c in order]) \
        .rowsBetween(Window.unboundedPreceding, end)
    def seen(c: str) -> Column:
        return F.max(c) if highest else F.last(c, ignorenulls=True)

    with_inside = df.withColumn("_inside", seen(value).over(inside))

    pos = F.struct(*[F.col(c) for c in order])
    has = F.col(value).isNotNull()
    pick = F.min_by if backward else F.max_by
    summary = F.max(value) if highest else pick(F.when(has, F.col(value)), F.when(has, pos))
    per_bucket = df.groupBy(*keys, bucket).agg(summary.alias("_bucket_last"))
    across = Window.partitionBy(*keys).orderBy(o(bucket)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = seen("_bucket_last").over(across)
    carried = per_bucket.select(*keys, bucket, before.alias("_before"))
    joined = with_inside.join(carried, [*keys, bucket], "left")
    both = F.greatest if highest else F.coalesce
    return joined.withColumn(out, both(F.col("_inside"), F.col("_before"))) \
        .drop("_inside", "_before")
