"""Named sets whose members expire together.

Every write to a set sets the set's expiry to written_at + ttl_s (even if earlier than
before). A write at or after the expiry in force, or the set's first write, starts a new
life holding only its member; any other write adds its member to the current life.

Whether a write starts a life depends only on the previous write of its set, so lives
are found with ordered scans (``operators.ordered.carry``) rather than a fold. There are
only a handful of sets, each one a very busy key, so the scans go over pieces of equal size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.operators.ordered import carry, in_pieces
from botsieve.session import shared_dir


def _expiry() -> Column:
    return F.col("written_at") + F.make_dt_interval(secs=F.col("ttl_s"))


def with_lives(writes: DataFrame) -> DataFrame:
    """Each write with ``life_started_at`` and ``life_start_id`` of the life it belongs to."""
    order = ["written_at", "write_id"]
    w = in_pieces(writes.select("write_id", "set_name", "member", "written_at", "ttl_s"), ["set_name"], order) \
        .withColumn("_expires", _expiry())
    prev = carry(w, ["set_name"], "piece", order, "_expires", "_prev_expires", inclusive=False)
    starts = prev.withColumn(
        "_start", F.when(F.col("_prev_expires").isNull()
                         | (F.col("written_at") >= F.col("_prev_expires")),
                         F.struct(F.col("written_at").alias("t"), F.col("write_id").alias("id"))))
    lives = carry(starts, ["set_name"], "piece", order, "_start", "_life", inclusive=True)
    return lives.select("write_id", "set_name", "member", "written_at", "ttl_s",
                        F.col("_life.t").alias("life_started_at"),
                        F.col("_life.id").alias("life_start_id"),
                        F.col("_expires").alias("expires_after"))


def set_lives(writes: DataFrame) -> DataFrame:
    """One row per (set, life): start, last write, expiry after it, writes, distinct members."""
    lives = with_lives(writes)
    pos = F.struct("written_at", "write_id")
    return lives.groupBy("set_name", "life_started_at", "life_start_id").agg(
        F.max("written_at").alias("last_write_at"),
        F.max_by("expires_after", pos).alias("expired_at"),
        F.count(F.lit(1)).alias("writes"),
        F.countDistinct("member").alias("members")).drop("life_start_id")


def live_members(writes: DataFrame, as_of: Column) -> DataFrame:
    """Distinct members of each set's life that is live at ``as_of``."""
    lives = with_lives(writes.where(F.col("written_at") <= as_of))
    pos = F.struct("written_at", "write_id")
    last = lives.groupBy("set_name").agg(
        F.max_by(F.struct("life_started_at", "life_start_id", "expires_after"), pos).alias("l"))
    live = last.where(as_of < F.col("l.expires_after")).select(
        "set_name", F.col("l.life_start_id").alias("life_start_id"),
        F.col("l.life_started_at").alias("life_started_at"),
        F.col("l.expires_after").alias("expires_at"))
    members = lives.select("set_name", "life_start_id", "member") \
        .join(live, ["set_name", "life_start_id"])
    return members.select("set_name", "member", "life_started_at", "expires_at").distinct()


def life_members(writes: DataFrame) -> DataFrame:
    """Distinct members of every life: ``set_name, life_started_at, member, expires_at, live``.

    ``writes`` has ``set_name, member, written_at, ttl_s``. Writes of a set at one instant belong
    to one life, so only a row for each instant is put in order. ``live`` says that the life
    outlasts the latest write of all sets.
    """
    shared_dir(writes.sparkSession)
    instants = writes.groupBy("set_name", "written_at").agg(F.max("ttl_s").alias("ttl_s")).select(
        F.unix_micros("written_at").alias("write_id"), "set_name", F.lit("").alias("member"), "written_at", "ttl_s")
    lives = with_lives(instants).select("set_name", "written_at", "life_started_at", "expires_after").checkpoint()
    latest = lives.agg(F.max(F.unix_micros("written_at"))).first()[0]
    ends = lives.groupBy("set_name", "life_started_at").agg(F.max_by("expires_after", "written_at").alias("expires_at"))
    # A life may have most of all members, so its end is joined to its instants, not to them.
    instants = lives.join(ends, ["set_name", "life_started_at"]).select("set_name", "written_at", "life_started_at", "expires_at")
    return (writes.select("set_name", "written_at", "member").join(instants, ["set_name", "written_at"])
            .select("set_name", "life_started_at", "member", "expires_at").distinct()
            .withColumn("live", F.col("expires_at") > F.timestamp_micros(F.lit(latest).cast("long"))))
