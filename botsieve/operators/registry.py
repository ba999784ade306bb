"""Expiring key-value registry semantics over a write log.

The log has one row per write: write_id, key, value, written_at, ttl_s. Writes of a key
are taken in order of (written_at, write_id).

Set-if-absent (first wins): a write is accepted only when no earlier accepted write of
its key is live at its time; an accepted write is live on [written_at, written_at + ttl).
Whether a write is accepted depends on the last *accepted* write, so it is a fold along
each key's history. It is computed in two distributed steps:

1. ``next``: for every write, the first write of its key at or after its expiry. If a
   write is accepted, ``next`` is exactly the next accepted write. This lookup uses
   ordered scans over pieces of equal size, so a busy key is spread over many tasks.
2. The accepted writes of a key are the chain first -> next -> next ...; it is found by
   pointer doubling (list ranking): ``log2(longest chain)`` rounds of joins on the unique
   write id, each round checkpointed to cut the lineage. No key is ever gathered in one
   place and the work is O(n log n) at most, whatever the key distribution.

Last wins (every write overwrites and restarts the TTL) is a plain per-key maximum.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.operators.ordered import carry, in_pieces
from botsieve.session import shared_dir

_MIN_ID = -(2 ** 63)


def _seconds(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.make_dt_interval(secs=col)


def expiry(written_at="written_at", ttl_s="ttl_s") -> Column:
    """The instant an entry written at ``written_at`` with ``ttl_s`` seconds expires."""
    return F.col(written_at) + _seconds(ttl_s)


def next_after_expiry(writes: DataFrame) -> DataFrame:
    """(write_id, next_id): the first write of the same key at or after the write's expiry.

    With a TTL of zero or less the entry is never live, and the next write is the one
    that follows it in order. next_id is null when there is none.
    """
    w = writes.select("write_id", "key", "written_at", "ttl_s")
    positive = F.col("ttl_s") > 0
    probes = w.select(
        "key",
        F.when(positive, expiry()).otherwise(F.col("written_at")).alias("t"),
        F.when(positive, F.lit(_MIN_ID)).otherwise(F.col("write_id")).cast("bigint").alias("id"),
        F.lit(1).alias("kind"),
        F.col("write_id").alias("src"),
        F.lit(None).cast("bigint").alias("val"))
    rows = w.select("key", F.col("written_at").alias("t"), F.col("write_id").alias("id"),
                    F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("src"),
                    F.col("write_id").alias("val"))
    order = ["t", "id", "kind"]
    both = in_pieces(rows.unionByName(probes), ["key"], order)
    # Backward carry: nearest write at or after each probe; at an equal (t, id) the write
    # sorts first, so a probe never finds the write it starts from.
    found = carry(both, ["key"], "piece", order, "val", "next_id",
                  inclusive=True, backward=True)
    return found.where(F.col("kind") == 1).select(F.col("src").alias("write_id"), "next_id")


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def longest_chain(writes: DataFrame) -> int:
    """An upper bound on the number of accepted writes of any key.

    A key accepts at most one write per write, and, when every TTL is positive, at most
    one per smallest TTL of its time span (accepted entries never overlap).
    """
    span_s = (F.max(F.unix_micros("written_at")) - F.min(F.unix_micros("written_at"))) / 1e6
    per_key = writes.groupBy("key").agg(F.count(F.lit(1)).alias("n"), span_s.alias("span"),
                                        F.min("ttl_s").alias("ttl"))
    bound = F.when(F.col("ttl") > 0,
                   F.least(F.col("n"), F.floor(F.col("span") / F.col("ttl")) + 1)) \
        .otherwise(F.col("n"))
    return int(per_key.agg(F.max(bound)).first()[0] or 0)


def first_wins_accepted(writes: DataFrame) -> DataFrame:
    """(write_id) of every accepted write under set-if-absent with per-write TTL."""
    shared_dir(writes.sparkSession)
    nxt = _checkpointed(next_after_expiry(writes))
    firsts = writes.groupBy("key").agg(
        F.min(F.struct("written_at", "write_id")).alias("f")).select(
        F.col("f.write_id").alias("write_id"))
    rounds = max(1, math.ceil(math.log2(longest_chain(writes) + 1)))
    # Jumps that lead nowhere are left out, so each table is smaller than the one before.
    jumps = [nxt.select("write_id", F.col("next_id").alias("to")).where("to is not null")]
    while len(jumps) < rounds:
        a, b = jumps[-1].alias("a"), jumps[-1].alias("b")
        doubled = _checkpointed(a.join(b, F.col("a.to") == F.col("b.write_id"))
                                .select(F.col("a.write_id").alias("write_id"), F.col("b.to").alias("to")))
        if doubled.isEmpty():
            break
        jumps.append(doubled)
    # From the longest jumps on: after those of length 2^k, every 2^k-th position of each chain is reached.
    reached = _checkpointed(firsts)
    for j in reversed(jumps):
        step = reached.join(j, "write_id").select(F.col("to").alias("write_id"))
        # Chains never revisit a write, so the new positions are disjoint from the old.
        reached = _checkpointed(reached.unionByName(step))
    return reached


def resolve_first_wins(writes: DataFrame) -> DataFrame:
    """Every write with ``accepted`` and, for accepted writes, ``expires_at``."""
    accepted = first_wins_accepted(writes).withColumn("accepted", F.lit(True))
    out = writes.join(accepted, "write_id", "left")
    acc = F.coalesce(F.col("accepted"), F.lit(False))
    return out.select("write_id", "key", "value", "written_at", "ttl_s", acc.alias("accepted"),
                      F.when(acc, expiry()).alias("expires_at"))


def live_at(resolved: DataFrame, as_of: Column) -> DataFrame:
    """Accepted entries live at ``as_of``: written_at <= as_of < expires_at."""
    return resolved.where(F.col("accepted") & (F.col("written_at") <= as_of)
                          & (as_of < F.col("expires_at")))


def last_wins_live(writes: DataFrame, as_of: Column) -> DataFrame:
    """Per key, its last write at or before ``as_of`` when that write is still live."""
    last = writes.where(F.col("written_at") <= as_of).groupBy("key").agg(
        F.max(F.struct("written_at", "write_id", "value", "ttl_s")).alias("w"))
    flat = last.select("key", "w.value", "w.written_at", expiry("w.written_at", "w.ttl_s")
                       .alias("expires_at"), "w.write_id")
    return flat.where(as_of < F.col("expires_at"))
