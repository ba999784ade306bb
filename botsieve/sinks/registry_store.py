"""Writing registry entries to an external key-value store.

The store is reached through a client made by a caller-supplied factory, so any client
with ``set``/``sadd``/``expire`` (a Redis client, for instance) fits. Rows are written
from the executors with one client per partition and a pipeline per batch of rows; no
row passes through the driver.

Per-key entries: ``set(key, value, px=ttl_ms, nx=first_wins)``, so with ``first_wins``
an existing live key is left alone and its expiry is not extended.
Per-set entries: ``sadd(set_name, member)`` for the batch, then ``expire(set_name, ttl)``
once per set touched, restarting the whole set's timer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame


def _pipeline(client):
    return client.pipeline() if hasattr(client, "pipeline") else client


def _flush(pipe) -> None:
    if hasattr(pipe, "execute"):
        pipe.execute()


def write_keyed(entries: DataFrame, client_factory: Callable[[], object], first_wins: bool = True,
                batch_size: int = 500) -> None:
    """Write (key, value, ttl_s) rows as keys with a per-key time to live."""
    rows = entries.select("key", "value", "ttl_s")

    def write_partition(part: Iterable) -> None:
        client = client_factory()
        pipe = _pipeline(client)
        pending = 0
        for r in part:
            pipe.set(r["key"], r["value"], px=int(r["ttl_s"]) * 1000, nx=first_wins)
            pending += 1
            if pending >= batch_size:
                _flush(pipe)
                pending = 0
        _flush(pipe)
        if hasattr(client, "close"):
            client.close()

    rows.foreachPartition(write_partition)


def write_sets(members: DataFrame, client_factory: Callable[[], object],
               batch_size: int = 500) -> None:
    """Write (set_name, member, ttl_s) rows into named sets, restarting each set's timer."""
    rows = members.select("set_name", "member", "ttl_s")

    def write_partition(part: Iterable) -> None:
        client = client_factory()
        pipe = _pipeline(client)
        ttl_of: dict[str, int] = {}
        pending = 0
        for r in part:
            pipe.sadd(r["set_name"], r["member"])
            ttl_of[r["set_name"]] = int(r["ttl_s"])
            pending += 1
            if pending >= batch_size:
                _flush(pipe)
                pending = 0
        for name, ttl in ttl_of.items():
            pipe.expire(name, ttl)
        _flush(pipe)
        if hasattr(client, "close"):
            client.close()

    rows.foreachPartition(write_partition)
