"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.session import shared_dir


#: Links that one task handles in a round; a small graph needs no shuffle at all.
LINKS_PER_TASK = 100_000


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then
    its smaller ones, over to the smallest node it knows. Links only ever shrink in number,
    and a node with very many links is served by aggregates and joins that Spark can split.
    Null ends and links of a node with itself say nothing and are ignored. Every round is
    checkpointed, so lost executors cost one round at most.
    """
    shared_dir(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct().checkpoint())
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        tasks = 1 + now[0] // LINKS_PER_TASK
        both = links.union(links.select("b", "a")).toDF("a", "b").coalesce(tasks)
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        # `larger` has every node's links to smaller ones only, so one more minimum per node suffices.
        larger = larger.coalesce(tasks).checkpoint()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = (larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").union(least.select("a", "least")).coalesce(tasks).distinct().coalesce(tasks).checkpoint())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)
