"""Classes of similar items out of candidate links, without comparing all pairs of a large group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.components import components

#: Items that one group of comparisons holds in memory, and that stream past them.
HELD, PASSING = 256, 4096


class Matcher(Protocol):
    """Compares items, given as bytes, with those it was made of."""

    def near(self, item: bytes) -> Iterable[int]:
        """Places of the held items that may match."""

    def confirm(self, place: int, item: bytes) -> bool:
        """Whether a held item matches."""


def _links(items: DataFrame, asked: DataFrame, matcher: Callable[[list[bytes]], Matcher]) -> DataFrame:
    """Confirmed links (a, b). asked: (id, group, part, slice, passing, class)."""

    def confirmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come sorted by group, held ones first. Classes that a link joins are one from then
        # on, and only items of different ones are compared: a group has fewer links than classes.
        group, held, match, joined, apart = None, [], None, {}, None

        def root(cls: int) -> int:
            while (above := joined.get(cls, cls)) != cls:
                joined[cls] = joined.get(above, above)
                cls = above
            return cls

        for batch in batches:
            found = []
            for own, passing, item, cls, data in zip(zip(batch["group"], batch["part"], batch["slice"]),
                                                     batch["passing"], batch["id"], batch["class"], batch["item"]):
                if own != group:
                    group, held, joined = own, [], {}
                if not passing:
                    held.append((item, cls, data))
                    match = apart = None
                    continue
                if apart is None:
                    apart = {root(x[1]) for x in held}
                if apart <= {root(cls)}:
                    continue
                if match is None:
                    match = matcher([x[2] for x in held])
                for i in match.near(data):
                    if (other := root(held[i][1])) != (mine := root(cls)) and match.confirm(i, data):
                        joined[other], apart = mine, None
                        found.append((held[i][0], item))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    rows = asked.join(items, "id")
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartition(n, "group", "part", "slice").sortWithinPartitions("group", "part", "slice", "passing")
            .mapInPandas(confirmed, "a long, b long"))


def _mixed_buckets(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """(id, group, class) for the buckets (leader, id, key) that hold several classes; of equal buckets one."""
    members = (buckets.select("key", "id").union(buckets.select("key", "leader")).distinct()
               .join(classes.select("id", "class"), "id").checkpoint())
    mixed = (members.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.bit_xor(F.xxhash64("id")).alias("x"),
                                        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")).where("low < high")
             .groupBy("x", "y").agg(F.min("key").alias("key")))
    return members.join(mixed.select("key"), "key").select("id", F.col("key").alias("group"), "class")


def confirmed_classes(stars: DataFrame, items_of: Callable[[DataFrame], DataFrame],
                      matcher: Callable[[list[bytes]], Matcher]) -> DataFrame:
    """(id, component) for items that matches lead to each other; the component is its smallest id.

    ``stars`` has links (leader, id) from one item of each bucket of candidates to the others of
    it, so that any two items which might match are in one family. ``items_of`` gets the ids of
    all these items and returns (id, item), with each item's bytes. Items in no class of two or
    more may be missing from the result.

    Matches are confirmed in two steps. The first compares each bucket with its leader, which
    joins nearly all of a large family into one class. The second compares the items outside a
    family's largest class with the whole family, in groups of bounded size: the result is the
    same as if all candidates were compared.

    ``stars`` may also have the ``key`` of each bucket. That says that any two items which match do
    share a bucket, so in the second step the items of a large family are compared within
    buckets only. Chains of unlike items make families that grow with the corpus, and comparing
    those whole would take its square.
    """
    stars = buckets = stars.where("leader <> id").distinct().checkpoint()
    if "key" in buckets.columns:
        stars = buckets.select("leader", "id").distinct().checkpoint()
    families = components(stars.toDF("a", "b")).toDF("id", "family").checkpoint()
    items = items_of(families.select("id")).checkpoint()
    zero, every = F.lit(0).cast("long"), lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    parts = stars.groupBy("leader").agg(F.ceil(F.count("*") / PASSING).alias("parts"))
    passing = stars.join(parts, "leader").select(
        "id", F.col("leader").alias("group"), F.pmod(F.xxhash64("id"), "parts").alias("part"), zero.alias("slice"),
        F.lit(True).alias("passing"), F.col("id").alias("class"))
    held = parts.select(F.col("leader").alias("id"), F.col("leader").alias("group"), every("parts").alias("part"), zero.alias("slice"),
                        F.lit(False).alias("passing"), F.col("leader").alias("class"))
    links = _links(items, passing.union(held), matcher).checkpoint()

    classes = (families.join(components(links).toDF("id", "class"), "id", "left")
               .select("id", "family", F.coalesce("class", "id").alias("class")).checkpoint())
    groups = classes.withColumnRenamed("family", "group")
    if "key" in buckets.columns:
        large = classes.groupBy("family").agg(F.count("*").alias("n")).where(F.col("n") > HELD).select("family").checkpoint()
        groups = (classes.join(large, "family", "left_anti").select("id", F.col("family").alias("group"), "class")
                  .union(_mixed_buckets(buckets, classes.join(large, "family", "left_semi"))).checkpoint())
    counts = groups.groupBy("group", "class").agg(F.count("*").alias("n"))
    main = (counts.groupBy("group").agg(F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("all")).where("main.n < all")
            .select("group", F.col("main.class").alias("main"), F.ceil((F.col("all") - F.col("main.n")) / HELD).alias("parts"),
                    F.ceil(F.col("all") / PASSING).alias("slices")))
    divided = groups.join(main, "group")
    held = divided.where("class <> main").select("id", "group", F.pmod(F.xxhash64("id"), "parts").alias("part"), every("slices").alias("slice"),
                                                 F.lit(False).alias("passing"), "class")
    passing = divided.select("id", "group", every("parts").alias("part"), F.pmod(F.xxhash64("id", F.lit(1)), "slices").alias("slice"),
                             F.lit(True).alias("passing"), "class")
    return components(links.union(_links(items, held.union(passing), matcher))).toDF("id", "component")
