"""How far the sources of a language differ in their words, and by which words."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.llm.terms import LETTERS, terms
from botsieve.session import shared_dir

#: Documents of a language that must hold a term for it to count.
LEAST_DOCUMENTS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: Shares of terms are whole numbers out of this one.
SCALE = 1_000_000_000
#: Distinct terms that a task counts before it passes the counts on.
COUNTED_TERMS = 400_000
#: Shares that a task compares at once: terms times sources.
COMPARED_SHARES = 2_000_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of (lang, source, term): occurrences, documents. Each group has an empty term."""
    found, holding = defaultdict(Counter), defaultdict(Counter)

    def taken() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in found.items():
            docs = holding[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(own), pa.string()), pa.array([source] * len(own), pa.string()),
                 pa.array(own.keys(), pa.binary()).cast(pa.string()), pa.array(own.values(), pa.int64()),
                 pa.array([docs[term] for term in own], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        found.clear()
        holding.clear()

    size = 0
    for batch in batches:
        for text, lang, source in zip(*(c.to_pylist() for c in batch.columns)):
            own, words = found[lang, source], terms(text, LETTERS)
            size -= len(own)
            own[b""] += 0
            own.update(words)
            size += len(own)
            holding[lang, source].update(set(words))
            if size > COUNTED_TERMS:
                yield from taken()
                size = 0
    yield from taken()


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term, n, sources) for each term that enough documents of a language hold.

    ``n`` counts its occurrences in the language and ``sources`` has (source, n) of each source with
    the term. A row with an empty term lists all sources of each language. Tasks count the terms
    that they read before anything is shuffled, so a very common term is one row a task and source.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = texts.select(F.col("text").cast("binary"), "lang", "source").mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    # Dealt by language and term, both sums need this one shuffle.
    return (counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
            .where((F.col("docs") >= least_documents) | (F.col("term") == "")).drop("docs"))


def share(n: str, all_: str) -> Column:
    """A term's smoothed share of all kept terms, exact at any count; ``all_`` has twice their number added."""
    return 1 + F.expr(f"cast({SCALE} * (cast({n} as decimal(27, 0)) + 2) as decimal(38, 0)) div cast({all_} as decimal(38, 0))")


def divergence(p: str, q: str) -> Column:
    """The squared difference of two shares over their sum, rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def source_pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language: their divergence over all its terms.

    ``groups`` has (lang, source, all). It goes to every task, as the result has its square. Tasks
    lay a block of terms out as a table of shares by source and compare its columns.
    """
    spark = counts.sparkSession
    sources = defaultdict(dict)
    for lang, source, all_, absent in groups.select("lang", "source", "all", share("0", "all").alias("absent")).where("all > 0").orderBy("lang", "source").toLocalIterator():
        sources[lang][source] = (len(sources[lang]), all_, absent)
    shared = spark.sparkContext.broadcast(dict(sources))

    def compared(lang: str, rows: list[list[dict]]) -> Iterator[pa.RecordBatch]:
        own = shared.value[lang]
        names, alls = list(own), np.array([x[1] for x in own.values()], np.int64)
        shares = np.tile(np.array([x[2] for x in own.values()], np.int64), (len(rows), 1))
        at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        column = np.array([own[x["source"]][0] for r in rows for x in r], np.int64)
        left, over = np.array([x["n"] + 2 for r in rows for x in r], np.int64), np.zeros(len(at), np.int64)
        for _ in range(3):  # three digits of the share at a time, as the whole product may not fit
            left = left * 1000
            over = over * 1000 + left // alls[column]
            left %= alls[column]
        shares[at, column] = over + 1
        for i in range(len(names) - 1):
            one, others = shares[:, i:i + 1], shares[:, i + 1:]
            value = ((others - one)**2 // (others + one)).sum(axis=0)
            n = len(value)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * n), pa.array(names[i:i + 1] * n), pa.array(names[i + 1:]), pa.array(value)],
                                             names=["lang", "source", "item", "value"])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(list)
        for batch in batches:
            for lang, own in zip(*(c.to_pylist() for c in batch.columns)):
                held[lang].append(own)
                if len(held[lang]) * len(shared.value[lang]) >= COMPARED_SHARES:
                    yield from compared(lang, held.pop(lang))
        for lang, rows in held.items():
            yield from compared(lang, rows)

    found = (counts.where("term <> ''").select("lang", "sources").mapInArrow(sums, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = found.union(found.select("lang", F.col("item"), F.col("source"), "value"))
    # Languages that keep no term still have pairs, all of them alike.
    bare = groups.where("all = 0")
    return both.union(bare.select("lang", "source").join(bare.select("lang", F.col("source").alias("item")), "lang")
                      .where("source <> item").select("lang", "source", "item", F.lit(0).cast("long")))


def source_terms(counts: DataFrame, groups: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, item, value) for the terms that set each source most apart from its language.

    Terms with equal counts in source and language form one cell, whose value is found once. Cells
    are ranked by value, and as many as hold the first ``top`` terms are opened again. So equal
    values beyond the last rank cost nothing but their cells.
    """
    found = (counts.where("term <> ''").select("lang", "term", F.col("n").alias("lang_n"), F.explode("sources").alias("own"))
             .select("lang", "own.source", "term", "own.n", "lang_n"))
    cell = ["lang", "source", "n", "lang_n"]
    values = (found.groupBy(*cell).agg(F.count("*").alias("terms")).join(groups, ["lang", "source"])
              .select(*cell, "terms", share("n", "all").alias("p"), share("lang_n", "lang_all").alias("q")).where("p > q")
              .select(*cell, "terms", divergence("p", "q").alias("value")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Every value has a term at least, so only the first few values can matter.
    opened = (values.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
              .withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= top)
              .withColumn("before", F.sum("terms").over(by_value) - F.col("terms")).where(F.col("before") < top)
              .select("lang", "source", "value"))
    cells = values.join(opened, ["lang", "source", "value"]).select(*cell, "value")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    return (found.join(cells, cell).withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= top)
            .select("lang", "source", F.col("term").alias("item"), "value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the words of each (lang, source) with other sources and with the whole language.

    ``docs`` has ``text, lang, source``; null counts as empty, and other columns are ignored. Terms
    are runs of letters, with A-Z in lower case; a language keeps those that at least
    ``least_documents`` of its rows hold. With N their occurrences in a source (or language) and V
    their number, a term's share there is 1 + floor(10^9 * (n + 2) / (N + 2 * V)), and two shares p
    and q differ by floor((p - q)^2 / (p + q)).

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has every other source of the
    language, with the sum over all its terms, 0 if it keeps none. Part ``term`` has the ``top``
    terms that a source uses more than its language. Ranks start at 1 for the largest value;
    equal ones go in the order of the items' bytes. An empty table has no rows.
    """
    shared_dir(docs.sparkSession)
    counts = term_counts(docs, least_documents).checkpoint()
    kept = counts.where("term <> ''")
    langs = kept.groupBy("lang").agg((F.sum("n") + 2 * F.count("*")).alias("lang_all"), (2 * F.count("*")).alias("twice"))
    used = kept.select("lang", F.explode("sources").alias("own")).groupBy("lang", "own.source").agg(F.sum("own.n").alias("used"))
    groups = (counts.where("term = ''").select("lang", F.explode("sources.source").alias("source"))
              .join(used, ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", (F.coalesce("used", F.lit(0)) + F.coalesce("twice", F.lit(0))).alias("all"), "lang_all").checkpoint())
    parts = (source_pairs(counts, groups).withColumn("part", F.lit("pair"))
             .unionByName(source_terms(counts, groups, top).withColumn("part", F.lit("term"))))
    rank = F.row_number().over(Window.partitionBy("part", "lang", "source").orderBy(F.desc("value"), "item"))
    return parts.select("lang", "source", "part", "item", "value", rank.alias("rank"))


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Divergence of the sources of the whole ``documents`` table."""
    return source_divergence(spark.read.parquet(f"{base_dir}/documents.parquet"))
