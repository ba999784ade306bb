"""Best matching documents for query texts: best-first search over intervals of posting lists."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.llm.terms import terms
from botsieve.session import scratch_path

#: Documents returned for each query.
TOP = 50
#: Weight of a document's length against the average, in percent.
LENGTH_WEIGHT = 50
#: Bytes of queries that are searched for in one pass over the documents.
BLOCK_BYTES = 2_000_000
#: Documents, and about how many postings, that are indexed and searched together.
SHARD_DOCUMENTS, SHARD_POSTINGS = 8192, 1_000_000
#: Intervals of a query that are split in one step.
STEP = 128


class Shard:
    """Posting lists of some documents, with a sparse table that finds the largest impact of any stretch.

    All lists lie behind each other, each in order of documents. ``table[k][i]`` is the place of the
    largest impact among the 2^k postings from i on, so two look-ups answer for any stretch.
    """

    def __init__(self, documents: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int, n_documents: int):
        order = np.argsort(term * n_documents + documents)
        self.documents, self.impact = documents[order], impact[order]
        self.n_documents = n_documents
        counts = np.bincount(term, minlength=n_terms)
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts
        self._keys = term[order] * n_documents + self.documents
        self.table = np.zeros((int(counts.max(initial=1)).bit_length(), len(order)), np.int32)
        self.table[0] = np.arange(len(order))
        for k in range(1, len(self.table)):
            span = 1 << k - 1
            left, right = self.table[k - 1, :-span], self.table[k - 1, span:]
            self.table[k, :-span] = np.where(self.impact[left] >= self.impact[right], left, right)

    def largest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and impact of the largest posting of each stretch; an empty stretch has impact 0."""
        length = end - start
        level = np.frexp(np.maximum(length, 1))[1] - 1
        left = self.table[level, np.minimum(start, len(self.impact) - 1)]
        right = self.table[level, np.maximum(end - (1 << level), 0)]
        a, b = self.impact[left], self.impact[right]
        return np.where(a >= b, left, right), np.where(length > 0, np.maximum(a, b), 0)

    def search(self, own: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of a query's best ``top``, and any that tie, if they score ``least`` (1 at least) or more.

        ``own`` has the numbers of the query's terms. The search starts from one interval of all documents. The largest impacts of an interval's
        postings add up to a bound for its documents. Intervals with the highest bounds are split
        first, at the document with the largest impact, which is scored; those that can't reach the
        best scores found so far are left.
        """
        own = own[self.starts[own] < self.ends[own]]
        if not len(own):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        base, first_at, last = own[:, None] * self.n_documents, self.starts[own][:, None], self.ends[own][:, None]
        # One row for each term, one column for each open interval.
        start, end = first_at, last
        place, value = self.largest(start, end)
        bound = value.sum(axis=0)
        documents, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(bound):
            order = np.argpartition(bound, len(bound) - STEP) if len(bound) > STEP else np.arange(len(bound))
            rest, best = order[:-STEP], order[-STEP:]
            split = self.documents[place[value[:, best].argmax(axis=0), best]]
            order = np.argsort(split)
            split, best = split[order], best[order]
            # Each list is cut where the split document stands, or would stand.
            cut = np.searchsorted(self._keys, (base + split).ravel()).reshape(len(own), len(split))
            at = np.minimum(cut, last - 1)
            there = self.documents[at] == split
            documents.append(split)
            scores.append(np.where(there, self.impact[at], 0).sum(axis=0))
            found = np.concatenate(scores)
            if len(found) >= top:
                least = max(least, int(np.partition(found, len(found) - top)[len(found) - top]))
            new_start, new_end = np.concatenate([start[:, best], cut + there], axis=1), np.concatenate([cut, end[:, best]], axis=1)
            new_place, new_value = self.largest(new_start, new_end)
            new_bound = new_value.sum(axis=0)
            new, rest = np.flatnonzero(new_bound >= least), rest[bound[rest] >= least]
            join = lambda old, added: np.concatenate([old[..., rest], added[..., new]], axis=-1)
            start, end, place, value, bound = (join(*x) for x in ((start, new_start), (end, new_end), (place, new_place), (value, new_value), (bound, new_bound)))
        documents, scores = np.concatenate(documents), np.concatenate(scores)
        good = scores >= least
        return documents[good], scores[good]


def _blocks(queries: DataFrame) -> Iterator[tuple[list[str | None], list[np.ndarray], dict[bytes, int]]]:
    """Blocks of queries of bounded size: their ids, the numbers of their terms, and the terms by number."""
    ids, own, vocabulary, size = [], [], {}, 0
    for item_id, text in queries.toLocalIterator():
        ids.append(item_id)
        own.append(np.array(sorted({vocabulary.setdefault(t, len(vocabulary)) for t in terms(text)}), np.int64))
        size += len(text or b"")
        if size >= BLOCK_BYTES:
            yield ids, own, vocabulary
            ids, own, vocabulary, size = [], [], {}, 0
    if ids:
        yield ids, own, vocabulary


def _index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts) for every document: how many terms it has, and those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            n, found, counts = [], [np.empty(0, np.int32)], [np.empty(0, np.int64)]
            for text in batch.column(1).to_pylist():
                words = terms(text)
                own = np.fromiter(map(number, words, repeat(-1)), np.int32, len(words))
                own, times = np.unique(own[own >= 0], return_counts=True)
                n.append(len(words))
                found.append(own)
                counts.append(times)
            ends = pa.array(np.cumsum([0, *map(len, found[1:])]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found))),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts)))], names=["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(indexed, "doc_id long, n long, terms array<int>, counts array<long>")


def _searched(index: DataFrame, ids: list[str | None], queries: list[np.ndarray], weights: np.ndarray, top: int) -> DataFrame:
    """(query, item_id, doc_id, score) for the best documents that each task finds. index: (doc_id, m, terms, counts)."""
    shared = index.sparkSession.sparkContext.broadcast((ids, queries, weights))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, weights = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)

        def take(rows: pa.Table) -> None:
            # Numbers follow the order of ids.
            rows = rows.sort_by("doc_id").combine_chunks()
            doc_ids, m = (rows[c].to_numpy() for c in ("doc_id", "m"))
            terms, counts = (rows[c].combine_chunks() for c in ("terms", "counts"))
            document = np.repeat(np.arange(len(rows)), terms.value_lengths().to_numpy(zero_copy_only=False))
            terms, counts = terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy()
            impact = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * m[document]))
            shard = Shard(document, terms, impact, len(weights), len(rows))
            for i, own in enumerate(queries):
                known, scores = best[i]
                # Documents seen before set the score that others have to reach.
                found, new = shard.search(own, top, int(scores[-1]) if len(scores) == top else 1)
                known, scores = np.concatenate([known, doc_ids[found]]), np.concatenate([scores, new])
                order = np.lexsort((known, -scores))[:top]
                best[i] = known[order], scores[order]

        held, documents, postings = [], 0, 0
        for batch in batches:
            for at in range(0, len(batch), SHARD_DOCUMENTS // 8):
                held.append(piece := batch.slice(at, SHARD_DOCUMENTS // 8))
                documents += len(piece)
                postings += len(piece.column(2).flatten())
                if documents >= SHARD_DOCUMENTS or postings >= SHARD_POSTINGS:
                    take(pa.Table.from_batches(held))
                    held, documents, postings = [], 0, 0
        if documents:
            take(pa.Table.from_batches(held))
        for i, (found, scores) in enumerate(best):
            if n := len(found):
                yield pa.RecordBatch.from_arrays([pa.array([i] * n, pa.int32()), pa.array([ids[i]] * n, pa.string()), pa.array(found), pa.array(scores)],
                                                 names=["query", "item_id", "doc_id", "score"])

    return index.mapInArrow(searched, "query int, item_id string, doc_id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best matching rows of ``docs`` for each row of ``queries``.

    ``docs`` has ``doc_id, text``, ``queries`` has ``item_id, text``; other columns are ignored.
    Terms are runs of letters and digits with A-Z in lower case. Rare terms weigh more, and repeats
    of a term, above all in long documents, add ever less. With N documents that have terms, L terms
    in all, n in a document, and a term tf times in it and in df documents, a document's length
    factor m is 50 + (50 * n * N) div L, and its score sums, over the query's distinct terms,
    floor(1000 * ln((2 * N + 2) / (2 * df + 1))) * ((10^9 * tf) div (1000 * tf + 20 * m)).

    Returns ``item_id, rank, doc_id, score`` for scores above 0. Ranks start at 1; equal scores go in
    ascending order of ``doc_id``, a missing id first. Null and empty texts match nothing. Each row
    counts as a document or query of its own, repeated ids included.

    Queries are taken in blocks of bounded size. For each block the documents are read once, into a
    table of the terms that the block asks for. From it every task builds posting lists of a few
    thousand documents at a time, searches them for all queries, and returns its best documents only.
    """
    spark = docs.sparkSession
    missing = -2**63
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(missing)).alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    items = queries.select(F.col("item_id").cast("string"), F.col("text").cast("string").cast("binary"))
    results = spark.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    for ids, own, vocabulary in _blocks(items):
        path = scratch_path(spark, "postings")
        _index(texts, vocabulary).write.parquet(path)
        index = spark.read.parquet(path)
        all_, length = index.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        weights = np.zeros(len(vocabulary), np.int64)
        for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = floor(1000 * log((2 * all_ + 2) / (2 * df + 1)))
        m = F.lit(100 - LENGTH_WEIGHT) + F.expr(f"(cast({LENGTH_WEIGHT} * n as decimal(18, 0)) * {all_}) div {length or 1}")
        found = _searched(index.where("size(terms) > 0").select("doc_id", m.alias("m"), "terms", "counts"), ids, own, weights, top)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        results = results.union(found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))
    return results.select(F.col("item_id").cast(queries.schema["item_id"].dataType).alias("item_id"), "rank",
                          F.when(F.col("doc_id") != missing, F.col("doc_id")).alias("doc_id"), "score")


def benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents of the whole ``documents`` table that match each item of ``benchmark`` best."""
    return ranked_search(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
