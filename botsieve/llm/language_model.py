"""Stupid-backoff scores of documents under a word-pair model of their own corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.shingles import mix
from botsieve.session import shared_dir

#: Words with at least this share of the corpus are known to every task, so there are 100,000 at most.
#: Rarer ones are counted by the tasks that they are dealt to.
WORD_SHARE = 1e-5
#: Word pairs with at least this share may be too many for one task. Both their words have it too.
COMMON_SHARE = 1 / 2048
#: Factor for each step back to a shorter context.
BACKOFF = 0.4
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
#: Bytes of text that a task turns into numbers at a time, besides one text that may be of any length.
SLICE_BYTES = 4_000_000
#: Words of the corpus for each task that brings pairs, rare words or sums together.
PAIRS_PER_PART = 3_000_000
#: What stands before the first word of a text, and after the last one.
START, END = 0, -1


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words from the most frequent on, numbered from 1; counts by number, that of texts with words first."""

    words: list[str]
    counts: np.ndarray
    total: int

    @cached_property
    def numbers(self) -> dict[str, int]:
        return {w: i for i, w in enumerate(self.words, 1)}

    @property
    def common(self) -> int:
        """Numbers below this one are common; at most 2,049."""
        return 1 + int((self.counts[1:] >= COMMON_SHARE * self.total).sum())

    def codes(self, text: str | None) -> np.ndarray:
        """The numbers of a text's words; a rare word has its hash, which is above all numbers."""
        words = (text or "").lower().split()
        codes = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        for i in np.flatnonzero(codes < 0).tolist():
            codes[i] = xxhash.xxh3_64_intdigest(words[i]) >> 2 | 1 << 62
        return codes

    def triples(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """How many words each text has; then for all words what stands before them, they themselves, what stands after them."""
        codes = [self.codes(text) for text in texts]
        sizes = np.fromiter(map(len, codes), np.int64, len(codes))
        words = np.concatenate([np.empty(0, np.int64), *codes])
        ends = np.cumsum(sizes)[sizes > 0]
        before, after = np.roll(words, 1), np.roll(words, -1)
        before[ends - sizes[sizes > 0]], after[ends - 1] = START, END
        return sizes, before, words, after

    def backoff(self, counts: np.ndarray) -> np.ndarray:
        """Log scores of words with these counts if no other document has the pair."""
        return np.log(BACKOFF * counts / self.total)

    def scores(self, pairs: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
        """Log scores of pairs of frequent words that other documents have so many times."""
        before, word = np.divmod(pairs, len(self.counts))
        return np.where(elsewhere > 0, np.log(np.maximum(elsewhere, 1) / self.counts[before]), self.backoff(self.counts[word]))

    def rare_scores(self, docs: np.ndarray, words: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(document, log score) of rare words, given all places where they occur, and of frequent words after them.

        If two rare words meet, the count of the first one is known where its own places are. So
        the second one's score is made of two sums, one from the places of each.
        """
        _, at, counts = np.unique(words, return_inverse=True, return_counts=True)
        counts = counts[at]
        own, n, elsewhere = _elsewhere(docs, _hashed(before, words))
        context = np.where(before[own] < len(self.counts), self.counts[np.where(before[own] < len(self.counts), before[own], 0)], 1)
        scores = n * np.where(elsewhere > 0, np.log(np.maximum(elsewhere, 1) / context), self.backoff(counts[own]))
        followed = np.flatnonzero(after != END)
        next_, m, elsewhere = _elsewhere(docs[followed], _hashed(words[followed], after[followed]))
        next_ = followed[next_]
        frequent = after[next_] < len(self.counts)
        known = np.where(frequent, np.log(np.maximum(elsewhere, 1)), 0) - np.log(counts[next_])
        unknown = np.where(frequent, self.backoff(self.counts[np.where(frequent, after[next_], 0)]), 0)
        return np.concatenate([docs[own], docs[next_]]), np.concatenate([scores, m * np.where(elsewhere > 0, known, unknown)])


def learn_vocabulary(docs: DataFrame) -> Vocabulary:
    """Count all words of ``text``; only the frequent ones come to the driver."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, texts = Counter(), 0
        def taken() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if own := (text or "").lower().split():
                    words.update(own)
                    texts += 1
                if len(words) > COUNTED_WORDS:
                    yield taken()
                    words.clear()
        words[""] = texts  # no word is empty
        yield taken()

    counts = docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = counts.where("word <> ''").agg(F.sum("n")).first()[0] or 0
    known = counts.where((F.col("n") >= WORD_SHARE * total) | (F.col("word") == "")).orderBy(F.desc("n"), "word").collect()
    texts = sum(r.n for r in known if not r.word)
    known = [r for r in known if r.word]
    return Vocabulary([r.word for r in known], np.array([texts, *(r.n for r in known)], np.int64), total)


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of so much text as memory allows, however long the texts are."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(ends)]):
            yield batch.slice(start, end - start)


def _packed(part: np.ndarray, *columns: np.ndarray) -> tuple[list[int], list[list[bytes]]]:
    """The columns' values by part, as bytes."""
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    cuts = [*starts, len(part)]
    return parts.tolist(), [[c[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])] for c in columns]


def _hashed(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One number for each pair of words."""
    return mix(mix(before.astype(np.uint64)) + words.astype(np.uint64))


def _part_of(values: np.ndarray, parts: int) -> np.ndarray:
    return (mix(values.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _elsewhere(docs: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct (document, pair): a place where it stands, how often it occurs, how often other documents have the pair."""
    order = np.lexsort((docs, pairs))
    docs, pairs = docs[order], pairs[order]
    other = np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(docs)]
    new = np.flatnonzero(other | np.concatenate([[True], docs[1:] != docs[:-1]])[:len(docs)])
    n, group = np.diff(new, append=len(docs)), np.cumsum(other)[new]
    return order[new], n, np.bincount(group, n).astype(np.int64)[group] - n


def _sums(docs: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct documents and the sum of each one's scores."""
    ids, at = np.unique(docs, return_inverse=True)
    return ids, np.bincount(at, scores, len(ids))


def backoff_scores(docs: DataFrame) -> DataFrame:
    """Score each document by how well the rest of the corpus predicts its words.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id, n_words,
    log_score, mean_log_score``. A word scores the count of the pair it makes with the word before
    it, in other documents, over the count of that word before. If no other document has the
    pair, it scores 0.4 times its own share of the corpus. A document's score is the sum of the
    logarithms; the mean is null for texts without words. Rows that repeat an id are one
    document, and so are rows without one.

    Pairs of frequent words are dealt by their hash, packed into arrays, to tasks that count each
    pair and score it for every document that has it. Rare words are dealt with their neighbours,
    so that their own counts are found in the same place. Pairs of common words are counted first
    and scored where the documents are read, so nothing that is left to deal has more than 1 in
    2,048 of all words. The sums for each document are packed and dealt in the same way.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    missing = -2**63
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(missing)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    vocabulary = learn_vocabulary(docs)
    size, common = len(vocabulary.counts), vocabulary.common
    shared = spark.sparkContext.broadcast(vocabulary)
    # As few parts as memory allows, since each returns a sum for every document that it has words of.
    parts = 1 + vocabulary.total // PAIRS_PER_PART

    def common_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(common * common, np.int64)
        for batch in text_slices(batches):
            _, before, words, _ = shared.value.triples(batch.column(0).to_pylist())
            here = (before < common) & (words < common)
            counts += np.bincount(before[here] * common + words[here], minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["pair", "n"])

    table = np.zeros(common * common, np.int64)
    for pair, n in docs.select("text").mapInArrow(common_counts, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        table[pair] = n
    shared_table = spark.sparkContext.broadcast(table)

    def rows(first: int, part: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        numbers, packed = _packed(part, *columns)
        packed += [[None] * len(numbers)] * (4 - len(packed))
        return pa.RecordBatch.from_arrays([pa.array([first + p for p in numbers], pa.int64()), *(pa.array(c, pa.binary()) for c in packed)],
                                          names=["part", "ids", "a", "b", "c"])

    # Parts from 0 on have pairs of frequent words, the next ones rare words, the last ones sums.
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            sizes, before, words, after = shared.value.triples(batch.column(1).to_pylist())
            own = np.repeat(ids, sizes)
            here = (before < common) & (words < common)
            pairs = before[here] * size + words[here]
            at, n, _ = _elsewhere(own[here], pairs)
            known = shared.value.scores(pairs[at], shared_table.value[before[here][at] * common + words[here][at]] - n)
            # Every document has a sum, if only of nothing.
            found, sums = _sums(np.concatenate([ids, own[here][at]]), np.concatenate([np.zeros(len(ids)), n * known]))
            yield rows(2 * parts, _part_of(found, parts), found, sums, _sums(ids, sizes)[1].astype(np.int64))
            dealt = (before < size) & (words < size) & ~here
            pairs = before[dealt] * size + words[dealt]
            yield rows(0, _part_of(pairs, parts), own[dealt], pairs)
            rare = words >= size
            yield rows(parts, _part_of(words[rare], parts), own[rare], words[rare], before[rare], after[rare])

    def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[pa.Buffer | None, ...]]]]:
        """The packed columns of each part; rows come sorted by part."""
        part, held = None, []

        def taken() -> list[tuple[pa.Buffer | None, ...]]:
            # Nothing of a part stays here once it is handed on.
            columns = list(zip(*held))
            held.clear()
            return columns

        for batch in batches:
            for own, *columns in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                if own != part and held:
                    yield part, taken()
                part = own
                held.append([c.as_buffer() for c in columns])
        if held:
            yield part, taken()

    def joined(column: tuple[pa.Buffer, ...], kind: type = np.int64) -> np.ndarray:
        return np.frombuffer(b"".join(column), kind)

    def sums_of(part: int, ids: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if part >= parts:
            return _sums(*shared.value.rare_scores(ids, *columns))
        at, n, elsewhere = _elsewhere(ids, *columns)
        return _sums(ids[at], n * shared.value.scores(columns[0][at], elsewhere))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, columns in by_part(batches):
            columns = [joined(c) for c in columns if c[0] is not None]
            if part >= 2 * parts:
                yield rows(part, np.zeros(len(columns[0]), np.int64), *columns)
                continue
            found, sums = sums_of(part, *columns)
            del columns
            yield rows(2 * parts, _part_of(found, parts), found, sums)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (ids, sums, words, _) in by_part(batches):
            counted = [(i, w) for i, w in zip(ids, words) if w is not None]
            found, scores = _sums(joined(ids), joined(sums, np.float64))
            n = _sums(joined([i for i, _ in counted]), joined([w for _, w in counted]))[1].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n), pa.array(scores)], names=["doc_id", "n_words", "log_score"])

    packed = "part long, ids binary, a binary, b binary, c binary"
    sums = docs.mapInArrow(dealt, packed).repartition(2 * parts, "part").sortWithinPartitions("part").mapInArrow(scored, packed)
    return (sums.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(summed, "doc_id long, n_words long, log_score double")
            .withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
            .withColumn("doc_id", F.when(F.col("doc_id") != missing, F.col("doc_id"))))


def document_backoff_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table under its own word pairs."""
    return backoff_scores(spark.read.parquet(f"{base_dir}/documents.parquet"))
