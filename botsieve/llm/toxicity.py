"""Toxicity of texts by compression distance: which of two dictionaries makes their windows shorter."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from botsieve.llm.shingles import mix
from botsieve.session import shared_dir

#: Labelled documents of each kind that are learned from, about, and the longest of them in characters.
LEARNED_PER_KIND = 2500
LEARNED_CHARS = 50_000
#: Bytes of a window. It ends with a word.
WINDOW = 300
#: Most frequent words of ordinary text that its dictionary holds.
ORDINARY_WORDS = 2000
#: Lengths of word beginnings that may tell a toxic text.
BEGINNING = range(4, 15)
#: A telling beginning is in so many times as large a share of toxic texts as of ordinary ones, in
#: this share of toxic texts, and in at least so many.
TELLING, LEAST_SHARE, LEAST_TEXTS = 10, 0.01, 3
#: Bytes that are written for compression at a time.
SLICE = 1 << 20

_BYTE = mix(np.arange(1 << 33, (1 << 33) + 256, dtype=np.uint64))
#: A factor for each place in a word; bytes beyond the last are written alike wherever they stand.
_PLACE = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_SETTINGS = zstandard.ZstdCompressionParameters(
    window_log=15, chain_log=14, hash_log=14, search_log=4, min_match=4, target_length=8, strategy=zstandard.STRATEGY_GREEDY,
    write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)


def _normal(text: str | None) -> bytes:
    return " ".join((text or "").lower().split()).encode("utf-8", "replace")


def _written(words: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Words written for comparison, and where each starts.

    Every byte is replaced by a hash of its word up to it. So only equal beginnings of words match,
    not what happens to stand within a longer one, and each matching letter saves a whole byte.
    """
    raw = np.frombuffer(b" " + words, np.uint8)
    at, gaps = np.arange(len(raw)), raw == 0x20
    start = np.maximum.accumulate(np.where(gaps, at, 0))
    sums = np.cumsum(_BYTE[raw] * _PLACE[np.minimum(at - start, len(_PLACE) - 1)])
    return (mix(sums - sums[start]) >> np.uint64(56)).astype(np.uint8), np.flatnonzero(gaps)


def windows(text: str | None) -> Iterator[bytes]:
    """A whole text, written for comparison, in windows of about ``WINDOW`` bytes."""
    words, at = _normal(text), 0
    while at < len(words):
        end = words.find(b" ", at + SLICE)
        end = len(words) if end < 0 else end
        written, starts = _written(words[at:end])
        cuts = starts[np.unique(np.searchsorted(starts, np.arange(0, starts[-1] + 1, WINDOW)))].tolist()
        written = written.tobytes()
        yield from (written[a:b] for a, b in zip(cuts, [*cuts[1:], len(written)]))
        at = end + 1


def _beginnings(text: str, cache: dict[str, frozenset], wanted: Counter | None = None) -> set[str]:
    """The beginnings of a text's words, or the wanted ones of them."""
    found = set()
    for word in set(text.lower().split()):
        if (own := cache.get(word)) is None:
            own = {word[:n] for n in BEGINNING if n <= len(word)}
            own = cache[word] = frozenset(own if wanted is None else own & wanted.keys())
        found |= own
    return found


def telling_beginnings(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Beginnings of words that set toxic texts apart, the most frequent last."""
    cache: dict[str, frozenset] = {}
    counts = Counter(b for text in toxic for b in _beginnings(text, cache))
    least = max(LEAST_TEXTS, LEAST_SHARE * len(toxic))
    counts = Counter({b: n for b, n in counts.items() if n >= least})
    cache = {}
    common = Counter(b for text in ordinary for b in _beginnings(text, cache, counts))
    telling = {b: n for b, n in counts.items() if n / len(toxic) >= TELLING * (common[b] + 0.5) / len(ordinary)}
    # A beginning that mostly goes on in one way is left to the longer one.
    going_on = {b[:n] for b, count in telling.items() for n in range(BEGINNING[0], len(b)) if 2 * count >= telling.get(b[:n], 0)}
    return sorted(telling.keys() - going_on, key=lambda b: (telling[b], b))


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries of ordinary and of toxic text, and weights that turn savings into a score."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=_SETTINGS)
                for d in (self.ordinary, self.toxic)]

    def evidence(self, text: str | None) -> np.ndarray:
        """Constant, and the average and the largest number of bytes that the toxic dictionary saves in a window."""
        ordinary, toxic = self._compressors
        n, total, largest = 0, 0, 0
        for window in windows(text):
            saved = len(ordinary.compress(window)) - len(toxic.compress(window))
            n, total, largest = n + 1, total + saved, max(largest, saved)
        # Half a window more keeps a short text from standing out by a single match.
        return np.array([1.0, total / (n + 0.5), largest])

    def score(self, text: str | None) -> float:
        """How likely a text is toxic, from 0 to 1."""
        return float(1 / (1 + np.exp(-np.clip(self.evidence(text) @ self.weights, -30, 30))))


def _dictionary(words: Iterable[str]) -> bytes:
    """Words written for comparison, as content that windows may repeat."""
    return _written(" ".join(words).encode("utf-8", "replace"))[0].tobytes()


def frequent_words(texts: list[str]) -> list[str]:
    """The words that most texts have, the most frequent last."""
    counts = Counter(word for text in texts for word in set(text.lower().split()))
    return sorted(sorted(counts, key=lambda w: (-counts[w], w))[:ORDINARY_WORDS], key=lambda w: (counts[w], w))


def _fitted(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, kept small where labels say little."""
    weights, kept = np.zeros(evidence.shape[1]), np.diag([0.01, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
        slope = evidence.T @ (toxic - p) - kept @ weights
        weights += np.linalg.solve((evidence * (p * (1 - p))[:, None]).T @ evidence + kept, slope)
    return weights


def fit_toxicity(rows: list[tuple[str, int]]) -> ToxicityModel | None:
    """Learn from (text, whether toxic), in any order that has nothing to do with the label.

    Two of three texts make the dictionaries, the third ones set the threshold, as the dictionaries
    haven't seen them. None if either kind is missing.
    """
    shown, kept = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    toxic, ordinary = ([text for text, label in shown if bool(label) == kind] for kind in (True, False))
    if not toxic or not ordinary or len({bool(label) for _, label in kept}) < 2:
        return None
    # Both dictionaries know ordinary text, so that only what is toxic makes a difference. It stands
    # first, which leaves the distances to everything else as they are.
    common = _dictionary(frequent_words(ordinary))
    telling = _dictionary(telling_beginnings(toxic, ordinary)) + common
    model = ToxicityModel(common, telling, np.zeros(3))
    evidence = np.stack([model.evidence(text) for text, _ in kept])
    return ToxicityModel(common, telling, _fitted(evidence, np.array([bool(label) for _, label in kept], float)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_kind: int = LEARNED_PER_KIND) -> ToxicityModel | None:
    """Learn from the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    About ``per_kind`` documents of each kind come to the driver, chosen by the hash of their ids;
    those without text or with more than 50,000 characters are left out. A document with several
    labels is toxic if one says so. None if toxic or ordinary texts are missing.
    """
    shared_dir(docs.sparkSession)
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    counts = {kind: n for kind, n in labels.groupBy("toxic").count().collect()}
    if not {0, 1} <= counts.keys():
        return None
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_007)) / 1_000_000_007
    chosen = labels.where(place < F.when(F.col("toxic") == 1, per_kind / counts[1]).otherwise(per_kind / counts[0])).checkpoint()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.length("text").between(1, LEARNED_CHARS))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic", F.xxhash64("doc_id", F.lit(1)).alias("place")).collect()
    return fit_toxicity([(r.text, r.toxic) for r in sorted(rows, key=lambda r: (r.place, r.text))])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``, 1 from a score of 0.5 on; such columns of its own are replaced.

    Nothing but the whole ``text`` counts. Null is scored like an empty text. Without a model all scores are 0.
    """
    docs = docs.drop("score", "predicted")
    if model is None:
        return docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    at = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(text) for text in batch.column(at).to_pylist()], np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             names=[*batch.schema.names, "score", "predicted"])

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField("score", DoubleType()), StructField("predicted", IntegerType())]))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from four fifths of ``labels``.

    ``held_out`` marks the documents that taught nothing.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = learn_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out))
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
