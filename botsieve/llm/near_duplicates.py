"""Near-duplicate documents by min-max hashing over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.families import confirmed_classes
from botsieve.llm.shingles import mix, shingle_set
from botsieve.session import shared_dir

#: Documents are linked from this similarity on, in hundredths.
PERCENT = 75
#: Bands of the signature, and values in each. A pair at the threshold misses every band with
#: probability (1 - 0.75 ** 6) ** 60, under 1 in 100,000.
BANDS, BAND_VALUES = 60, 6
_PERMUTATIONS = BANDS * BAND_VALUES // 2
_FACTOR = (mix(np.arange(1, _PERMUTATIONS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFT = (mix(np.arange(7001, 7001 + _PERMUTATIONS, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_BAND_FACTOR = mix(np.arange(9001, 9001 + BAND_VALUES + 1, dtype=np.uint64)) | np.uint64(1)
#: A pair whose signatures agree in less than this share of places is not compared in full: five
#: standard deviations below the threshold.
_AGREE = PERCENT / 100 - 5 * (0.75 * 0.25 / (BANDS * BAND_VALUES)) ** 0.5


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest value of a set under each permutation.

    One evaluation of a permutation serves two places of the signature: the minimum and
    the maximum are both taken by a shared shingle with a probability equal to the Jaccard
    similarity.
    """
    h = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(_PERMUTATIONS, 2**32 - 1, np.uint32)
    high = np.zeros(_PERMUTATIONS, np.uint32)
    for i in range(0, len(h), 2048):
        values = _FACTOR[:, None] * h[i:i + 2048] + _SHIFT[:, None]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high])


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """The hash of each band, a row for each signature."""
    bands = signatures.reshape(-1, BAND_VALUES, BANDS).astype(np.uint64)
    total = (bands * _BAND_FACTOR[:-1, None]).sum(axis=1, dtype=np.uint64)
    return mix(mix(total) + np.arange(BANDS, dtype=np.uint64) * _BAND_FACTOR[-1]).view(np.int64)


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes, same, signatures = [], [], []
        for text in batch["text"]:
            s = shingle_set(text)
            sizes.append(len(s))
            same.append((s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s))))
            signatures.append(signature(s))
        same = np.array(same, np.uint64).reshape(-1, 2).view(np.int64)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "same_1": same[:, 0], "same_2": same[:, 1],
                            "bands": list(_band_keys(np.array(signatures, np.uint32)))})


class SetMatcher:
    """Matches documents, given as the last bytes of their signature's places, then their shingles."""

    def __init__(self, held: list[bytes]):
        self._places = np.stack([np.frombuffer(x, np.uint8, BANDS * BAND_VALUES) for x in held])
        self._sets = [np.frombuffer(x, np.uint64, offset=BANDS * BAND_VALUES) for x in held]
        self._sizes = np.array([len(s) for s in self._sets])

    def near(self, item: bytes) -> np.ndarray:
        n = len(item) // 8 - BANDS * BAND_VALUES // 8
        near = np.flatnonzero(100 * np.minimum(self._sizes, n) >= PERCENT * np.maximum(self._sizes, n))
        return near[(self._places[near] == np.frombuffer(item, np.uint8, BANDS * BAND_VALUES)).mean(axis=1) >= _AGREE]

    def confirm(self, place: int, item: bytes) -> bool:
        own, other = np.frombuffer(item, np.uint64, offset=BANDS * BAND_VALUES), self._sets[place]
        both = int((other[np.minimum(np.searchsorted(other, own), len(other) - 1)] == own).sum())
        return 100 * both >= PERCENT * (len(own) + len(other) - both)


def _with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch["text"]]
        yield pd.DataFrame({"id": batch["id"], "item": [signature(s).astype(np.uint8).tobytes() + s.tobytes() for s in sets]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of 0.75 or more.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored. Returns
    ``doc_id, n_shingles, component_id, kept``, a row for each row of ``docs``:
    ``component_id`` is the smallest id that links lead to, and ``kept`` says that it is the
    document's own. Null and empty texts are linked with nothing. Rows without an id are
    linked with nothing either and are kept, with a null ``component_id``; rows that repeat
    an id are one document.

    Equal sets are brought down to one document first. Min-max signatures in bands then
    propose families of documents, within which links are confirmed on full sets.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = docs.mapInPandas(_sketched, "doc_id long, n_shingles long, same_1 long, same_2 long, bands array<long>").checkpoint()
    same = ["n_shingles", "same_1", "same_2"]
    first = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first_id")).checkpoint()

    single = sketches.join(first.select(F.col("first_id").alias("doc_id"), *same), ["doc_id", *same], "left_semi")
    buckets = single.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    leaders = buckets.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    stars = buckets.join(leaders, "bucket").select("leader", "id")
    texts = docs.withColumnRenamed("doc_id", "id")
    grouped = confirmed_classes(stars, lambda ids: texts.join(ids, "id").dropDuplicates(["id"]).mapInPandas(_with_sets, "id long, item binary"),
                                SetMatcher).toDF("first_id", "component_id")
    first = first.join(grouped, "first_id", "left").select(*same, F.coalesce("component_id", "first_id").alias("component_id"))
    return (sketches.join(first, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
