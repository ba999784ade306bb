"""Language of texts by hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from botsieve.session import shared_dir

#: Places of a profile.
DIMENSIONS = 512
#: Letters share this many random vectors by code point; place 0 is anything but a letter.
LETTERS = 4096
#: Labelled documents that a language's prototype is learned from, about.
LEARNED_PER_LANGUAGE = 4000
UNKNOWN = "und"
#: Up to so many languages, their sampling shares go to every task; more are joined by shuffling.
BROADCAST_LANGUAGES = 10_000


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """For each code point, the number of its lower-case letter, or 0."""
    codes = np.zeros(0x110000, np.int64)
    for point in range(0x110000):
        if (c := chr(point)).isalpha():
            codes[point] = 1 + ord(c.lower()[0]) % (LETTERS - 1)
    return codes


@lru_cache(maxsize=1)
def _letter_vectors() -> list[np.ndarray]:
    """Random vectors of +1 and -1 for the letters, and their shifts for each place in an n-gram."""
    vectors = np.random.default_rng(7).integers(0, 2, (LETTERS, DIMENSIONS), dtype=np.int8) * 2 - 1
    return [np.roll(vectors, place, axis=1) for place in range(3)]


def profile(text: str | None) -> np.ndarray | None:
    """The bundled 3-gram vectors of a text, scaled to length 1; None if it has no letter.

    An n-gram's vector binds its letters' shifted vectors by multiplication. Case doesn't count,
    and what lies between words counts as one gap.
    """
    codes = _letter_codes()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    if len(codes) < 3:
        return None
    grams, counts = np.unique((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], return_counts=True)
    first, second, third = _letter_vectors()
    total = np.zeros(DIMENSIONS, np.float32)
    for i in range(0, len(grams), 4096):
        g = grams[i:i + 4096]
        bound = first[g // LETTERS**2] * second[g // LETTERS % LETTERS] * third[g % LETTERS]
        total += np.sqrt(counts[i:i + 4096], dtype=np.float32) @ bound.astype(np.float32)
    return total / max(np.linalg.norm(total), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    """Prototypes of languages, one row each, of length 1. ``common`` is what all have in common."""

    languages: list[str]
    prototypes: np.ndarray
    common: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language whose prototype is nearest by cosine, and that cosine (0 if negative).

        A text without letters is ``und`` with score 0, and so is any text if nothing was learned.
        Between equally near languages the first in alphabetical order wins.
        """
        own = profile(text)
        if own is None or not self.languages:
            return UNKNOWN, 0.0
        own = own - self.common
        near = self.prototypes @ own / max(np.linalg.norm(own), 1e-9)
        best = int(near.argmax())
        return self.languages[best], float(min(1.0, max(0.0, near[best])))


def learn_languages(labelled: DataFrame, per_language: int = LEARNED_PER_LANGUAGE) -> LanguageModel:
    """Learn a prototype for each language from labelled texts.

    ``labelled`` has ``doc_id, text, lang``; rows without a language teach nothing. About
    ``per_language`` documents of each are read, chosen by the hash of their ids; only the
    prototypes come to the driver, one for each language.
    """
    shared_dir(labelled.sparkSession)
    labelled = labelled.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("lang is not null")
    shares = labelled.groupBy("lang").agg(F.least(F.lit(1.0), per_language / F.count("*")).alias("share")).checkpoint()
    if shares.count() <= BROADCAST_LANGUAGES:
        shares = F.broadcast(shares)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if (own := profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0.0) + own.astype(np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "place": np.arange(DIMENSIONS, dtype=np.int32), "value": total})

    sums = (labelled.join(shares, "lang").where(place < F.col("share")).select("lang", "text")
            .mapInArrow(bundled, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas())
    if not len(sums):
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.zeros(DIMENSIONS, np.float32))
    table = sums.pivot(index="lang", columns="place", values="value").sort_index()
    scale = lambda m: m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-9)
    prototypes = scale(table.to_numpy(np.float64))
    common = prototypes.mean(axis=0) if len(table) > 1 else np.zeros(DIMENSIONS)
    return LanguageModel(list(table.index), scale(prototypes - common).astype(np.float32), common.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from nothing but ``text``; such columns of its own are replaced."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*kept)
    at = kept.index("text")

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(identified, schema)


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of the whole ``documents`` table, learned from four fifths of its labels.

    ``held_out`` marks the documents that taught nothing.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.coalesce(_held_out(F.col("doc_id")), F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
