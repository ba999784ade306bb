"""A training corpus out of a table of documents, in stages that can each be run alone.

Each stage takes (spark, docs, base_dir) and returns the documents that it keeps, with the
columns of ``documents``; the last returns packed sequences. ``base_dir`` has the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.byte_bpe import vocabulary_path
from botsieve.llm.decontamination import find_leaks
from botsieve.llm.language import identify_languages, learn_languages
from botsieve.llm.line_dedup import deduplicate_lines
from botsieve.llm.near_duplicates import near_duplicates
from botsieve.llm.packing import pack
from botsieve.session import scratch_path


def _apart(docs: DataFrame) -> DataFrame:
    """Documents with all but their id and text in one column, so that no name clashes with an operator's."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others"))


def _together(docs: DataFrame, columns: list[str]) -> DataFrame:
    """What ``_apart`` put away, in its old place."""
    return docs.select(*(F.col(c if c in ("doc_id", "text") else f"others.{c}") for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that resemble no language which the labels name: in practice, those without letters."""
    return _together(identify_languages(_apart(docs), learn_languages(docs)).where("score > 0"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take lines out that stand earlier in the corpus, and documents of which nothing is left."""
    lines = _together(deduplicate_lines(_apart(docs)).where("size(dropped_lines) = 0 or trim(text) <> ''"), docs.columns)
    return lines.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else lines


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    return _together(find_leaks(_apart(docs), spark.read.parquet(f"{base_dir}/benchmark.parquet")).where("size(leaks) = 0"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into training sequences; TOKENIZER_DIR names the vocabulary's folder."""
    return pack(docs, vocabulary_path())


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
