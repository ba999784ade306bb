"""Exact token counts that take a shortcut for words which are one token."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.byte_bpe import PIECES, ByteBpe, load, vocabulary_path

TOKEN_LIMIT = 1024
#: Words whose counts a worker remembers; beyond it forgets them all and goes on.
REMEMBERED = 400_000
#: A space that doesn't lead a word. Where there is none, a text can be cut before every space:
#: pieces take at most one space, in front, so none reaches over such a cut.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_PIECES = regex.compile(PIECES)


def whole_token_pieces(bpe: ByteBpe) -> set[str]:
    """The vocabulary's strings that are one piece of text and that merges turn into one token.

    A string in the vocabulary isn't enough, as merges may never lead to it. So each is
    encoded once, before any text is counted.
    """
    whole = set()
    for i, token in bpe.tokens.items():
        text = token.decode("utf-8", "ignore")
        if text.encode() == token and _PIECES.fullmatch(text) and bpe.encoding.encode_ordinary(text) == [i]:
            whole.add(text)
    return whole


class TokenCounter:
    """Counts the tokens of texts by pieces: whole-token ones directly, the rest by merging."""

    def __init__(self, bpe: ByteBpe):
        self._bpe, self._whole = bpe, whole_token_pieces(bpe)
        self._special = regex.compile("|".join(map(regex.escape, bpe.special))) if bpe.special else None
        counter = self

        class Words(dict):
            def __missing__(self, word: str) -> int:
                n = self[word] = counter._pieces(" " + word)
                return n

        self._words = Words()

    def _pieces(self, text: str) -> int:
        pieces = _PIECES.findall(text)
        rest = [p for p in pieces if p not in self._whole]
        return len(pieces) - len(rest) + sum(len(self._bpe.encoding.encode_ordinary(p)) for p in rest)

    def _plain(self, text: str) -> int:
        if _LOOSE_SPACE.search(text):
            return self._pieces(text)
        first, *words = text.split(" ")
        n = self._pieces(first) + sum(map(self._words.__getitem__, words))
        if len(self._words) > REMEMBERED:
            self._words.clear()
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a text, without added ones; a special token's string in it is one token. Null: 0."""
        text = text or ""
        if not self._special or not self._special.search(text):
            return self._plain(text)
        parts = self._special.split(text)
        return len(parts) - 1 + sum(map(self._plain, parts))


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(load(path))


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Length of every text in bytes and tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id,
    n_bytes, n_tokens, over_limit`` with a row for each row of ``docs``, repeated and null
    ids included. Null texts count as empty, with no tokens. ``tokenizer_path`` is a
    byte-level BPE vocabulary of the tokenizers library, at the same place on every machine.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = _counter(tokenizer_path).count
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": [count(t) for t in batch["text"]]})

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInPandas(counted, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table; TOKENIZER_DIR names the vocabulary's folder."""
    return token_counts(spark.read.parquet(f"{base_dir}/documents.parquet"), vocabulary_path())
