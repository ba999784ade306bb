"""Benchmark items that leaked into documents, found by pieces and confirmed by edit distance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from botsieve.llm.edit_distance import best_match, letter_masks

#: Edits allowed for each character of an item.
ERROR_RATE = 0.06
#: Shorter items could stand anywhere by chance and match nothing.
LEAST_CHARS = 40
#: Characters of items that are searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000


def normal(text: str | None) -> str:
    """Lower-case text with each run of white space as one space."""
    return " ".join((text or "").lower().split())


class ItemSearch:
    """Finds items in texts with up to ``ERROR_RATE`` edits for each character.

    An item with a budget of k edits is cut into k + 1 pieces. Where it occurs within its
    budget, at least one piece is untouched, so exact hits of pieces lead to every occurrence;
    the edit distance around each hit decides.
    """

    def __init__(self, items: list[tuple[str, str]]):
        places = defaultdict(list)
        self._items = []
        for item_id, text in items:
            text = normal(text)
            if len(text) < LEAST_CHARS:
                continue
            budget = int(len(text) * ERROR_RATE)
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places[text[start:end]].append((len(self._items), end))
            self._items.append((item_id, len(text), budget, letter_masks(text)))
        self._automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self._automaton.add_word(piece, found)
        if places:
            self._automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[str, int]]:
        """(item, edits) for every item that occurs in the text, each once, with its fewest edits."""
        if not self._items:
            return []
        text = normal(text)
        near = defaultdict(list)
        for end, found in self._automaton.iter(text):
            for item, at in found:
                near[item].append(end + 1 - at)
        out = []
        for item, starts in near.items():
            item_id, length, budget, masks = self._items[item]
            best, reach, begin = budget + 1, None, None
            # Overlapping surroundings of hits are searched once, as one stretch.
            for start in [*sorted(set(starts)), None]:
                if begin is not None and (start is None or start - budget > reach):
                    best = min(best, best_match(masks, length, text[max(0, begin):reach], budget))
                    begin = None
                if start is not None:
                    begin = start - budget if begin is None else begin
                    reach = start + length + budget
            if best <= budget:
                out.append((item_id, best))
        return out


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``, an array of (item_id, edits) for the benchmark items in each text.

    ``benchmark`` has ``item_id`` and ``text``; items without text, or with fewer than 40
    characters, match nothing, and repeated items are found once for each row. Null texts have no
    leaks. Case and the kind of white space don't count. A column ``leaks`` of ``docs`` is
    replaced.

    The items go to every task in blocks of bounded size, with one pass over the documents for
    each block; documents don't move.
    """
    docs = docs.drop("leaks")
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string").alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    at = docs.columns.index("text")
    kind = ArrayType(StructType.fromDDL("item_id string, edits int"))
    arrow = pa.list_(pa.struct([("item_id", pa.string()), ("edits", pa.int32())]))
    found = []
    for block in range(blocks):
        own = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toLocalIterator()]
        shared = docs.sparkSession.sparkContext.broadcast(own)

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(shared.value)
            for batch in batches:
                leaks = [[{"item_id": i, "edits": n} for i, n in search.find(t)] for t in batch.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaks, arrow)], names=[*batch.schema.names, f"_leaks_{block}"])

        found.append(f"_leaks_{block}")
        docs = docs.mapInArrow(searched, StructType([*docs.schema.fields, StructField(found[-1], kind)]))
    return docs.withColumn("leaks", F.concat(*found)).drop(*found)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, item_id, edits`` for every ``benchmark`` item in every row of ``documents``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    leaks = find_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.edits")
