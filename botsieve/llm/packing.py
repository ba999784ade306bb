"""Packing of tokenized documents into training sequences of one length."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.byte_bpe import load, vocabulary_path
from botsieve.session import shared_dir

SEQUENCE_TOKENS = 2048
#: Ends every document.
END_ID = 1
#: Sequences that a task keeps open at a time.
OPEN_SEQUENCES = 32
#: Tasks whose last, unfilled sequences are merged together.
MERGED_TASKS = 256

_PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])
_PIECE_SQL = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


class Packer:
    """Places documents in a fixed number of open sequences, best fit first.

    A piece goes where it leaves the smallest gap. If it fits nowhere and no further sequence
    may be opened, its head fills the fullest one, which is then complete, and its tail is
    placed in turn. So every sequence that leaves the packer is full.
    """

    def __init__(self, size: int, first_id: int, open_sequences: int = OPEN_SEQUENCES):
        self._size, self._next, self._most = size, first_id, open_sequences
        self._open: list[tuple[int, int, list]] = []  # (gap, order of opening, pieces), smallest gap first
        self._opened = 0
        self.rows: list[tuple] = []

    def _emit(self, pieces: list, with_ids: bool = False) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            data = ids.tobytes()
            self.rows.append((doc_id, start, len(ids), zlib.crc32(data), total, self._next, offset, data if with_ids else None))
            offset += len(ids)
        self._next += 1

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, total: int) -> None:
        while len(ids):
            if len(ids) >= self._size:
                self._emit([(doc_id, start, ids[:self._size], total)])
                start, ids = start + self._size, ids[self._size:]
                continue
            at = bisect_left(self._open, len(ids), key=itemgetter(0))
            if at == len(self._open) and len(self._open) < self._most:
                self._opened += 1
                gap, order, pieces = self._size, self._opened, []
            else:
                gap, order, pieces = self._open.pop(at if at < len(self._open) else 0)
            head = ids[:gap]
            pieces.append((doc_id, start, head, total))
            if gap == len(head):
                self._emit(pieces)
            else:
                insort(self._open, (gap - len(head), order, pieces), key=itemgetter(0, 1))
            start, ids = start + len(head), ids[len(head):]

    def close(self, with_ids: bool) -> None:
        """Merge the open sequences: all become full but one, which leaves with its ids if asked."""
        left = [piece for _, _, pieces in self._open for piece in pieces]
        self._open, self._most = [], 1
        for piece in left:
            self.add(*piece)
        for _, _, pieces in self._open:
            self._emit(pieces, with_ids)
        self._open = []

    def taken(self) -> pa.RecordBatch:
        """The pieces placed for good since the last call."""
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(_PIECE), _PIECE)], schema=_PIECE)


def pack(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document is its token ids,
    without added ones, and the id 1; a null text is empty. Returns a row for each piece:
    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``. The pieces of a
    document are gapless, and so are those of a sequence. Sequences are full, except one for
    each 256 tasks. Rows that repeat an id or have none are packed like others.

    Each task packs what it reads; only its last, unfilled sequence moves, with its ids, to be
    merged with those of other tasks. The placed pieces are checkpointed, so that a repeated
    task can't contradict what was already merged.
    """
    shared_dir(docs.sparkSession)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer_path)
        packer = Packer(SEQUENCE_TOKENS, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(bpe.ids(text.as_py()), np.uint32(END_ID))
                packer.add(doc_id, 0, ids, len(ids))
            yield packer.taken()
        packer.close(with_ids=True)
        yield packer.taken()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = group = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["group"] != group:
                    if packer:
                        packer.close(with_ids=False)
                        yield packer.taken()
                    group = row["group"]
                    packer = Packer(SEQUENCE_TOKENS, (1 << 62) + (group << 32), 1)
                packer.add(row["doc_id"], row["start"], np.frombuffer(row["ids"], np.uint32), row["doc_tokens"])
        if packer:
            packer.close(with_ids=False)
            yield packer.taken()

    pieces = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
              .mapInArrow(packed, _PIECE_SQL).checkpoint())
    left = (pieces.where("ids is not null").withColumn("group", F.floor(F.shiftright("sequence_id", 32) / MERGED_TASKS))
            .repartition("group").sortWithinPartitions("group", "sequence_id", "offset").mapInArrow(merged, _PIECE_SQL))
    return pieces.where("ids is null").union(left).drop("ids")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table in sequences; TOKENIZER_DIR names the vocabulary's folder."""
    return pack(spark.read.parquet(f"{base_dir}/documents.parquet"), vocabulary_path())
