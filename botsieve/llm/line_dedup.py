"""Repeated and nearly repeated lines across documents, found by segments and edit distance."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.edit_distance import distance_within
from botsieve.llm.families import confirmed_classes
from botsieve.llm.shingles import mix, word_hashes
from botsieve.session import shared_dir

#: Lines within so many edits of characters are the same line; shorter ones have fewer (``edits_of``).
EDITS = 2
#: So are lines with one word put in, taken out or replaced for each so many words of the shorter
#: one; that is about six edits for each hundred characters.
WORDS_PER_EDIT = 16
#: Words in a row that a line is indexed by. Of 16 words, 8 stay together whichever one is changed.
GRAM_WORDS = 8
#: From so many words on, the words in a row also lead to lines within the edits of characters.
LONG_WORDS = 48
_GRAM = mix(np.arange(1, GRAM_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
#: Letters of scripts without spaces between words, each a word of its own here.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\U0003ffff]")
#: Shorter lines, such as brackets, numbers and single words, repeat by chance and stay.
LEAST_CHARS = 8
#: Characters of lines that a task indexes at a time; a longer line is indexed alone.
SLICE_CHARS = 2_000_000
#: Index entries that one task brings together.
ENTRIES_PER_PART = 4_000_000


def line_id(line: str) -> int:
    """A line's 64-bit hash, which stands for its text."""
    return xxhash.xxh3_64_intdigest(line) - 2**63


def lines_of(text: str | None) -> list[tuple[int, str]]:
    """(number, line) for the lines that count, without white space at either end."""
    return [(i, s) for i, line in enumerate((text or "").split("\n")) if len(s := line.strip()) >= LEAST_CHARS]


def edits_of(chars):
    """Edits of characters allowed if the shorter of two lines has so many characters; takes arrays too."""
    return np.minimum(EDITS, chars // 19)


#: Factor of a place in a rolling hash, and its inverse, which moves a stretch back to the beginning.
_STEP = int(mix(np.array([1 << 50], np.uint64))[0]) | 1
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def segment_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes under which lines are indexed and look for others, and the place in ``lines`` that each is from.

    A line that may have k edits is cut into k + 1 segments. A line within the edit threshold has
    at least one of them unchanged, and near its place: where it may start follows from the two
    lengths and the edits that can lie on either side. So a line is indexed by its own segments,
    with its length, and probes for those of lines up to k shorter and of its own length. Lines
    that may have no edits need no key, as equal lines have the same id.
    """
    letters = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    n = np.fromiter(map(len, lines), np.int64, len(lines))
    begin = np.cumsum(n) - n
    # Any stretch's hash is a difference of two sums, whatever line it lies in.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(letters + np.uint64(1)) * _powers(_STEP, len(letters))[:-1])])
    back = _powers(_BACK, len(letters))
    keys, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for longer in range(EDITS + 1):
        length = n - longer
        edits = np.where(length > 0, edits_of(length), 0)
        for i in range(EDITS + 1):
            start, end = length * i // (edits + 1), length * (i + 1) // (edits + 1)
            # i edits at most lie before the segment if it is the first unchanged one, and
            # edits - i after it, counted against the difference in length.
            least = np.maximum(np.maximum(0, start - i), start + longer - (edits - i))
            most = np.minimum(np.minimum(n - (end - start), start + i), start + longer + (edits - i))
            most[(edits == 0) | (longer > edits) | (i > edits)] = -1
            for shift in range(2 * EDITS + 1):
                own = np.flatnonzero(least + shift <= most)
                at = begin[own] + least[own] + shift
                stretch = (sums[at + end[own] - start[own]] - sums[at]) * back[at]
                keys.append(mix(stretch ^ mix((length[own] * (EDITS + 1) + i).astype(np.uint64))))
                places.append(own)
    return np.concatenate(keys), np.concatenate(places)


def words_of(line: str) -> list[str]:
    """The words of a line, with the marks that touch them."""
    return (line if line.isascii() else _UNSPACED.sub(r" \g<0> ", line)).split()


def word_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of eight words in a row, and the place in ``lines`` of the line that each is from.

    Lines within the threshold for words share at least one: in a line of n words, k changed ones
    leave (n - k) / (k + 1) words in a row untouched somewhere. Of the hashes in each stretch of
    that length the smallest is a key. It is the same in both lines, and also if the stretches of
    one are shorter.

    Two edits of characters change three words in a row each, at most, and leave a third of the
    other words untouched in a row. Stretches are no longer than that in lines of ``LONG_WORDS``
    words, or up to four fewer, so such lines need no ``segment_keys`` to find each other.
    """
    # A line of fewer words may have none changed, and needs no key.
    long = [(i, words) for i, s in enumerate(lines) if len(s) >= 2 * WORDS_PER_EDIT - 1 and len(words := words_of(s)) >= WORDS_PER_EDIT]
    sizes = np.fromiter((len(words) for _, words in long), np.int64, len(long))
    edits = sizes // WORDS_PER_EDIT
    rows = -(-(sizes - edits) // (edits + 1))
    rows = np.where(sizes >= LONG_WORDS - 2 * EDITS, np.minimum(rows, -(-(sizes - 3 * EDITS) // (EDITS + 1))), rows)
    spans = rows - GRAM_WORDS + 1
    hashes = word_hashes(" ".join([" ".join(words) for _, words in long]))
    keys, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    n = len(hashes) - GRAM_WORDS + 1
    if n > 0:
        place = np.repeat(np.arange(len(long)), sizes)
        left = np.cumsum(sizes)[place] - np.arange(len(hashes))  # words from here to the line's end
        grams = mix(sum(hashes[i:i + n] * _GRAM[i] for i in range(GRAM_WORDS)))
        least, own = grams, np.where(left >= spans[place] + GRAM_WORDS - 1, spans[place], 0)
        for span in range(1, spans.max() + 1):
            if span > 1:
                least = np.minimum(least[:-1], grams[span - 1:])
            at = np.flatnonzero(own[:len(least)] == span)
            at = at[np.concatenate([[True], (least[at[1:]] != least[at[:-1]]) | (place[at[1:]] != place[at[:-1]])])[:len(at)]]
            keys.append(least[at])
            places.append(place[at])
    return np.concatenate(keys), np.array([i for i, _ in long], np.int64)[np.concatenate(places)]


def line_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All hashes that lines are indexed by, and the place in ``lines`` of each: two lines that are the same share one."""
    short = [i for i, s in enumerate(lines) if len(s) < 2 * LONG_WORDS - 1 and s.isascii() or len(words_of(s)) < LONG_WORDS]
    keys, places = segment_keys([lines[i] for i in short])
    more, others = word_keys(lines)
    return np.concatenate([keys, more]), np.concatenate([np.array(short, np.int64)[places], others])


def same_line(a: str, b: str) -> bool:
    """Whether two lines are within the threshold for characters or that for words."""
    # Words first, as there are fewer of them.
    own, other = words_of(a), words_of(b)
    edits = min(len(own), len(other)) // WORDS_PER_EDIT
    if edits > 0 and distance_within(own, other, edits) <= edits:
        return True
    edits = int(edits_of(min(len(a), len(b))))
    return distance_within(a, b, edits) <= edits


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, str]]:
    """The distinct lines of the texts by id, so many at a time as memory allows."""
    lines, chars = {}, 0
    for batch in batches:
        for text in batch.column(0):
            for _, line in lines_of(text.as_py()):
                lines[line_id(line)] = line
                chars += len(line)
                if chars >= SLICE_CHARS:
                    yield lines
                    lines, chars = {}, 0
    if lines:
        yield lines


def _by_key(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order with the smallest id of each, and links (leader, other, key) from that id to the others of its key."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    if not len(starts):
        return keys, ids, ids, ids, keys
    first = np.minimum.reduceat(ids, starts)
    leaders = np.repeat(first, np.diff(starts, append=len(keys)))
    others = leaders != ids
    return keys[starts], first, leaders[others], ids[others], keys[others]


def _entries(parts: int):
    """Index entries of each slice of lines, packed by the range that their key is in: (part, keys, ids)."""
    bounds = np.array([2**64 * p // parts for p in range(1, parts)], np.uint64)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in _slices(batches):
            texts = list(lines.values())
            keys, places = line_keys(texts)
            ids = np.fromiter(lines, np.int64, len(lines))[places]
            # Of the lines that share a key only the first keeps it. The others meet it under a
            # key of its own, so that a very common segment is one entry for each slice.
            keys, ids, leaders, others, shared = _by_key(keys, ids)
            cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
            filled = [p for p in range(parts) if cuts[p] < cuts[p + 1]]
            rows = [filled, *([values[cuts[p]:cuts[p + 1]].tobytes() for p in filled] for values in (keys, ids))]
            if len(shared):
                rows = [rows[0] + [-1], rows[1] + [shared.tobytes()], rows[2] + [leaders.tobytes() + others.tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.binary()), pa.array(rows[2], pa.binary())],
                                             names=["part", "keys", "ids"])
    return entries


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from the first line of each key to the others; rows come sorted by part."""
    def linked(keys: list[bytes], ids: list[bytes]) -> pa.RecordBatch:
        return links(*_by_key(np.frombuffer(b"".join(keys), np.uint64), np.frombuffer(b"".join(ids), np.int64))[2:])

    def links(leaders: np.ndarray, others: np.ndarray, shared: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(leaders), pa.array(others), pa.array(shared.view(np.int64))], names=["leader", "id", "key"])

    part, keys, ids = None, [], []
    for batch in batches:
        for own, k, i in zip(*(c.to_pylist() for c in batch.columns)):
            if own == -1:
                yield links(*np.frombuffer(i, np.int64).reshape(2, -1), np.frombuffer(k, np.uint64))
                continue
            if own != part and keys:
                yield linked(keys, ids)
                keys, ids = [], []
            part = own
            keys.append(k)
            ids.append(i)
    if keys:
        yield linked(keys, ids)


def _letter_counts(line: str) -> np.ndarray:
    return np.bincount(np.frombuffer(line.encode("utf-32-le"), np.uint32) & 63, minlength=64)


def _word_counts(line: str) -> np.ndarray:
    words = words_of(line)
    return np.bincount(np.fromiter(map(hash, words), np.int64, len(words)) & 63, minlength=64)


class LineMatcher:
    """Matches lines, given as UTF-8, by edit distance.

    An edit changes two counts, of letters or of words, by one at most, so lines whose counts
    differ by more than that are not compared.
    """

    def __init__(self, held: list[bytes]):
        self._held = [x.decode() for x in held]
        self._chars = np.array([len(x) for x in self._held])
        self._letters = np.stack([_letter_counts(x) for x in self._held])
        self._words = np.stack([_word_counts(x) for x in self._held])
        self._lengths = self._words.sum(axis=1)

    def near(self, item: bytes) -> np.ndarray:
        line = item.decode()
        n = len(words_of(line))
        edits = np.minimum(self._lengths, n) // WORDS_PER_EDIT
        # Lengths alone rule most lines out.
        by_letters = np.abs(self._chars - len(line)) <= EDITS
        by_words = (edits > 0) & (np.abs(self._lengths - n) <= edits)
        if (at := np.flatnonzero(by_letters)).size:
            by_letters[at] = np.abs(self._letters[at] - _letter_counts(line)).sum(axis=1) <= 2 * EDITS
        if (at := np.flatnonzero(by_words & ~by_letters)).size:
            by_words[at] = np.abs(self._words[at] - _word_counts(line)).sum(axis=1) <= 2 * edits[at]
        return np.flatnonzero(by_letters | by_words)

    def confirm(self, place: int, item: bytes) -> bool:
        return same_line(self._held[place], item.decode())


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lines in _slices(batches):
        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.int64()), pa.array([s.encode() for s in lines.values()], pa.binary())], names=["id", "item"])


def line_classes(texts: DataFrame) -> DataFrame:
    """(id, component) for the distinct lines of ``text`` that are nearly the same as others (``same_line``).

    An id is a line's hash (``line_id``); the component is the smallest one that links lead to.
    """
    spark = texts.sparkSession
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    # A line has about 15 entries if it has 40 characters or more, and in proportion fewer if not. Its words add up to one
    # entry for each four characters at most, or nearly so.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (15 * chars // 40 + chars // 4) // ENTRIES_PER_PART)
    entries = texts.select("text").mapInArrow(_entries(parts), "part long, keys binary, ids binary")
    spread = F.when(F.col("part") < 0, F.xxhash64("keys")).otherwise(F.col("part"))
    stars = entries.repartition(parts, spread).sortWithinPartitions("part").mapInArrow(_stars, "leader long, id long, key long")
    return confirmed_classes(stars, lambda ids: texts.select("text").mapInArrow(_texts, "id long, item binary").join(ids, "id").dropDuplicates(["id"]), LineMatcher)


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that occur, but for small changes, earlier in the corpus.

    Such changes are up to two edits of characters (one in lines under 38 characters, none in those
    under 19), or one word put in, taken out or replaced for
    each 16 words of the shorter line.
    Of each class of such lines the first one stays: the one in the document with the smallest
    ``doc_id``, nearest its beginning. Lines of fewer than 8 characters all stay, white space at
    either end of a line doesn't count. Adds ``n_lines`` and ``dropped_lines``, the numbers, from 0,
    of the lines that went; such columns of ``docs`` are replaced. Null texts stay null. Rows
    without an id stay as they are; rows that repeat an id lose the same lines.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop("n_lines", "dropped_lines")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d, i, line_id(s)) for d, text in zip(*(c.to_pylist() for c in batch.columns)) for i, s in lines_of(text)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3,
                                             names=["doc_id", "line", "id"])

    lines = texts.mapInArrow(occurrences, "doc_id long, line long, id long").checkpoint()
    classes = lines.join(line_classes(texts), "id", "left").select("doc_id", "line", F.coalesce("component", "id").alias("class"))
    first = classes.groupBy("class").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    dropped = (classes.join(first, "class").where(F.struct("doc_id", "line") > F.col("first"))
               .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("line").cast("int"))).alias("dropped_lines")))
    lines = F.split("text", "\n")
    gone = F.coalesce("dropped_lines", F.array().cast("array<int>"))
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains(gone, i)), "\n")
    return (docs.join(dropped, "doc_id", "left")
            .select(*[F.when(F.size(gone) > 0, kept).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in docs.columns],
                    F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"), gone.alias("dropped_lines")))


def document_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table without its repeated lines."""
    return deduplicate_lines(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
