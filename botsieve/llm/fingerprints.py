"""Document fingerprints that add up paragraph by paragraph."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Exact part: so many sums of paragraph hashes, each modulo 2 ** 32.
EXACT_LANES = 8
LANE_MASK = 2**32 - 1
#: Likeness part: for each bit of two 63-bit clause hashes, how many clauses have it set, modulo
#: 2 ** 21. Three such counters share a long, 21 bits apart.
COUNTER_BITS = 21
COUNTER_MASK = sum((1 << COUNTER_BITS * i) for i in range(3))
#: Range buckets for each shuffle partition when documents are put in order.
BUCKETS_PER_PARTITION = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with the value worked out once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def fingerprint_vector(text: Column) -> Column:
    """The fingerprint of a text as an array of longs: exact lanes, packed counters, number of clauses.

    Every place is a sum over the text's paragraphs (lines), so their order doesn't matter, and a
    paragraph joins or leaves by adding or subtracting its own vector. A counter stays exact up
    to 2 million clauses.
    """
    zero = F.lit(0).cast("long")

    def exact(hashes: Column) -> Column:
        lane = lambda i: F.aggregate(hashes, zero, lambda a, h: (a + F.xxhash64(h, F.lit(i)).bitwiseAND(LANE_MASK)).bitwiseAND(LANE_MASK))
        return F.array(*map(lane, range(EXACT_LANES)))

    def counters(hashes: Column) -> Column:
        lane = lambda k: F.aggregate(hashes, zero, lambda a, h: a + F.shiftrightunsigned(h, k).bitwiseAND(COUNTER_MASK))
        return F.array(*map(lane, range(COUNTER_BITS)))

    hashed = lambda parts: F.transform(parts, lambda p: F.xxhash64(p))
    clauses = F.filter(F.split(text, r"[.,;:!?\n]+ *"), lambda c: c != "")
    return F.concat(_let(hashed(F.split(text, "\n")), exact),
                    _let(hashed(clauses), lambda h: F.concat(
                        counters(h), _let(F.transform(h, lambda x: F.xxhash64(x)), counters), F.array(F.size(h).cast("long")))))


def fingerprint_text(vector: Column) -> Column:
    """A fingerprint as hexadecimal digits; equal exactly if the vectors are."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of clauses that two texts have in common, 0 to 1, from their fingerprints alone.

    Each counter gives, less half the clauses, a sum of random signs; the cosine of these sums
    is the cosine of the clause counts, within about 0.1. Equal fingerprints have likeness 1.
    """
    def signs(v: Column) -> Column:
        n = F.element_at(v, -1)
        packed = F.slice(v, EXACT_LANES + 1, 2 * COUNTER_BITS)
        one = lambda i: F.transform(packed, lambda x: (
            2 * F.shiftrightunsigned(x, COUNTER_BITS * i).bitwiseAND((1 << COUNTER_BITS) - 1) - n).cast("double"))
        return F.concat(one(0), one(1), one(2))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    def cosine(s: Column) -> Column:
        norm = F.sqrt(dot(s["x"], s["x"]) * dot(s["y"], s["y"]))
        return _let(norm, lambda n: F.when(n > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(s["x"], s["y"]) / n))).otherwise(0.0))

    return F.when(a == b, 1.0).otherwise(_let(F.struct(signs(a).alias("x"), signs(b).alias("y")), cosine))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each row with ``next_<column>`` from the next row by descending key; the last has the first.

    Rows are dealt to key ranges and ordered within each, so no task sees the whole table. The
    largest key of a range also goes to the range above it, whose last row it follows. Rows with
    equal keys follow each other by the hash of their columns; null keys come last.
    """
    spark = rows.sparkSession
    place = F.coalesce(F.col(key).cast("long"), F.lit(-2**63))
    n = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends = rows.agg(F.percentile_approx(place, [i / n for i in range(1, n)] + [1.0], 100 * n)).first()[0]
    if ends is None:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    ends = sorted(set(ends))
    step = max(1, int(len(ends) ** 0.5))
    below = lambda values, x: F.size(F.filter(values, lambda end: end < x))
    block = below(F.array(*map(F.lit, ends[step - 1::step])), F.col("_place"))
    bucket = F.col("_block") * step + below(F.slice(F.array(*map(F.lit, ends)), F.col("_block") * step + 1, F.lit(step)), F.col("_place"))
    dealt = (rows.withColumn("_place", place).withColumn("_block", block).withColumn("_bucket", bucket)
             .withColumn("_ends", F.col("_place") == F.element_at(F.array(*map(F.lit, ends)), F.col("_bucket") + 1))
             .withColumn("_copy", F.explode(F.when(F.col("_ends"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
             .withColumn("_bucket", F.when(F.col("_copy"), (F.col("_bucket") + 1) % len(ends)).otherwise(F.col("_bucket"))))
    order = Window.partitionBy("_bucket").orderBy("_copy", F.desc("_place"), F.xxhash64(*columns))
    return (dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where(~F.col("_copy")).drop("_place", "_block", "_bucket", "_ends", "_copy"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, text, vector``: every document with its fingerprint. Null texts count as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("vector", fingerprint_vector(F.col("text")))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit: every document, itself with its second half replaced, and the next one.

    The last ``n_chars // 2`` characters give way to as many first ones of the next document by
    descending id (all, if it has fewer). Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``, a row for each row of ``docs``; an only
    document is its own next one.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - _half)"), F.expr("substring(next_text, 1, _half)"))
    return (with_next(fingerprints(docs), "doc_id", ["text", "vector"])
            .withColumn("_half", half).withColumn("edited", edited)
            .withColumn("edited_vector", fingerprint_vector(F.col("edited")))
            .select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    fingerprint_text(F.col("vector")).alias("fingerprint"), fingerprint_text(F.col("edited_vector")).alias("edited_fingerprint"),
                    likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
                    likeness(F.col("vector"), F.col("next_vector")).alias("near_next")))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints and edits of the whole ``documents`` table."""
    return fingerprint_edits(spark.read.parquet(f"{base_dir}/documents.parquet"))
