"""Personal data in texts: patterns propose spans, checksums confirm them, context words score them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters before and after a span in which context words count.
CONTEXT_CHARS = 40
#: Spans that score less are not reported. A confirmed span reaches it without context.
LEAST_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    The patterns are written so that a failed start is never tried again from within the same
    run of characters: a run may begin only at its first character or where the last match
    ended. That finds the same leftmost matches in time linear in the text.
    """

    name: str
    pattern: str
    #: A pattern that is quick to look for, without which the kind can't occur.
    needs: str
    score: float
    context: str


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.8, "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", ".", 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9])++", "", 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", 0.7, r"phone|\btel|call|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])", "", 0.8, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", 0.3, r"\bssn\b|social security"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """Remainder of an IBAN whose first four characters stand last and whose letters count 10 to 35."""
    compact = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    number = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda a, c: F.when(c == "", a).otherwise(
        (a * F.when(c.between("0", "9"), 10).otherwise(100) + number(c)) % 97))


def confirmed(kind: str, value: Column) -> Column:
    """Whether a proposed span passes its kind's check."""
    n = F.length(_digits(value))
    return {
        # Parts may have leading zeros and may be too long for a number.
        "ip": F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255),
        "card": n.between(12, 19) & F.call_function("luhn_check", _digits(value)),
        "phone": n.between(9, 15),
        "iban": F.length(F.regexp_replace(value, " ", "")).between(15, 34) & (_mod_97(value) == 1),
    }.get(kind, F.lit(True))


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in order: struct(kind, start, end, score); end exclusive."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    # Spark gives matches without their places; the lengths of what lies between tell them.
    between = F.transform(F.split(text, kind.pattern), lambda x: F.length(x))
    parts = F.struct(found.alias("found"), between.alias("between"))
    placed = F.transform(F.array(parts), lambda p: F.aggregate(
        F.zip_with(p["found"], F.slice(p["between"], 1, F.size(p["found"])), lambda value, gap: F.struct(gap.alias("gap"), value.alias("value"))),
        F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<at:int,value:string>>").alias("all")),
        lambda a, x: F.struct((a["end"] + x["gap"] + F.length(x["value"])).alias("end"),
                              F.concat(a["all"], F.array(F.struct((a["end"] + x["gap"]).alias("at"), x["value"].alias("value")))).alias("all")),
        lambda a: a["all"]))[0]

    def scored(s: Column) -> Column:
        start, end = s["at"], s["at"] + F.length(s["value"])
        before = F.substring(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT_CHARS)))
        near = F.lower(F.concat_ws(" ", before, F.substring(text, end + 1, F.lit(CONTEXT_CHARS))))
        return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                        (F.lit(kind.score) + F.when(near.rlike(kind.context), 0.2).otherwise(0.0)).alias("score"))

    spans = F.filter(F.transform(F.filter(placed, lambda s: confirmed(kind.name, s["value"])), scored), lambda s: s["score"] >= LEAST_SCORE)
    needed = F.contains(text, F.lit(kind.needs)) if kind.needs else text.rlike("[0-9]")
    return F.when(needed, spans).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, found``: the personal data in each text, a row for each row of ``docs``.

    ``found`` maps each kind to its spans in order of place, as ``struct(kind, start, end,
    score)`` in characters, the end exclusive. Null texts count as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    return rows.select("doc_id", F.struct(*[_spans(F.col("text"), k).alias(k.name) for k in KINDS]).alias("found"))


def _listed(kinds: tuple[str, ...]) -> Column:
    """kind:start:end of these kinds' spans by start, then in the kinds' order, comma-joined."""
    def ordered(kind: str) -> Column:
        return F.transform(F.col(f"found.{kind}"), lambda s: F.struct(
            s["start"].alias("start"), F.lit(kinds.index(kind)).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")))

    spans = F.concat(*map(ordered, kinds))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table, as counts, a digest and a list of spans."""
    found = personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", *[F.size(f"found.{k}").cast("long").alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(_listed(BASE_KINDS), 256).alias("base_sha256"),
                        _listed(tuple(k.name for k in KINDS)).alias("spans"))
