"""Strict parsing of one log event from JSON text, entirely with built-in expressions.

A valid event is text that, apart from JSON white space at either end, is exactly one
JSON object whose members ``unix_time`` and ``category_id`` are JSON integers within
signed 64 bits and whose ``ip`` and ``type`` are JSON strings. Other members are ignored
and member names are case-sensitive.

Spark's ``parse_json`` is a strict JSON reader (no single quotes, comments, leading
zeros, trailing commas or duplicate names), but it stops after the first complete value
and ignores what follows. To see the whole text we parse ``[<text>,<hash of text>]`` instead:
the text is a single value exactly when the result is a two-element array whose second
element is that hash, which no text can state of itself. The variant type of each member tells integers from strings,
decimals and doubles, which a cast could not.

Two JSON reads for each text are slow. Most events have the four members alone, in any order, with
short values and no escapes; one pattern proves that (``PLAIN_EVENT``), and their values are
cut out of the text. Everything else goes through the JSON reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.cleaning import BLANK_PATTERN

# Whole seconds that still fit a microsecond timestamp.
MAX_EPOCH_SECONDS = 9_223_372_036_854

EVENT_FIELDS = ("unix_time", "category_id", "ip", "type")
_FIELD_TYPES = {"unix_time": "BIGINT", "category_id": "BIGINT", "ip": "STRING", "type": "STRING"}
_SQL_TYPES = {"BIGINT": "bigint", "STRING": "string"}

_SPACE = r"[ \t\r\n]*+"
_PLAIN_VALUES = {
    "BIGINT": r"-?(?:0|[1-9][0-9]{0,17}+)",
    # A value that is a member's name would be taken for it.
    "STRING": rf'"(?!(?:{"|".join(EVENT_FIELDS)})")[^"\\\x00-\x1f]{{0,200}}+"',
}
_PLAIN_MEMBER = "|".join(f'"{name}"(){_SPACE}:{_SPACE}{_PLAIN_VALUES[t]}' for name, t in _FIELD_TYPES.items())
#: Texts that are valid events without escapes or other members. The empty groups are set by the
#: members found, and referring to all of them at the end asks for each member once.
PLAIN_EVENT = (rf'\A{_SPACE}\{{(?:{_SPACE}(?:{_PLAIN_MEMBER}){_SPACE}(?:,(?={_SPACE}")|(?=\}}))){{4}}\}}'
               rf'\1\2\3\4{_SPACE}\z')

STATUS_EMPTY = "empty"
STATUS_BLANK = "blank"
STATUS_INVALID = "invalid"
STATUS_VALID = "valid"


def _member_type(obj: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{name}", "variant"))


def _plain_member(parts: Column, name: str) -> Column:
    """A member of a plain event, whose text is given in parts that quotation marks divide."""
    at = F.array_position(parts, name).cast("int")  # counted from 1, so it is the place after the name
    if _FIELD_TYPES[name] == "STRING":
        return F.get(parts, at + 1)
    return F.btrim(F.get(parts, at), F.lit(" \t\r\n:,}")).try_cast("bigint")


def with_event_fields(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add status, reason and the four typed event members parsed from ``text_col``.

    status is one of empty (null or zero length), blank (JSON white space only),
    invalid or valid. reason is null for valid and empty rows and a short label
    otherwise. The event members are null unless status is valid.
    """
    text = F.col(text_col)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))
    staged = df.withColumn("_parts", F.when(text.rlike(PLAIN_EVENT), F.split(text, '"')))
    plain = F.col("_parts").isNotNull()
    staged = staged.withColumn("_wrapped", F.when(~plain, wrapped))
    w = F.col("_wrapped")
    single = (F.try_variant_get(w, "$[1]", "bigint") == F.xxhash64(text)) & \
        F.try_variant_get(w, "$[2]", "variant").isNull()
    staged = staged.withColumn("_single", F.coalesce(single, F.lit(False))) \
        .withColumn("_obj", F.try_variant_get(w, "$[0]", "variant"))
    obj = F.col("_obj")
    for name in EVENT_FIELDS:
        staged = staged.withColumn(f"_t_{name}", _member_type(obj, name))

    typed_ok = F.lit(True)
    for name, t in _FIELD_TYPES.items():
        typed_ok = typed_ok & F.coalesce(F.col(f"_t_{name}") == F.lit(t), F.lit(False))

    status = (F.when(plain, F.lit(STATUS_VALID))
              .when(text.isNull() | (F.length(text) == 0), F.lit(STATUS_EMPTY))
              .when(text.rlike(BLANK_PATTERN), F.lit(STATUS_BLANK))
              .when(F.col("_single") & typed_ok, F.lit(STATUS_VALID))
              .otherwise(F.lit(STATUS_INVALID)))
    staged = staged.withColumn("status", status)

    member_reason = None
    for name, t in _FIELD_TYPES.items():
        tcol = F.col(f"_t_{name}")
        label = F.when(tcol.isNull(), F.lit(f"missing {name}")) \
            .when(tcol == F.lit("VOID"), F.lit(f"null {name}")) \
            .when(tcol != F.lit(t), F.concat(F.lit(f"{name} is "), F.lower(tcol)))
        member_reason = label if member_reason is None else F.coalesce(member_reason, label)
    reason = (F.when(F.col("status") == STATUS_BLANK, F.lit("blank"))
              .when(F.col("status") != STATUS_INVALID, F.lit(None).cast("string"))
              .when(w.isNull(), F.lit("malformed json"))
              .when(~F.col("_single"), F.lit("text after the json value"))
              .when(~F.schema_of_variant(obj).startswith("OBJECT"), F.lit("not a json object"))
              .otherwise(F.coalesce(member_reason, F.lit("invalid event"))))
    staged = staged.withColumn("reason", reason)

    # Once the variant types have proven the text valid, a streaming JSON read of the four
    # members gives the same values more cheaply than casting them out of the variant.
    valid = ~plain & (F.col("status") == STATUS_VALID)
    schema = ", ".join(f"{n} {_SQL_TYPES[t]}" for n, t in _FIELD_TYPES.items())
    staged = staged.withColumn("_values", F.when(valid, F.from_json(text, schema)))
    for name in EVENT_FIELDS:
        staged = staged.withColumn(name, F.when(plain, _plain_member(F.col("_parts"), name)).otherwise(F.col(f"_values.{name}")))
    helper = ["_parts", "_wrapped", "_single", "_obj", "_values"] + [f"_t_{n}" for n in EVENT_FIELDS]
    return evaluate_once(staged.drop(*helper))


def evaluate_once(df: DataFrame) -> DataFrame:
    """Stop the optimizer from pushing later filters into the expressions of ``df``.

    Filters on parsed columns would otherwise be pushed below the projections and
    inline the JSON parse once per reference. Passing the rows through a generator
    (``inline`` of a one-element array) gives them new attributes, so later filters
    stay above it and each expression is computed once per row.
    """
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))


def event_time(unix_time: str | Column) -> Column:
    """Epoch seconds to a timestamp, independent of the session time zone.

    Values beyond what a microsecond timestamp holds give null instead of failing.
    """
    u = F.col(unix_time) if isinstance(unix_time, str) else unix_time
    return F.when(u.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(u))
