"""From topic records to typed log events: decode, drop empties, parse, classify.

Every step is a DataFrame-to-DataFrame function built from Catalyst expressions, so it
runs the same on a batch table and on a stream and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions import parsing
from botsieve.functions.cleaning import decode_utf8, is_empty

EVENT_COLUMNS = ["partition", "offset", "arrival_ts", "unix_time", "category_id", "ip", "type",
                 "event_time"]


POSITION_COLUMNS = ("partition", "offset", "arrival_ts")


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = POSITION_COLUMNS) -> DataFrame:
    """Topic records with ``value`` decoded from UTF-8 bytes to text (nothing dropped).

    ``keep`` names the record columns carried along; the scan reads only those.
    """
    return messages.select(*keep, decode_utf8("value").alias("value"))


def drop_empty_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages whose value has at least one byte; blank values pass."""
    decoded = decode_messages(messages)
    return decoded.where(~is_empty("value"))


def without_plain_events(messages: DataFrame) -> DataFrame:
    """Topic records but for those that one pattern proves to be valid events, which are most.

    Whoever looks for invalid messages only need parse no more than these.
    """
    return messages.where(~F.coalesce(decode_utf8("value").rlike(parsing.PLAIN_EVENT), F.lit(False)))


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = POSITION_COLUMNS,
                   spread: int | None = None) -> DataFrame:
    """Every topic record with its parse status, reject reason and typed members.

    ``spread`` repartitions the decoded records over that many tasks before parsing; use
    it for sources with few partitions (a one-partition topic, say).
    """
    decoded = decode_messages(messages, keep)
    if spread:
        decoded = decoded.repartition(spread)
    parsed = parsing.with_event_fields(decoded, text_col="value")
    return parsed.withColumn("event_time", parsing.event_time("unix_time"))


def valid_events(messages: DataFrame, keep: tuple[str, ...] = POSITION_COLUMNS) -> DataFrame:
    """Typed log events of the valid messages, with the record columns in ``keep``.

    Parsing is a barrier to column pruning, so callers that need fewer record columns
    name them here and the scan reads only those.
    """
    parsed = parse_messages(messages, keep)
    cols = [c for c in EVENT_COLUMNS if c in keep or c not in POSITION_COLUMNS]
    return parsed.where(F.col("status") == parsing.STATUS_VALID).select(*cols)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Non-empty messages that are not valid events, with their position and a reason."""
    parsed = parse_messages(messages)
    return (parsed.where(F.col("status").isin(parsing.STATUS_BLANK, parsing.STATUS_INVALID))
            .select("partition", "offset", "arrival_ts", "value", "reason"))


def strict_events(messages: DataFrame) -> DataFrame:
    """Valid events, failing the job on the first non-empty message that is not one.

    The failure is raised inside the tasks with ``raise_error``, naming the message's
    partition and offset, so no rows are returned or written.
    """
    parsed = parse_messages(messages).where(F.col("status") != parsing.STATUS_EMPTY)
    bad = F.col("status") != parsing.STATUS_VALID
    message = F.concat(F.lit("invalid log event at partition "), F.col("partition").cast("string"),
                       F.lit(", offset "), F.col("offset").cast("string"), F.lit(": "),
                       F.col("reason"))
    checked = parsed.withColumn("_check", F.when(bad, F.raise_error(message)))
    return checked.where(F.col("_check").isNull()).select(*EVENT_COLUMNS)


def is_click(type_col: str = "type"):
    """1 when the type is exactly 'click' (case-sensitive, untrimmed), else 0."""
    return F.when(F.col(type_col) == F.lit("click"), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def classify_events(events: DataFrame) -> DataFrame:
    """Add a 0/1 click counter and its complement, the view counter."""
    return (events.withColumn("click_count", is_click())
            .withColumn("view_count", F.lit(1).cast("bigint") - F.col("click_count")))
