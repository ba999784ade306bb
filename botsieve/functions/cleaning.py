"""Column expressions for raw text: decoding, framing removal, empty and blank tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One leading '[' (start of input only) or one trailing ',' or ']' (end of input only).
# \A and \z are used instead of ^ and $ because $ also matches before a final line
# terminator, which would strip the comma of a line ending in ",\r".
FRAMING_PATTERN = r"\A\[|[,\]]\z"

# JSON white space: space, tab, line feed, carriage return.
BLANK_PATTERN = r"\A[ \t\r\n]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: str | Column) -> Column:
    """Bytes to text; byte sequences that are not valid UTF-8 become U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def clean_line(line: str | Column) -> Column:
    """Strip JSON-array framing by position.

    Removes one leading '[' if it is the first character and one trailing ',' or ']'
    if it is the last character of the original line. Nothing is trimmed, so a line
    ending in a carriage return or a space keeps its comma.
    """
    return F.regexp_replace(_col(line), FRAMING_PATTERN, "")


def is_empty(text: str | Column) -> Column:
    """Null or zero-length."""
    c = _col(text)
    return c.isNull() | (F.length(c) == 0)


def is_blank(text: str | Column) -> Column:
    """Non-empty and made only of JSON white space."""
    return _col(text).rlike(BLANK_PATTERN)
