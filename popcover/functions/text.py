"""Column expressions for comma-separated text lines.

Landed files carry no quoting.  A line is cut at every comma; one trailing
carriage return is removed first and trailing empty fields are dropped, so
``"a,b,,"`` has two fields.  All helpers return JVM-side ``Column``
expressions, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text patterns used to validate fields (Java regular expressions, anchored
# at the very end of the text with \z so a stray line break cannot match).
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DIGITS_OR_EMPTY = r"^[0-9]*\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Split a raw line on every comma and drop trailing empty fields."""
    body = F.regexp_replace(strip_carriage_return(line), r",+\z", "")
    return F.split(body, ",", -1)


def trim_spaces(text: Column) -> Column:
    """Trim space characters (only ``' '``) at both ends."""
    return F.trim(text)


def is_whole_number(text: Column) -> Column:
    """True when the text, spaces trimmed, is an optionally signed integer
    that fits in 64 bits."""
    t = trim_spaces(text)
    return t.rlike(WHOLE_NUMBER) & t.try_cast("bigint").isNotNull()


def to_whole_number(text: Column) -> Column:
    """The integer value of a field accepted by :func:`is_whole_number`."""
    t = trim_spaces(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def is_digits_or_empty(text: Column) -> Column:
    return trim_spaces(text).rlike(DIGITS_OR_EMPTY)


def to_optional_id(text: Column) -> Column:
    """Digits as a number (``007`` is 7); empty text gives null."""
    t = trim_spaces(text)
    return F.when((t != "") & t.rlike(DIGITS_OR_EMPTY), t.try_cast("bigint"))


def to_decimal(text: Column) -> Column:
    """A plain decimal number as a finite double, else null."""
    value = trim_spaces(text).try_cast("double")
    return F.when(trim_spaces(text).rlike(DECIMAL_NUMBER) & (F.abs(value) < float("inf")), value)


def to_date_time(text: Column) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``; anything else,
    including impossible dates, gives null."""
    return F.when(text.rlike(DATE_TIME), text.try_cast("timestamp_ntz"))
