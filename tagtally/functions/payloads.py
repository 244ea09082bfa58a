"""Count message payloads: integers as UTF-8 decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_VALUE = "null_value"
NOT_UTF8 = "not_utf8"
OUT_OF_RANGE = "out_of_range"
NOT_INTEGER = "not_integer"

# An optional sign and ASCII digits, nothing else.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _trimmed_text(value: Column) -> Column:
    return F.trim(value.cast("string"), F.lit(" \t\r\n"))


def encode_count(n: Column) -> Column:
    """Integer to its decimal text, as UTF-8 bytes."""
    return F.encode(n.cast("string"), "UTF-8")


def decode_count(value: Column) -> Column:
    """The count carried by ``value``, or NULL when the payload is not usable."""
    text = _trimmed_text(value)
    ok = F.is_valid_utf8(value.cast("string")) & text.rlike(_INTEGER_TEXT)
    return F.when(ok, text.try_cast("bigint"))


def payload_problem(value: Column) -> Column:
    """Why ``value`` is not a usable count; NULL when it is."""
    text = _trimmed_text(value)
    return (F.when(value.isNull(), F.lit(NULL_VALUE))
            .when(~F.is_valid_utf8(value.cast("string")), F.lit(NOT_UTF8))
            .when(~text.rlike(_INTEGER_TEXT), F.lit(NOT_INTEGER))
            .when(text.try_cast("bigint").isNull(), F.lit(OUT_OF_RANGE)))
