"""Typed values as the text of replay lines, which reads back exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def plain_double_text(value: Column) -> Column:
    """Shortest decimal text of a double that reads back exactly, in plain
    notation with at least one fractional digit (``100.0``, ``-5.5``,
    ``0.00001``, ``12345678.9``); null stays null.

    Spark turns a double into a decimal through its shortest text, so a
    decimal cast with enough scale prints exactly those digits; trailing
    zeros are then trimmed. Doubles from 1e16 up are whole numbers. Values
    below 1e-20 in magnitude, which plain notation would spell with over 37
    digits, keep Spark's scientific text.
    """
    mag = F.abs(value)

    def trimmed(text: Column) -> Column:
        return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", ".0")
    whole = F.concat(value.try_cast("decimal(38,0)").cast("string"), F.lit(".0"))
    mid = trimmed(value.try_cast("decimal(38,18)").cast("string"))
    small = trimmed(value.try_cast("decimal(38,37)").cast("string"))
    plain = (F.when(mag >= F.lit(1e16), whole).when(mag >= F.lit(1.0), mid)
             .when((mag >= F.lit(1e-20)) | (mag == F.lit(0.0)), small))
    text = value.cast("string")
    # Spark's own text is already plain for most values; only an exponent
    # needs the decimal route.
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def date_text(value: Column) -> Column:
    return F.date_format(value, DATE_FORMAT)


def value_text(value: Column, kind: str) -> Column:
    """Text of a typed value as written in a replay line; null stays null."""
    if kind == "double":
        return plain_double_text(value)
    if kind == "date":
        return date_text(value)
    return value.cast("string")
