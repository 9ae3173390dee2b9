"""Replay-line text handling: unquoting, splitting and tags.

A replay line is ``f1|f2|...|fk|SLICE|TABLE``. A line that held a comma was
wrapped in double quotes by the CSV writer; the reader only drops the first
and last character, so doubled inner quotes stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIPE = "|"
PIPE_RE = r"\|"


def unquote(line: Column) -> Column:
    """Drop the first and last character of a line that starts with a double quote."""
    return F.when(
        line.startswith('"'), line.substr(F.lit(2), F.length(line) - F.lit(2))
    ).otherwise(line)


def strip_trailing_delimiters(text: Column) -> Column:
    """Remove trailing pipes, so that trailing empty fields disappear."""
    return F.regexp_replace(text, r"\|+$", "")


def last_field(text: Column) -> Column:
    """The last field left after trailing empty fields are dropped; '' if none."""
    return F.substring_index(strip_trailing_delimiters(text), PIPE, -1)


def field_at(fields: Column, index: int) -> Column:
    """Zero-based field access that yields null when out of range."""
    return F.get(fields, index)


def csv_wrap(payload: Column) -> Column:
    """The text a one-column CSV writer emits: wrapped in quotes, inner quotes
    doubled, when the payload holds a comma; unchanged otherwise."""
    return F.when(
        payload.contains(","),
        F.concat(F.lit('"'), F.replace(payload, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(payload)
