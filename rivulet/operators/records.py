"""Replay lines <-> typed rows.

One replay line carries one row of one table. These operators route lines by
their trailing table tag, type the fields of valid lines, and give every
invalid line a reason, so that the typed tables and the quarantine together
hold every line exactly once. All of it is column expressions, so it runs
the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.numbers import DATE_FORMAT
from rivulet.functions.text import PIPE_RE, last_field, strip_trailing_delimiters, unquote
from rivulet.sources.tables import LAYOUTS, TABLE_TAGS

# Slice tags a replay line may carry (percent of the data).
SLICE_TAGS = ["25", "50", "75", "100"]

# Quarantine reasons, in the order they are checked.
REASON_UNKNOWN_TAG = "unknown_tag"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_VALUE = "bad_value"


def field_count(tag: str) -> int:
    """Fields of a valid line: the data fields, the slice and the tag."""
    return len(LAYOUTS[tag]) + 2


def with_payload(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``payload`` (the unquoted line) and ``table_name`` (its tag)."""
    payload = unquote(F.col(line_col))
    return (lines.withColumn("payload", payload)
                 .withColumn("table_name", last_field(F.col("payload"))))


def demux(lines: DataFrame) -> DataFrame:
    """Route lines to the four tables by tag; any other tag is dropped.

    Returns ``line_no, table_name, payload``; the payload keeps its tags.
    """
    return (with_payload(lines)
            .where(F.col("table_name").isin(*TABLE_TAGS))
            .select("line_no", "table_name", "payload"))


# Regex spelling of each field type inside a replay line (no delimiters).
FIELD_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "string": r"[^|]*",
}


def _row_pattern(tag: str) -> str:
    """Typed fields in table order between pipes, the first one non-empty."""
    parts = []
    for i, (_, kind) in enumerate(LAYOUTS[tag]):
        body = FIELD_PATTERNS[kind]
        if i == 0:
            parts.append(body if kind != "string" else "[^|]+")
        elif kind == "string":
            parts.append(body)
        else:
            parts.append(f"(?:{body})?")
    return r"\|".join(parts)


def line_pattern(tag: str, any_slice: bool = False) -> str:
    """One anchored regex that a valid ``tag`` line (after unquoting and
    dropping trailing empty fields) matches: its fields, then a slice tag and
    the table tag. With ``any_slice`` the slice may be any text."""
    slices = "[^|]*" if any_slice else "|".join(SLICE_TAGS)
    return f"^{_row_pattern(tag)}" + rf"\|(?:{slices})\|{tag}$"


def _kinds(tag: str) -> Column:
    return F.array(*[F.lit(kind) for _, kind in LAYOUTS[tag]])


def _fields_fit(fields: Column, kinds: Column) -> Column:
    """Every integer field fits its type and every date field is a real
    calendar day; fields were already checked against the line pattern.
    One lambda over the fields keeps the generated code small."""
    def fits(f: Column, kind: Column) -> Column:
        return (kind.isNull() | (f == F.lit(""))
                | ~kind.isin("int", "bigint", "date")
                | ((kind == "int") & f.try_cast("int").isNotNull())
                | ((kind == "bigint") & f.try_cast("bigint").isNotNull())
                | ((kind == "date")
                   & F.call_function("try_to_date", f, F.lit(DATE_FORMAT)).isNotNull()))
    return F.forall(F.zip_with(fields, kinds, fits), lambda ok: ok)


def _values_ok(stripped: Column, fields: Column, tag: str, any_slice: bool) -> Column:
    """The line matches its table's pattern, and every integer fits its type
    and every date is a real calendar day (what a pattern cannot check)."""
    return stripped.rlike(line_pattern(tag, any_slice)) & _fields_fit(fields, _kinds(tag))


def line_status(lines: DataFrame, any_slice: bool = False) -> DataFrame:
    """Add ``reason``: null for a valid line, else the first check it fails."""
    df = (with_payload(lines)
          .withColumn("_stripped", strip_trailing_delimiters(F.col("payload")))
          .withColumn("_fields", F.split(F.col("_stripped"), PIPE_RE, -1)))
    tag = F.col("table_name")
    count = F.size("_fields")
    count_ok = F.lit(False)
    pattern_ok = F.lit(False)
    kinds = F.lit(None).cast("array<string>")
    for t in TABLE_TAGS:
        count_ok = F.when(tag == t, count == field_count(t)).otherwise(count_ok)
        pattern_ok = F.when(tag == t, F.col("_stripped").rlike(line_pattern(t, any_slice))
                            ).otherwise(pattern_ok)
        kinds = F.when(tag == t, _kinds(t)).otherwise(kinds)
    values_ok = pattern_ok & _fields_fit(F.col("_fields"), kinds)
    reason = (F.when(~tag.isin(*TABLE_TAGS), F.lit(REASON_UNKNOWN_TAG))
               .when(~count_ok, F.lit(REASON_FIELD_COUNT))
               .when(~values_ok, F.lit(REASON_BAD_VALUE)))
    return df.withColumn("reason", reason).drop("_stripped")


def _typed_values(fields: Column, tag: str) -> list[tuple[str, Column]]:
    """``(name, typed column)`` from the fields of a line known to be valid."""
    out = []
    for i, (name, kind) in enumerate(LAYOUTS[tag]):
        f = F.get(fields, i)
        if kind == "string":
            value = F.nullif(f, F.lit(""))
        elif kind == "date":
            value = F.call_function("try_to_date", F.nullif(f, F.lit("")), F.lit(DATE_FORMAT))
        else:
            value = F.nullif(f, F.lit("")).try_cast(kind)
        out.append((name, value))
    return out


def parse_table(lines: DataFrame, tag: str, any_slice: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the valid ``tag`` lines: ``line_no, slice`` then the
    table's columns. Repeated lines give repeated rows. With ``any_slice`` the
    slice tag isn't checked, and is null if it is no number. ``keep`` names further
    columns of ``lines`` to go first."""
    cols = LAYOUTS[tag]
    df = (with_payload(lines)
          .where(F.col("table_name") == tag)
          .withColumn("_stripped", strip_trailing_delimiters(F.col("payload")))
          .withColumn("_fields", F.split(F.col("_stripped"), PIPE_RE, -1)))
    df = df.where(_values_ok(F.col("_stripped"), F.col("_fields"), tag, any_slice))
    return df.select(*keep, F.col("line_no"),
                     F.get(F.col("_fields"), len(cols)).try_cast("int").alias("slice"),
                     *[v.alias(n) for n, v in _typed_values(F.col("_fields"), tag)])


def check_text_rows(lines: DataFrame, tag: str) -> DataFrame:
    """Add ``fits``: the text line ``value`` holds one ``tag`` row, every field followed by a pipe."""
    fields = F.split(F.col("value"), PIPE_RE, -1)
    return lines.withColumn(
        "fits", F.col("value").rlike(rf"^{_row_pattern(tag)}\|\z") & _fields_fit(fields, _kinds(tag)))


def split_text_rows(checked: DataFrame, tag: str) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` of lines that ``check_text_rows`` checked: the typed rows, and
    the lines that don't have the table's fields."""
    rows = checked.where("fits").select(F.split(F.col("value"), PIPE_RE, -1).alias("_fields"))
    return rows.select(*[v.alias(n) for n, v in _typed_values(F.col("_fields"), tag)]), checked.where("not fits").drop("fits")


def quarantine(lines: DataFrame, any_slice: bool = False) -> DataFrame:
    """Every line no parser accepts: ``line_no, line, reason``."""
    return (line_status(lines, any_slice).where(F.col("reason").isNotNull())
            .select("line_no", "line", "reason"))


def typed_tables(lines: DataFrame) -> dict[str, DataFrame]:
    return {tag: parse_table(lines, tag) for tag in TABLE_TAGS}


# Characters a text value may not hold in a replay line: the field delimiter
# and line breaks.
FORBIDDEN_CHARACTERS = r"[|\n\r]"


def first_forbidden_column(tag: str) -> Column:
    """Name of the first text column (in table order) holding a delimiter or
    a line break; null when the row can be written."""
    out = F.lit(None).cast("string")
    for name, kind in reversed(LAYOUTS[tag]):
        if kind == "string":
            out = F.when(F.col(name).rlike(FORBIDDEN_CHARACTERS), F.lit(name)).otherwise(out)
    return out


def serialize_fields(tag: str) -> Column:
    """A row's fields in table order joined by pipes: text verbatim, null as
    empty, doubles as plain shortest decimals, dates as yyyy-MM-dd."""
    from rivulet.functions.numbers import value_text
    return F.concat_ws("|", *[F.coalesce(value_text(F.col(name), kind), F.lit(""))
                              for name, kind in LAYOUTS[tag]])


def replay_payload(tag: str, slice_col: Column) -> Column:
    """``fields|slice|table`` for a row of ``tag``."""
    return F.concat_ws("|", serialize_fields(tag), slice_col.cast("string"), F.lit(tag))


def parse_inline(df: DataFrame, line_col: str, tag: str, prefix: str) -> DataFrame:
    """Parse ``line_col`` of each row as a ``tag`` line in place: adds
    ``<prefix>ok`` (the line is valid) and ``<prefix><column>`` typed values."""
    payload = unquote(F.col(line_col))
    d = (df.withColumn(f"{prefix}stripped", strip_trailing_delimiters(payload))
           .withColumn(f"{prefix}fields", F.split(F.col(f"{prefix}stripped"), PIPE_RE, -1)))
    fields = F.col(f"{prefix}fields")
    d = d.withColumn(f"{prefix}ok", _values_ok(F.col(f"{prefix}stripped"), fields, tag, any_slice=False))
    for name, value in _typed_values(fields, tag):
        d = d.withColumn(f"{prefix}{name}", value)
    return d.drop(f"{prefix}fields", f"{prefix}stripped")
