"""Column types inferred from all values of delimited text.

A type guessed from the first rows breaks on the first odd value further down. So
every value is sorted into the narrowest sort it fits, and the counts of the sorts
decide a column's type. Counts merge, so tasks count apart and order doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import PIPE_RE, field_at, unquote
from rivulet.sources.tables import LAYOUTS, TABLE_TAGS

SORTS = ["empties", "integers", "decimals", "dates", "texts"]


def value_sort(value: Column) -> Column:
    """The first of ``SORTS`` that a text value fits."""
    date = F.call_function("try_to_date", value, F.lit("yyyy-MM-dd"))
    return (F.when(value == "", "empties")
             .when(value.rlike(r"^-?[0-9]+\z") & value.try_cast("bigint").isNotNull(), "integers")
             .when(value.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), "decimals")
             .when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & date.isNotNull(), "dates")
             .otherwise("texts"))


def tagged_fields(lines: DataFrame) -> DataFrame:
    """``table_name`` and the ``fields`` of lines that have their table's number of
    them; the slice and table tags are left out."""
    fields = F.split(unquote(F.col("line")), PIPE_RE, -1)
    size = F.lit(None).cast("int")
    for tag in TABLE_TAGS:
        size = F.when(F.col("table_name") == tag, len(LAYOUTS[tag])).otherwise(size)
    cut = lines.select(fields.alias("fields")).withColumn("table_name", F.element_at("fields", -1))
    return cut.where(F.size("fields") == size + 2).select("table_name", F.slice("fields", F.lit(1), size).alias("fields"))


def infer_types(rows: DataFrame) -> DataFrame:
    """For each ``table_name`` and ``position`` of ``fields`` the type that holds all
    its values, and how many values there are of each sort."""
    counts = rows.select("table_name", F.posexplode("fields").alias("position", "value")).withColumn(
        "sort", value_sort(F.col("value"))).groupBy("table_name", "position").agg(
        *[F.count_if(F.col("sort") == s).alias(s) for s in SORTS])
    numbers = F.col("integers") + F.col("decimals")
    kind = (F.when((F.col("texts") > 0) | ((F.col("dates") > 0) == (numbers > 0)), "string")
             .when(F.col("dates") > 0, "date").when(F.col("decimals") > 0, "double").otherwise("bigint"))
    return counts.select("table_name", "position", kind.alias("inferred_type"), *SORTS)


def typed_rows(rows: DataFrame, table: str, kinds: list[str]) -> DataFrame:
    """The rows of one table with its columns ``c0``, ``c1``, ... cast to ``kinds``; empty values are null."""
    values = [F.nullif(field_at(F.col("fields"), i), F.lit("")) for i in range(len(kinds))]
    return rows.where(F.col("table_name") == table).select(
        *[v.cast(kind).alias(f"c{i}") for i, (v, kind) in enumerate(zip(values, kinds))])
