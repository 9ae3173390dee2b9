"""Result changelogs: successive running totals per group, as streamed out.

A changelog row has no retraction flag; a group's current value is its
latest row. These operators compact a changelog, check that totals only
rise, find rows re-emitted after a restart, and compare with a batch answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scans import DEFAULT_WIDTH, previous_row


def compact_max(log: DataFrame, group: list[str], value: str = "revenue") -> DataFrame:
    """One row per group with the largest non-null value (right only while
    totals never fall)."""
    return log.groupBy(*group).agg(F.max(value).alias(value))


def compact_latest(log: DataFrame, group: list[str], order: str = "line_no",
                   value: str = "revenue") -> DataFrame:
    """One row per group with a non-null value: the value on its latest row
    holding one, that row's position and the group's number of rows."""
    latest = F.max(F.when(F.col(value).isNotNull(),
                          F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    out = (log.groupBy(*group)
           .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("updates"))
           .where(F.col("_latest").isNotNull()))
    return out.select(*group, F.col("_latest.v").alias(value),
                      F.col("_latest.o").alias(f"last_{order}"), "updates")


def falling_steps(log: DataFrame, group: list[str], order: str = "line_no",
                  value: str = "revenue", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Rows whose value is strictly below the previous non-null value of their
    group, with ``prev_<value>``."""
    rows = log.where(F.col(value).isNotNull())
    rows = previous_row(rows, group, order, [value], width=width)
    return rows.where(F.col(value) < F.col(f"prev_{value}"))


def repeated_rows(log: DataFrame, compare: list[str], order: str = "line_no") -> DataFrame:
    """Rows equal (nulls equal) to a row with a smaller ``order``, with
    ``first_<order>`` of their first copy."""
    first = log.groupBy(*compare).agg(F.min(order).alias(f"first_{order}"))
    renamed = first.select(*[F.col(c).alias(f"_f_{c}") for c in compare], f"first_{order}")
    cond = [F.col(c).eqNullSafe(F.col(f"_f_{c}")) for c in compare]
    return (log.join(renamed, cond, "inner")
            .where(F.col(order) > F.col(f"first_{order}"))
            .drop(*[f"_f_{c}" for c in compare]))
