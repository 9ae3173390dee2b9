"""Ordered scans within groups that stay parallel when one group is huge.

A window partitioned by a group puts the whole group into one task, and one
payment reference or one customer may hold a third of all rows. These scans
cut each group into chunks of at most ``width`` rows: rows are ordered by a
unique integer (an arrival number), so a chunk ``order // width`` holds at
most ``width`` rows of a group. Each chunk is scanned by a window over
(group, chunk); a summary with one row per (group, chunk) carries the state
of earlier chunks forward, and is joined back. The summary window for a
group sees one row per chunk, i.e. ``rows / width`` rows, not the rows
themselves.

When the order is not one unique integer (several columns), rows are first
given dense ranks by ``number_rows`` and the rank serves as the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.numbering import number_rows

DEFAULT_WIDTH = 1 << 16

_CHUNK = "_chunk"


def _chunked(df: DataFrame, order: str, width: int) -> DataFrame:
    return df.withColumn(_CHUNK, F.floor(F.col(order) / F.lit(width)).cast("bigint"))


def _attach(df: DataFrame, summary: DataFrame, group: list[str]) -> DataFrame:
    """Join a (group, chunk) summary back onto its rows; nulls in the group
    match nulls."""
    renamed = summary.select(*[F.col(g).alias(f"_s_{g}") for g in group],
                             F.col(_CHUNK).alias("_s_chunk"),
                             *[c for c in summary.columns if c not in group and c != _CHUNK])
    cond = [F.col(g).eqNullSafe(F.col(f"_s_{g}")) for g in group]
    cond.append(F.col(_CHUNK) == F.col("_s_chunk"))
    out = df.join(renamed, cond, "left")
    return out.drop(*[f"_s_{g}" for g in group], "_s_chunk")


def previous_row(df: DataFrame, group: list[str], order: str, cols: list[str],
                 prefix: str = "prev_", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` on the previous row of the group
    in ``order`` (a unique integer), null on the group's first row."""
    d = _chunked(df, order, width)
    local = Window.partitionBy(*group, _CHUNK).orderBy(order)
    d = d.withColumn("_lag", F.lag(F.struct(*cols)).over(local))
    last = (d.groupBy(*group, _CHUNK)
            .agg(F.max(F.struct(F.col(order).alias("_o"), F.struct(*cols).alias("_v")))
                 .getField("_v").alias("_last")))
    carry = last.select(*group, _CHUNK, F.lag("_last").over(
        Window.partitionBy(*group).orderBy(_CHUNK)).alias("_carry"))
    d = _attach(d, carry, group)
    prev = F.coalesce(F.col("_lag"), F.col("_carry"))
    d = d.select("*", *[prev.getField(c).alias(prefix + c) for c in cols])
    return d.drop("_lag", "_carry", _CHUNK)


def running_totals(df: DataFrame, group: list[str], order: list[str] | str,
                   sums: dict[str, Column], count: str | None = None,
                   width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add, per row, running sums of the ``sums`` expressions (named by their
    keys) over the rows of its group up to and including it in ``order``,
    and optionally a running row count ``count`` (1, 2, ...).

    Sums skip nulls and are null until a non-null value arrives. ``order``
    must identify rows within a group; a list of columns is first turned
    into dense ranks.
    """
    if isinstance(order, str):
        d, key = df, order
    else:
        d = number_rows(df, [*group, *order], out="_rank")
        key = "_rank"
    d = _chunked(d, key, width)
    for name, expr in sums.items():
        d = d.withColumn(f"_x_{name}", expr).withColumn(
            f"_n_{name}", F.when(expr.isNotNull(), F.lit(1)).otherwise(F.lit(0)))
    local = (Window.partitionBy(*group, _CHUNK).orderBy(key)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name in sums:
        d = (d.withColumn(f"_ls_{name}", F.sum(f"_x_{name}").over(local))
              .withColumn(f"_ln_{name}", F.sum(f"_n_{name}").over(local)))
    d = d.withColumn("_lc", F.count(F.lit(1)).over(local))
    aggs = [F.count(F.lit(1)).alias("_tc")]
    for name in sums:
        aggs += [F.sum(f"_x_{name}").alias(f"_ts_{name}"), F.sum(f"_n_{name}").alias(f"_tn_{name}")]
    totals = d.groupBy(*group, _CHUNK).agg(*aggs)
    earlier = (Window.partitionBy(*group).orderBy(_CHUNK)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = [F.sum("_tc").over(earlier).alias("_cc")]
    for name in sums:
        carried += [F.sum(f"_ts_{name}").over(earlier).alias(f"_cs_{name}"),
                    F.sum(f"_tn_{name}").over(earlier).alias(f"_cn_{name}")]
    carry = totals.select(*group, _CHUNK, *carried)
    d = _attach(d, carry, group)
    for name in sums:
        nonnull = F.col(f"_ln_{name}") + F.coalesce(F.col(f"_cn_{name}"), F.lit(0))
        total = F.coalesce(F.col(f"_ls_{name}"), F.lit(0.0)) + F.coalesce(F.col(f"_cs_{name}"),
                                                                          F.lit(0.0))
        d = d.withColumn(name, F.when(nonnull > 0, total))
    if count:
        d = d.withColumn(count, F.col("_lc") + F.coalesce(F.col("_cc"), F.lit(0)))
    helper = [c for c in d.columns if c.startswith(("_x_", "_n_", "_ls_", "_ln_", "_cs_", "_cn_"))]
    return d.drop(*helper, "_lc", "_cc", _CHUNK, "_rank")
