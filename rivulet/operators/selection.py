"""Keys at given positions of a table, found by counting instead of sorting.

To cut a table into parts by position only the keys at the cuts are needed. The
keys' range is counted in equal ranges; the one that holds a position is counted
again in finer ranges, until a range is a single key. Each step is a scan of the
key column with a filter, and a few thousand counts reach the driver. Rows are
neither shuffled nor sorted, and a key that many rows share does no harm.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.numbering import number_rows

RANGES = 4096  # counted for each position at a time


@dataclass
class Cut:
    """The key at a position: its values, and how many of the rows that share it
    come before the position."""
    key: list[int | None]
    inside: int


@dataclass
class _Span:
    position: int
    low: int
    high: int
    before: int = field(default=0)


def _find(rows: DataFrame, key: str, positions: list[int]) -> list[tuple[int | None, int]]:
    """For each position, ``(value, rows before that value)``; nulls come first."""
    nulls, low, high = rows.agg(F.count_if(F.col(key).isNull()), F.min(key), F.max(key)).first()
    spans = [_Span(p, low, high, nulls) for p in positions if p >= nulls]
    while any(s.low < s.high for s in spans):
        open_spans = [s for s in spans if s.low < s.high]
        widths = [-(-(s.high - s.low + 1) // RANGES) for s in open_spans]
        place = [F.when(F.col(key).between(s.low, s.high),
                        F.struct(F.lit(i).alias("span"), F.expr(f"(`{key}` - {s.low}L) div {w}L").alias("part")))
                 for i, (s, w) in enumerate(zip(open_spans, widths))]
        ranges = reduce(or_, [F.col(key).between(s.low, s.high) for s in open_spans])
        counts = (rows.where(ranges).select(F.explode(F.array_compact(F.array(*place))).alias("at"))
                      .groupBy("at.span", "at.part").count().orderBy("span", "part").collect())
        for i, (span, width) in enumerate(zip(open_spans, widths)):
            for _, part, n in (c for c in counts if c[0] == i):
                if span.position < span.before + n:
                    start = span.low + part * width
                    span.low, span.high = start, min(span.high, start + width - 1)
                    break
                span.before += n
    found = iter(spans)
    return [(None, 0) if p < nulls else ((s := next(found)).low, s.before) for p in positions]


def cuts_at(rows: DataFrame, keys: list[str], positions: list[int]) -> list[Cut]:
    """The cuts at zero-based ``positions``, each below the number of rows, in the
    order of the integer columns ``keys``."""
    cuts = []
    for position, (value, before) in zip(positions, _find(rows, keys[0], positions)):
        cut = Cut([value], position - before)
        if len(keys) > 1 and cut.inside:
            rest = cuts_at(rows.where(F.col(keys[0]).eqNullSafe(F.lit(value))), keys[1:], [cut.inside])[0]
            cut = Cut([value, *rest.key], rest.inside)
        cuts.append(cut)
    return cuts


def _holds(keys: list[str], cut: Cut) -> Column:
    return reduce(and_, [F.col(k).eqNullSafe(F.lit(v)) for k, v in zip(keys, cut.key)])


def _before(keys: list[str], cut: Cut) -> Column:
    """The row's key comes before the cut's, nulls first."""
    out = F.lit(False)
    for key, value in reversed(list(zip(keys, cut.key))):
        less = F.lit(False) if value is None else F.coalesce(F.col(key) < value, F.lit(True))
        out = less | (F.col(key).eqNullSafe(F.lit(value)) & out)
    return out


def with_part(rows: DataFrame, keys: list[str], ends: list[int], out: str, total: int | None = None) -> DataFrame:
    """Add ``out``: how many of the positions ``ends`` a row's position has reached,
    with rows in the order of ``keys``. ``total`` is the number of rows, if known.

    Only where a cut falls between rows that share a key are these rows numbered,
    with equal rows side by side.
    """
    total = rows.count() if total is None else total
    inner = [e for e in ends if 0 < e < total]
    cuts = cuts_at(rows, keys, inner) if inner else []
    passed_all = F.lit(sum(e <= 0 for e in ends))
    split = [c for c in cuts if c.inside]
    place = f"_place_{out}"
    if split:
        shared = reduce(or_, [_holds(keys, c) for c in split])
        ties = number_rows(rows.where(shared), [*keys, F.xxhash64(*rows.columns)], out=place)
        # A key of fewer columns than ``keys`` never splits, so the keys of ties are whole.
        first = ties.groupBy(*keys).agg(F.min(place).alias("_first")).collect()
        start = reduce(lambda other, r: F.when(_holds(keys, Cut([r[k] for k in keys], 0)), r["_first"]).otherwise(other),
                       first, F.lit(0))
        rows = rows.where(~shared).withColumn(place, F.lit(0).cast("bigint")).unionByName(
            ties.withColumn(place, F.col(place) - start))
    part = passed_all
    for cut in cuts:
        earlier = _before(keys, cut)
        if cut.inside:
            earlier = earlier | (_holds(keys, cut) & (F.col(place) < cut.inside))
        part = part + F.when(earlier, 0).otherwise(1)
    return rows.withColumn(out, part).drop(place)
