import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators import selection
from rivulet.operators.selection import cuts_at, with_part


@pytest.mark.parametrize("ranges", [2, 4096])
def test_parts_equal_those_of_sorted_rows(spark, monkeypatch, ranges):
    monkeypatch.setattr(selection, "RANGES", ranges)
    rng = random.Random(2)
    # A third of the rows share one key; some keys are null, negative or far apart.
    keys = [7] * 100 + [None] * 9 + [rng.choice([-5, 0, 10 ** 15, rng.randrange(90)]) for _ in range(191)]
    rows = [(k, rng.choice([None, 1, 2, 2 ** 40])) for k in keys]
    table = spark.createDataFrame(rows, "k bigint, n bigint").repartition(5)
    order = sorted(rows, key=lambda r: tuple((v is not None, v or 0) for v in r))
    ends = [0, 4, 75, 150, 151, 225, 300]
    found = with_part(table, ["k", "n"], ends, "part")
    expected = sorted((sum(i >= e for e in ends), str(r)) for i, r in enumerate(order))
    assert sorted((r.part, str((r.k, r.n))) for r in found.collect()) == expected
    for position, cut in zip(range(0, 300, 37), cuts_at(table, ["k", "n"], list(range(0, 300, 37)))):
        assert tuple(cut.key) == order[position][:len(cut.key)]


def test_empty_table(spark):
    none = spark.createDataFrame([], "k bigint")
    assert with_part(none, ["k"], [0, 0, 0], "part").count() == 0


def test_no_row_is_shuffled_where_keys_are_distinct(spark):
    table = spark.range(1000).withColumnRenamed("id", "k")
    found = with_part(table, ["k"], [250, 500, 750], "part")
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r["count"] for r in found.groupBy(F.col("part")).count().orderBy("part").collect()] == [250] * 4
