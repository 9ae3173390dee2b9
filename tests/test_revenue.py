import pytest

from rivulet.plans import revenue as R
from rivulet.plans import revenue_sql as S
from tests.compare import assert_same_rows, oracle, spark_rows

CASES = [
    (R.join_nation_customer, S.JOIN_NATION_CUSTOMER_SQL),
    (R.join_customer_orders, S.JOIN_CUSTOMER_ORDERS_SQL),
    (R.join_orders_lineitem, S.JOIN_ORDERS_LINEITEM_SQL),
    (R.join_with_residual, S.JOIN_WITH_RESIDUAL_SQL),
    (R.join_batch_four_way, S.JOIN_BATCH_FOUR_WAY_SQL),
    (R.revenue_by_customer, S.REVENUE_BY_CUSTOMER_SQL),
    (R.returned_items_detail, S.RETURNED_ITEMS_DETAIL_SQL),
    (R.returned_revenue_day_totals, S.RETURNED_REVENUE_DAY_SQL),
    (R.returned_revenue_since_totals, S.RETURNED_REVENUE_SINCE_SQL),
    (R.revenue_by_nation_since, S.REVENUE_BY_NATION_SINCE_SQL),
    (R.returned_revenue_top20, S.RETURNED_REVENUE_TOP20_SQL),
    (R.returned_revenue_by_day, S.RETURNED_REVENUE_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    actual = spark_rows(job(spark, path))
    expected = oracle(path, sql)
    assert list(actual.columns) == list(expected.columns)
    ordered = "ORDER BY" in sql and "LIMIT" not in sql
    assert_same_rows(actual, expected, ordered=ordered)


def test_residual_on_balance(spark, sf):
    actual = spark_rows(R.join_with_residual(spark, sf, residual="c_acctbal >= 0"))
    expected = oracle(sf, S.JOIN_NATION_CUSTOMER_SQL + " WHERE c_acctbal >= 0")
    assert_same_rows(actual, expected)


def test_approx_distinct_customers(spark, sf):
    actual = spark_rows(R.approx_returned_customers_by_nation(spark, sf))
    exact = spark_rows(R.revenue_by_nation_since(spark, sf))
    got = dict(zip(actual.n_nationkey, actual.customers))
    for key, n in zip(exact.n_nationkey, exact.customers):
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_approx_quantiles(spark, sf):
    import math
    actual = spark_rows(R.approx_revenue_quantiles_by_nation(spark, sf))
    per = oracle(sf, """
        SELECT n_nationkey, c_custkey, SUM(l_extendedprice * (1 - l_discount)) AS revenue
        FROM src_nation n JOIN src_customer c ON c.c_nationkey = n.n_nationkey
        JOIN src_orders o ON o.o_custkey = c.c_custkey
        JOIN src_lineitem l ON l.l_orderkey = o.o_orderkey
        WHERE o_orderdate >= DATE '1995-03-13' AND l_returnflag = 'R'
        GROUP BY n_nationkey, c_custkey HAVING revenue IS NOT NULL""")
    for _, row in actual.iterrows():
        values = sorted(per[per.n_nationkey == row.n_nationkey].revenue)
        n = len(values)
        assert row.customers == n
        exact_rank = math.ceil(row.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, row.quantile_value)]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)
