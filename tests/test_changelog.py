import pytest

from rivulet.plans import changelog as P
from rivulet.plans import changelog_sql as S
from tests.compare import assert_same_rows, oracle, spark_rows

CASES = [
    (P.compact_changelog, S.COMPACT_CHANGELOG_SQL),
    (P.compact_changelog_latest, S.COMPACT_CHANGELOG_LATEST_SQL),
    (P.changelog_monotonic_check, S.CHANGELOG_MONOTONIC_CHECK_SQL),
    (P.changelog_restart_repeats, S.CHANGELOG_RESTART_REPEATS_SQL),
    (P.reconcile_stream_batch, S.RECONCILE_STREAM_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    actual = spark_rows(job(spark, path))
    expected = oracle(path, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)


def test_falling_steps_across_chunks(spark):
    from rivulet.operators.changelog import falling_steps
    # Made-up changelog: one customer whose total falls twice, with a null row.
    rows = [(i, 1, "a", v, 0.0, "X") for i, v in enumerate(
        [1.0, 2.0, None, 1.5, 3.0, 3.0, 2.0, 4.0])]
    log = spark.createDataFrame(rows, "line_no bigint, c_custkey bigint, c_name string, "
                                      "revenue double, c_acctbal double, n_name string")
    got = sorted((r.line_no, r.prev_revenue, r.revenue) for r in falling_steps(
        log, P.GROUP, width=2).collect())
    assert got == [(3, 2.0, 1.5), (6, 3.0, 2.0)]


def test_removing_repeats_keeps_compaction(spark, sf):
    log = P.read_result_log(spark, sf)
    repeats = P.changelog_restart_repeats(spark, sf).select("line_no")
    kept = log.join(repeats, "line_no", "left_anti")
    from rivulet.operators.changelog import compact_max
    a = spark_rows(compact_max(kept, P.GROUP))
    b = spark_rows(P.compact_changelog(spark, sf))
    assert_same_rows(a[list(b.columns)], b)
