"""Reference SQL for the changelog jobs over ``result_log`` and the source tables."""

COMPACT_CHANGELOG_SQL = """
SELECT c_custkey, c_name, c_acctbal, n_name, MAX(revenue) AS revenue
FROM result_log GROUP BY c_custkey, c_name, c_acctbal, n_name
"""

COMPACT_CHANGELOG_LATEST_SQL = """
SELECT c_custkey, c_name, c_acctbal, n_name,
       arg_max(revenue, CASE WHEN revenue IS NOT NULL THEN line_no END) AS revenue,
       MAX(CASE WHEN revenue IS NOT NULL THEN line_no END) AS last_line_no,
       COUNT(*) AS updates
FROM result_log GROUP BY c_custkey, c_name, c_acctbal, n_name
HAVING COUNT(revenue) > 0
"""

CHANGELOG_MONOTONIC_CHECK_SQL = """
SELECT line_no, c_custkey, c_name, c_acctbal, n_name, prev_revenue, revenue FROM (
  SELECT *, LAG(revenue) OVER (PARTITION BY c_custkey, c_name, c_acctbal, n_name
                               ORDER BY line_no) AS prev_revenue
  FROM result_log WHERE revenue IS NOT NULL)
WHERE revenue < prev_revenue
"""

CHANGELOG_RESTART_REPEATS_SQL = """
SELECT line_no, c_custkey, revenue, first_line_no FROM (
  SELECT *, MIN(line_no) OVER (PARTITION BY c_custkey, c_name, revenue, c_acctbal, n_name)
         AS first_line_no
  FROM result_log)
WHERE line_no > first_line_no
"""

RECONCILE_STREAM_BATCH_SQL = """
WITH s AS (
  SELECT c_custkey, c_name, c_acctbal, n_name,
         arg_max(revenue, CASE WHEN revenue IS NOT NULL THEN line_no END) AS stream_revenue
  FROM result_log GROUP BY c_custkey, c_name, c_acctbal, n_name HAVING COUNT(revenue) > 0),
b AS (
  SELECT c_custkey, c_name, c_acctbal, n_name,
         SUM(l_extendedprice * (1 - l_discount)) AS batch_revenue
  FROM src_nation n JOIN src_customer c ON c.c_nationkey = n.n_nationkey
  JOIN src_orders o ON o.o_custkey = c.c_custkey
  JOIN src_lineitem l ON l.l_orderkey = o.o_orderkey
  WHERE n_name = 'CANADA' AND o_orderdate = DATE '1995-02-06' AND l_returnflag = 'R'
  GROUP BY c_custkey, c_name, c_acctbal, n_name
  HAVING SUM(l_extendedprice * (1 - l_discount)) IS NOT NULL)
SELECT coalesce(b.c_custkey, s.c_custkey) AS c_custkey, coalesce(b.c_name, s.c_name) AS c_name,
       coalesce(b.c_acctbal, s.c_acctbal) AS c_acctbal, coalesce(b.n_name, s.n_name) AS n_name,
       s.stream_revenue, b.batch_revenue,
       CASE WHEN b.c_custkey IS NOT NULL AND s.c_custkey IS NOT NULL THEN
              CASE WHEN abs(s.stream_revenue - b.batch_revenue) <= 0.01 THEN 'match'
                   ELSE 'mismatch' END
            WHEN b.c_custkey IS NOT NULL THEN 'missing' ELSE 'extra' END AS status
FROM b FULL OUTER JOIN s
  ON b.c_custkey IS NOT DISTINCT FROM s.c_custkey AND b.c_name IS NOT DISTINCT FROM s.c_name
 AND b.c_acctbal IS NOT DISTINCT FROM s.c_acctbal AND b.n_name IS NOT DISTINCT FROM s.n_name
"""
