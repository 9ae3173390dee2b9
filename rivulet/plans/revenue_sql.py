"""Reference SQL for the batch revenue jobs, in portable SQL over the source
tables (``src_nation``, ``src_customer``, ``src_orders``, ``src_lineitem``).
Tests run these with an independent engine and compare results."""

_CHAIN = """
FROM src_nation n
JOIN src_customer c ON c.c_nationkey = n.n_nationkey
JOIN src_orders o ON o.o_custkey = c.c_custkey
JOIN src_lineitem l ON l.l_orderkey = o.o_orderkey
"""

JOIN_NATION_CUSTOMER_SQL = """
SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_comment, n_name
FROM src_customer c JOIN src_nation n ON c.c_nationkey = n.n_nationkey
"""

JOIN_CUSTOMER_ORDERS_SQL = """
SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_comment, n_name,
       o_orderkey
FROM src_customer c JOIN src_nation n ON c.c_nationkey = n.n_nationkey
JOIN src_orders o ON o.o_custkey = c.c_custkey
"""

JOIN_ORDERS_LINEITEM_SQL = f"""
SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_comment, n_name,
       o_orderkey, l_extendedprice, l_discount
{_CHAIN}
"""

JOIN_WITH_RESIDUAL_SQL = JOIN_NATION_CUSTOMER_SQL

JOIN_BATCH_FOUR_WAY_SQL = f"""
SELECT n_nationkey, n_name, c_custkey, c_name, c_address, c_phone, c_acctbal, c_comment,
       o_orderkey, o_orderdate, l_linenumber, l_extendedprice, l_discount, l_returnflag
{_CHAIN}
WHERE n_name = 'CANADA' AND o_orderdate = DATE '1995-02-06' AND l_returnflag = 'R'
"""

REVENUE_BY_CUSTOMER_SQL = f"""
SELECT c_custkey, c_name, c_acctbal, c_phone, n_name,
       SUM(l_extendedprice * (1 - l_discount)) AS revenue
{_CHAIN}
WHERE n_name = 'CANADA' AND o_orderdate = DATE '1995-02-06' AND l_returnflag = 'R'
GROUP BY c_custkey, c_name, c_acctbal, c_phone, n_name
ORDER BY c_custkey, c_name, c_acctbal, c_phone, n_name
"""

RETURNED_ITEMS_DETAIL_SQL = f"""
SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_comment, n_name,
       o_orderkey, l_extendedprice, l_discount
{_CHAIN}
WHERE o_orderdate >= DATE '1995-03-13' AND l_returnflag = 'R'
"""

_TOTALS = """
SELECT c_custkey, c_name, SUM(l_extendedprice * (1 - l_discount)) AS revenue, c_acctbal,
       n_name, c_address, c_phone, c_comment, COUNT(*) AS updates
"""

RETURNED_REVENUE_DAY_SQL = f"""
{_TOTALS}
{_CHAIN}
WHERE n_name = 'CANADA' AND o_orderdate = DATE '1995-02-06' AND l_returnflag = 'R'
GROUP BY c_custkey, c_name, c_address, c_phone, c_acctbal, c_comment, n_name
"""

RETURNED_REVENUE_SINCE_SQL = f"""
{_TOTALS}
{_CHAIN}
WHERE o_orderdate >= DATE '1995-03-13' AND l_returnflag = 'R'
GROUP BY c_custkey, c_name, c_address, c_phone, c_acctbal, c_comment, n_name
"""

REVENUE_BY_NATION_SINCE_SQL = f"""
SELECT n_nationkey, n_name, SUM(l_extendedprice * (1 - l_discount)) AS revenue,
       COUNT(DISTINCT c_custkey) AS customers, COUNT(*) AS lines
{_CHAIN}
WHERE o_orderdate >= DATE '1995-03-13' AND l_returnflag = 'R'
GROUP BY n_nationkey, n_name
"""

RETURNED_REVENUE_TOP20_SQL = f"""
WITH g AS (
  SELECT c_custkey, c_name, SUM(l_extendedprice * (1 - l_discount)) AS revenue, c_acctbal,
         n_name, c_address, c_phone, c_comment
  {_CHAIN}
  WHERE o_orderdate >= DATE '1995-03-13' AND l_returnflag = 'R'
  GROUP BY c_custkey, c_name, c_address, c_phone, c_acctbal, c_comment, n_name
  HAVING SUM(l_extendedprice * (1 - l_discount)) IS NOT NULL
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, c_custkey) AS INTEGER) AS revenue_rank,
       c_custkey, c_name, revenue, c_acctbal, n_name, c_address, c_phone, c_comment
FROM g ORDER BY revenue DESC, c_custkey LIMIT 20
"""

RETURNED_REVENUE_BY_DAY_SQL = f"""
SELECT o_orderdate, c_custkey, c_name, c_acctbal, c_phone, n_name,
       SUM(l_extendedprice * (1 - l_discount)) AS revenue
{_CHAIN}
WHERE n_name = 'CANADA' AND l_returnflag = 'R' AND o_orderdate IS NOT NULL
GROUP BY o_orderdate, c_custkey, c_name, c_acctbal, c_phone, n_name
"""
