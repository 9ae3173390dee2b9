"""Reference SQL for the streaming jobs, stated by their final results over a
table ``replay_lines(line_no, line)`` (replay jobs) or the four source tables."""

from rivulet.plans.replay_sql import parse_sql
from rivulet.plans.revenue_sql import RETURNED_REVENUE_DAY_SQL, RETURNED_REVENUE_SINCE_SQL

_TYPED = (f"n AS ({parse_sql('nation')}), c AS ({parse_sql('customer')}), "
          f"o AS ({parse_sql('orders')}), l AS ({parse_sql('lineitem')})")

_JOINED = f"""
WITH {_TYPED},
j AS (
  SELECT n.line_no AS nation_line_no, c.line_no AS customer_line_no, o.line_no AS orders_line_no,
         l.line_no AS lineitem_line_no, c_custkey, c_name, c_address, c_nationkey, c_phone,
         c_acctbal, c_comment, n_nationkey, n_name, o_orderkey, o_orderdate, l_extendedprice,
         l_discount, l_returnflag,
         greatest(n.line_no, c.line_no, o.line_no, l.line_no) AS done
  FROM n JOIN c ON c.c_nationkey = n.n_nationkey JOIN o ON o.o_custkey = c.c_custkey
  JOIN l ON l.l_orderkey = o.o_orderkey)
"""

_SINCE = "o_orderdate >= DATE '1995-03-13' AND l_returnflag = 'R'"
_DAY = "n_name = 'CANADA' AND o_orderdate = DATE '1995-02-06' AND l_returnflag = 'R'"
_GROUP7 = "c_custkey, c_name, c_acctbal, n_name, c_address, c_phone, c_comment"
_ORDER = "done, nation_line_no, customer_line_no, orders_line_no, lineitem_line_no"


def _running(where: str) -> str:
    return _JOINED + f"""
SELECT {_GROUP7},
       ROW_NUMBER() OVER w AS update_no,
       SUM(l_extendedprice * (1 - l_discount)) OVER w AS revenue
FROM j WHERE {where}
WINDOW w AS (PARTITION BY {_GROUP7} ORDER BY {_ORDER} ROWS UNBOUNDED PRECEDING)
"""


RETURNED_REVENUE_MUX_SQL = f"""
SELECT c_custkey, c_name, revenue, c_acctbal, n_name, c_address, c_phone, c_comment, update_no
FROM ({_running(_DAY)})
"""

RUNNING_REVENUE_SINCE_MUX_SQL = _running(_SINCE)

STREAM_JOIN_REPLAY_SQL = _JOINED + f"""
SELECT nation_line_no, customer_line_no, orders_line_no, lineitem_line_no, c_custkey, c_name,
       c_address, c_nationkey, c_phone, c_acctbal, c_comment, n_name, o_orderkey,
       l_extendedprice, l_discount
FROM j WHERE {_SINCE}
"""

CURRENT_REVENUE_SINCE_MUX_SQL = _JOINED + f"""
SELECT {_GROUP7}, SUM(l_extendedprice * (1 - l_discount)) AS revenue, COUNT(*) AS updates
FROM j WHERE {_SINCE} GROUP BY {_GROUP7}
"""

CURRENT_REVENUE_BY_NATION_MUX_SQL = _JOINED + f"""
SELECT n_nationkey, first(n_name) AS n_name, SUM(l_extendedprice * (1 - l_discount)) AS revenue,
       COUNT(DISTINCT c_custkey) AS customers, COUNT(*) AS lines
FROM j WHERE {_SINCE} GROUP BY n_nationkey
"""

JOIN_STATE_WAIT_SQL = _JOINED + f"""
SELECT t.table_name, COUNT(*) AS joined_rows,
       MAX(done - CASE t.table_name WHEN 'nation' THEN nation_line_no
                  WHEN 'customer' THEN customer_line_no WHEN 'orders' THEN orders_line_no
                  ELSE lineitem_line_no END) AS max_wait,
       SUM(CASE WHEN done > CASE t.table_name WHEN 'nation' THEN nation_line_no
                  WHEN 'customer' THEN customer_line_no WHEN 'orders' THEN orders_line_no
                  ELSE lineitem_line_no END THEN 1 ELSE 0 END) AS waited_rows
FROM j CROSS JOIN (VALUES ('nation'), ('customer'), ('orders'), ('lineitem')) t(table_name)
WHERE {_SINCE} GROUP BY t.table_name
"""

REPLAY_CUSTOMER_UPSERT_SQL = f"""
WITH {_TYPED}
SELECT c_custkey, arg_max(c_name, line_no) AS c_name, arg_max(c_address, line_no) AS c_address,
       arg_max(c_nationkey, line_no) AS c_nationkey, arg_max(c_phone, line_no) AS c_phone,
       arg_max(c_acctbal, line_no) AS c_acctbal, arg_max(c_mktsegment, line_no) AS c_mktsegment,
       arg_max(c_comment, line_no) AS c_comment, MAX(line_no) AS line_no
FROM c GROUP BY c_custkey
"""

REPLAY_ORDERS_UPSERT_SQL = f"""
WITH {_TYPED}
SELECT o_orderkey, arg_max(o_custkey, line_no) AS o_custkey,
       arg_max(o_orderstatus, line_no) AS o_orderstatus,
       arg_max(o_totalprice, line_no) AS o_totalprice, arg_max(o_orderdate, line_no) AS o_orderdate,
       arg_max(o_orderpriority, line_no) AS o_orderpriority, arg_max(o_clerk, line_no) AS o_clerk,
       arg_max(o_shippriority, line_no) AS o_shippriority, arg_max(o_comment, line_no) AS o_comment,
       MAX(line_no) AS line_no
FROM o GROUP BY o_orderkey
"""

LAND_REPLAY_TABLES_SQL = f"""
WITH {_TYPED}
SELECT 'nation' AS destination, COUNT(*) AS row_count FROM n
UNION ALL SELECT 'customer', COUNT(*) FROM c
UNION ALL SELECT 'orders', COUNT(*) FROM o
UNION ALL SELECT 'lineitem', COUNT(*) FROM l
UNION ALL SELECT 'quarantine', (SELECT COUNT(*) FROM replay_lines)
  - (SELECT COUNT(*) FROM n) - (SELECT COUNT(*) FROM c) - (SELECT COUNT(*) FROM o)
  - (SELECT COUNT(*) FROM l)
"""

REVENUE_AT_REPLAY_PREFIXES_SQL = f"""
WITH {_TYPED}, p AS (SELECT * FROM (VALUES (25), (50), (75), (100)) t(pct))
SELECT p.pct, c_custkey, c_name, c_acctbal, c_phone, n_name,
       SUM(l_extendedprice * (1 - l_discount)) AS revenue, COUNT(*) AS updates
FROM p JOIN n ON n.slice <= p.pct JOIN c ON c.c_nationkey = n.n_nationkey AND c.slice <= p.pct
JOIN o ON o.o_custkey = c.c_custkey AND o.slice <= p.pct
JOIN l ON l.l_orderkey = o.o_orderkey AND l.slice <= p.pct
WHERE {_DAY}
GROUP BY p.pct, c_custkey, c_name, c_acctbal, c_phone, n_name
"""

RETURNED_REVENUE_DAY_STREAM_SQL = RETURNED_REVENUE_DAY_SQL
RETURNED_REVENUE_SINCE_STREAM_SQL = RETURNED_REVENUE_SINCE_SQL

LATEST_ROWS_REVENUE_MUX_SQL = f"""
WITH {_TYPED},
ln AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY n_nationkey ORDER BY line_no DESC) = 1),
lc AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY line_no DESC) = 1),
lo AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY line_no DESC) = 1),
ll AS (SELECT * FROM l QUALIFY row_number() OVER (
         PARTITION BY l_orderkey, l_linenumber ORDER BY line_no DESC) = 1)
SELECT c_custkey, c_name, n_name, SUM(l_extendedprice * (1 - l_discount)) AS revenue, COUNT(*) AS lines
FROM ln JOIN lc ON c_nationkey = n_nationkey JOIN lo ON o_custkey = c_custkey
JOIN ll ON l_orderkey = o_orderkey
WHERE {_SINCE} GROUP BY c_custkey, c_name, n_name
"""
