"""Reference SQL for the payment matching and routing jobs, written with
window functions over the whole of each key (fine for checking small
tables; the jobs themselves scan in bounded chunks)."""

from rivulet.plans.replay_sql import parse_sql

_TYPED = f"n AS ({parse_sql('nation')}), c AS ({parse_sql('customer')})"

_UNION = """
SELECT order_ref AS k, seq, 'left' AS side, order_ref, source, CAST(NULL AS VARCHAR) AS status,
       amount FROM app_payments WHERE order_ref IS NOT NULL
UNION ALL
SELECT order_ref, seq, 'right', order_ref, source, status, amount
FROM partner_payments WHERE order_ref IS NOT NULL
"""

_L = "'(' || coalesce(l_ref, 'null') || ',' || coalesce(l_src, 'null') || ',' || coalesce(CAST(l_amt AS VARCHAR), 'null') || ')'"
_R = ("'(' || coalesce(r_ref, 'null') || ',' || coalesce(r_src, 'null') || ',' || "
      "coalesce(r_status, 'null') || ',' || coalesce(CAST(r_amt AS VARCHAR), 'null') || ')'")

_RUNS = f"""
WITH u AS ({_UNION}),
a AS (SELECT *, LAG(side) OVER w AS prev_side, LAG(seq) OVER w AS prev_seq,
             LAG(order_ref) OVER w AS p_ref, LAG(source) OVER w AS p_src,
             LAG(status) OVER w AS p_status, LAG(amount) OVER w AS p_amt,
             ROW_NUMBER() OVER w AS i
      FROM u WINDOW w AS (PARTITION BY k ORDER BY seq)),
b AS (SELECT *, MAX(CASE WHEN prev_side IS NULL OR prev_side = side THEN i END)
                  OVER (PARTITION BY k ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run_start
      FROM a),
pairs AS (
  SELECT k,
    CASE WHEN side = 'left' THEN seq ELSE prev_seq END AS left_seq,
    CASE WHEN side = 'left' THEN prev_seq ELSE seq END AS right_seq,
    CASE WHEN side = 'left' THEN order_ref ELSE p_ref END AS l_ref,
    CASE WHEN side = 'left' THEN source ELSE p_src END AS l_src,
    CASE WHEN side = 'left' THEN amount ELSE p_amt END AS l_amt,
    CASE WHEN side = 'left' THEN p_ref ELSE order_ref END AS r_ref,
    CASE WHEN side = 'left' THEN p_src ELSE source END AS r_src,
    CASE WHEN side = 'left' THEN p_status ELSE status END AS r_status,
    CASE WHEN side = 'left' THEN p_amt ELSE amount END AS r_amt,
    side AS trigger_side
  FROM b WHERE (i - run_start) % 2 = 1)
"""

_MATCH_SELECT = f"""
SELECT k AS order_ref, left_seq, right_seq, l_amt AS left_amount, r_amt AS right_amount,
       r_status AS status, trigger_side,
       CASE WHEN trigger_side = 'left' THEN 'matched' || {_L} || {_R}
            ELSE 'process element2 matched' || {_L} || ' ' || {_R} END AS message
FROM pairs
"""

PAYMENT_MATCH_ONCE_SQL = _RUNS + _MATCH_SELECT

PAYMENT_UNMATCHED_ONCE_SQL = _RUNS + """
, taken AS (SELECT left_seq AS seq FROM pairs UNION ALL SELECT right_seq FROM pairs)
SELECT side, seq, order_ref, amount,
       CASE WHEN seq < last_seq THEN 'replaced' ELSE 'waiting' END AS outcome
FROM (SELECT *, MAX(seq) OVER (PARTITION BY k) AS last_seq FROM u) x
WHERE seq NOT IN (SELECT seq FROM taken)
"""

PAYMENT_VALUE_MISMATCH_SQL = _RUNS + """
SELECT k AS order_ref, left_seq, right_seq, l_amt AS left_amount, r_amt AS right_amount,
       r_status AS status,
       CASE WHEN l_amt IS DISTINCT FROM r_amt AND r_status IS DISTINCT FROM 'success' THEN 'both'
            WHEN l_amt IS DISTINCT FROM r_amt THEN 'amount' ELSE 'status' END AS problem
FROM pairs
WHERE l_amt IS DISTINCT FROM r_amt OR r_status IS DISTINCT FROM 'success'
"""

PAYMENT_MATCH_LATEST_SQL = f"""
WITH u AS ({_UNION}),
kept AS (SELECT k, arg_min(side, seq) AS kept_side FROM u GROUP BY k),
o AS (SELECT u.* FROM u JOIN kept USING (k) WHERE u.side <> kept.kept_side),
s AS (SELECT u.* FROM u JOIN kept USING (k) WHERE u.side = kept.kept_side),
m AS (SELECT o.*, (SELECT MAX(s.seq) FROM s WHERE s.k = o.k AND s.seq < o.seq) AS partner
      FROM o),
pairs AS (
  SELECT m.k,
    CASE WHEN m.side = 'left' THEN m.seq ELSE p.seq END AS left_seq,
    CASE WHEN m.side = 'left' THEN p.seq ELSE m.seq END AS right_seq,
    CASE WHEN m.side = 'left' THEN m.order_ref ELSE p.order_ref END AS l_ref,
    CASE WHEN m.side = 'left' THEN m.source ELSE p.source END AS l_src,
    CASE WHEN m.side = 'left' THEN m.amount ELSE p.amount END AS l_amt,
    CASE WHEN m.side = 'left' THEN p.order_ref ELSE m.order_ref END AS r_ref,
    CASE WHEN m.side = 'left' THEN p.source ELSE m.source END AS r_src,
    CASE WHEN m.side = 'left' THEN p.status ELSE m.status END AS r_status,
    CASE WHEN m.side = 'left' THEN p.amount ELSE m.amount END AS r_amt,
    m.side AS trigger_side
  FROM m JOIN s p ON p.seq = m.partner)
""" + _MATCH_SELECT

PAYMENT_MATCH_ALL_PAIRS_SQL = f"""
WITH pairs AS (
  SELECT a.order_ref AS k, a.seq AS left_seq, p.seq AS right_seq,
         a.order_ref AS l_ref, a.source AS l_src, a.amount AS l_amt,
         p.order_ref AS r_ref, p.source AS r_src, p.status AS r_status, p.amount AS r_amt,
         CASE WHEN a.seq > p.seq THEN 'left' ELSE 'right' END AS trigger_side
  FROM app_payments a JOIN partner_payments p ON a.order_ref = p.order_ref)
SELECT k AS order_ref, left_seq, right_seq, l_amt AS left_amount, r_amt AS right_amount,
       r_status AS status, trigger_side,
       CASE WHEN trigger_side = 'left' THEN 'app matched third party' || {_L} || {_R}
            ELSE '2app matched third party' || {_L} || {_R} END AS message
FROM pairs
"""

ROUTE_SPLIT_SQL = """
SELECT route AS branch, seq, a, b FROM route_rows WHERE route IN (0, 1)
"""

ROUTE_UNROUTED_SQL = """
SELECT route, COUNT(*) AS row_count, MIN(seq) AS first_seq FROM route_rows
WHERE route IS NULL OR route NOT IN (0, 1) GROUP BY route
"""

NATION_CUSTOMER_MATCH_LATEST_SQL = f"""
WITH {_TYPED},
u AS (SELECT n_nationkey AS k, line_no, 'left' AS side FROM n WHERE n_nationkey IS NOT NULL
      UNION ALL
      SELECT c_nationkey, line_no, 'right' FROM c WHERE c_nationkey IS NOT NULL),
kept AS (SELECT k, arg_min(side, line_no) AS kept_side FROM u GROUP BY k),
m AS (SELECT u.*, (SELECT MAX(s.line_no) FROM u s JOIN kept ks ON ks.k = s.k
                   WHERE s.k = u.k AND s.side = ks.kept_side AND s.line_no < u.line_no) AS partner
      FROM u JOIN kept USING (k) WHERE u.side <> kept.kept_side),
p AS (SELECT CASE WHEN side = 'left' THEN line_no ELSE partner END AS nation_line_no,
             CASE WHEN side = 'left' THEN partner ELSE line_no END AS customer_line_no,
             side AS trigger_side
      FROM m WHERE partner IS NOT NULL)
SELECT n.n_nationkey, n.n_name, c.c_custkey, c.c_name, c.c_acctbal, p.nation_line_no,
       p.customer_line_no, p.trigger_side
FROM p JOIN n ON n.line_no = p.nation_line_no JOIN c ON c.line_no = p.customer_line_no
"""
