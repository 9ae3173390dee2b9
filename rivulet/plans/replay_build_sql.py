"""Reference SQL for slicing, serialising and quality checks of the source
tables (``src_nation``, ``src_customer``, ``src_orders``, ``src_lineitem``)."""

from rivulet.sources.tables import LAYOUTS, SLICE_ORDER, SOURCE_TABLES


def _sliced(tag: str) -> str:
    order = ", ".join(SLICE_ORDER[tag])
    return f"""
SELECT *, CAST(25 * (1 + CASE WHEN rn < r * (q + 1) THEN rn // (q + 1)
                              ELSE r + (rn - r * (q + 1)) // q END) AS INTEGER) AS slice
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY {order}) - 1 AS rn, n // 4 AS q, n % 4 AS r
      FROM (SELECT *, COUNT(*) OVER () AS n FROM {SOURCE_TABLES[tag]}))
"""


def _line_number(tag: str) -> str:
    return "l_linenumber" if tag == "lineitem" else "CAST(NULL AS INTEGER)"


SLICE_SOURCE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{tag}' AS table_name, CAST({LAYOUTS[tag][0][0]} AS BIGINT) AS first_key, "
    f"{_line_number(tag)} AS line_number, slice, COUNT(*) AS copies FROM ({_sliced(tag)}) "
    f"GROUP BY ALL" for tag in LAYOUTS)

PREFIX_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{tag}' AS table_name, p.pct, COUNT(*) AS row_count FROM ({_sliced(tag)}) s "
    f"JOIN (VALUES (25), (50), (75), (100)) p(pct) ON s.slice <= p.pct GROUP BY p.pct"
    for tag in LAYOUTS)


def _first_bad(tag: str) -> str:
    cases = " ".join(f"WHEN regexp_matches({c}, '[|\\n\\r]') THEN '{c}'"
                     for c, k in LAYOUTS[tag] if k == "string")
    return f"CASE {cases} END"


SERIALIZE_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT '{tag}' AS table_name, CAST({LAYOUTS[tag][0][0]} AS BIGINT) AS first_key, "
    f"{_line_number(tag)} AS line_number, column_name, COUNT(*) AS copies FROM "
    f"(SELECT *, {_first_bad(tag)} AS column_name FROM {SOURCE_TABLES[tag]}) "
    f"WHERE column_name IS NOT NULL GROUP BY ALL" for tag in LAYOUTS)

SOURCE_ORPHAN_KEYS_SQL = """
SELECT 'customer' AS table_name, CAST(c_nationkey AS BIGINT) AS missing_key, COUNT(*) AS row_count
FROM src_customer WHERE c_nationkey IS NULL
   OR c_nationkey NOT IN (SELECT n_nationkey FROM src_nation) GROUP BY c_nationkey
UNION ALL
SELECT 'orders', o_custkey, COUNT(*) FROM src_orders WHERE o_custkey IS NULL
   OR o_custkey NOT IN (SELECT c_custkey FROM src_customer) GROUP BY o_custkey
UNION ALL
SELECT 'lineitem', l_orderkey, COUNT(*) FROM src_lineitem WHERE l_orderkey IS NULL
   OR l_orderkey NOT IN (SELECT o_orderkey FROM src_orders) GROUP BY l_orderkey
"""

SOURCE_DUPLICATE_ROWS_SQL = """
SELECT 'customer' AS table_name, c_custkey AS first_key, CAST(NULL AS INTEGER) AS line_number,
       COUNT(*) AS copies, COUNT(DISTINCT src_customer) AS variants
FROM src_customer GROUP BY c_custkey HAVING COUNT(*) >= 2
UNION ALL
SELECT 'orders', o_orderkey, NULL, COUNT(*), COUNT(DISTINCT src_orders)
FROM src_orders GROUP BY o_orderkey HAVING COUNT(*) >= 2
UNION ALL
SELECT 'lineitem', l_orderkey, l_linenumber, COUNT(*), COUNT(DISTINCT src_lineitem)
FROM src_lineitem GROUP BY l_orderkey, l_linenumber HAVING COUNT(*) >= 2
"""

REVENUE_AT_PREFIXES_SQL = f"""
WITH n AS ({_sliced('nation')}), c AS ({_sliced('customer')}), o AS ({_sliced('orders')}),
l AS ({_sliced('lineitem')}), p AS (SELECT * FROM (VALUES (25), (50), (75), (100)) t(pct))
SELECT p.pct, c_custkey, c_name, c_acctbal, c_phone, n_name,
       SUM(l_extendedprice * (1 - l_discount)) AS revenue
FROM p JOIN n ON n.slice <= p.pct JOIN c ON c.c_nationkey = n.n_nationkey AND c.slice <= p.pct
JOIN o ON o.o_custkey = c.c_custkey AND o.slice <= p.pct
JOIN l ON l.l_orderkey = o.o_orderkey AND l.slice <= p.pct
WHERE n_name = 'CANADA' AND o_orderdate = DATE '1995-02-06' AND l_returnflag = 'R'
GROUP BY p.pct, c_custkey, c_name, c_acctbal, c_phone, n_name
"""

COMPOSITE_KEY_COLLISIONS_SQL = """
WITH g AS (
  SELECT DISTINCT c_custkey, c_name, c_acctbal, c_phone, n_name, c_address, c_comment
  FROM src_customer c JOIN src_nation n ON c.c_nationkey = n.n_nationkey)
SELECT coalesce(CAST(c_custkey AS VARCHAR), 'null') || coalesce(c_name, 'null')
       || coalesce(CAST(c_acctbal AS VARCHAR), 'null') || coalesce(c_phone, 'null')
       || coalesce(n_name, 'null') || coalesce(c_address, 'null') || coalesce(c_comment, 'null')
       AS composite_key,
       COUNT(*) AS group_count, MIN(c_custkey) AS min_custkey, MAX(c_custkey) AS max_custkey
FROM g GROUP BY composite_key HAVING COUNT(*) >= 2
"""


def _roundtrip_sql(tag: str) -> str:
    from rivulet.plans.replay_sql import parse_sql
    cols = LAYOUTS[tag]
    text = []
    for name, kind in cols:
        v = f"strftime({name}, '%Y-%m-%d')" if kind == "date" else f"CAST({name} AS VARCHAR)"
        text.append(f"coalesce({v}, '')")
    payload = " || '|' || ".join(text) + f" || '|25|{tag}'"
    same = " AND ".join(f"d.{n} IS NOT DISTINCT FROM p.{n}" for n, _ in cols)
    names = ", ".join(n for n, _ in cols)
    line_number = "d.l_linenumber" if tag == "lineitem" else "CAST(NULL AS INTEGER)"
    return f"""
WITH d AS (
  SELECT *, ROW_NUMBER() OVER () AS rid, ({_first_bad(tag)}) IS NOT NULL AS bad,
         CASE WHEN strpos({payload}, ',') > 0
              THEN '"' || replace({payload}, '"', '""') || '"' ELSE {payload} END AS line
  FROM (SELECT {names}, COUNT(*) AS copies FROM {SOURCE_TABLES[tag]} GROUP BY ALL)),
replay_lines AS (SELECT rid AS line_no, line FROM d WHERE NOT bad),
p AS ({parse_sql(tag)})
SELECT '{tag}' AS table_name, CAST(d.{cols[0][0]} AS BIGINT) AS first_key,
       {line_number} AS line_number, d.copies,
       CASE WHEN d.bad THEN 'rejected' ELSE 'changed' END AS reason
FROM d LEFT JOIN p ON p.line_no = d.rid
WHERE d.bad OR p.line_no IS NULL OR NOT ({same})
"""


REPLAY_ROUNDTRIP_DIFF_SQL = " UNION ALL ".join(f"SELECT * FROM ({_roundtrip_sql(tag)})"
                                               for tag in LAYOUTS)


def _lines_sql(tag: str) -> str:
    cols = LAYOUTS[tag]
    text = []
    for name, kind in cols:
        v = f"strftime({name}, '%Y-%m-%d')" if kind == "date" else f"CAST({name} AS VARCHAR)"
        text.append(f"coalesce({v}, '')")
    payload = " || '|' || ".join(text) + f" || '|' || CAST(slice AS VARCHAR) || '|{tag}'"
    return f"""
SELECT '{tag}' AS table_name, slice,
       CASE WHEN strpos({payload}, ',') > 0
            THEN '"' || replace({payload}, '"', '""') || '"' ELSE {payload} END AS line
FROM ({_sliced(tag)}) WHERE ({_first_bad(tag)}) IS NULL
"""


# The replay lines as a multiset; their order within a slice is a seeded
# shuffle and is not stated here.
BUILD_REPLAY_LINES_SQL = " UNION ALL ".join(_lines_sql(tag) for tag in LAYOUTS)
