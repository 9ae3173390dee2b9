"""Reference SQL for the replay parsing and inspection jobs, over a table
``replay_lines(line_no, line)``. The per-table parsers are spelled out from
the same column layouts the Spark parser uses."""

from rivulet.sources.tables import LAYOUTS, PARENT_LINKS, TABLE_TAGS

SPLIT_LINES_SQL = r"""
SELECT line_no, line, payload, stripped, fields,
       CASE WHEN stripped = '' THEN '' ELSE fields[len(fields)] END AS tag
FROM (
  SELECT line_no, line, payload, stripped, string_split(stripped, '|') AS fields
  FROM (
    SELECT line_no, line, payload, regexp_replace(payload, '\|+$', '') AS stripped
    FROM (
      SELECT line_no, line,
             CASE WHEN starts_with(line, '"') THEN substr(line, 2, length(line) - 2)
                  ELSE line END AS payload
      FROM replay_lines)))
"""

_SQL_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "date": "DATE",
              "string": "VARCHAR"}
_PATTERNS = {"int": "-?[0-9]+", "bigint": "-?[0-9]+",
             "double": r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}"}


def _field_ok(f: str, kind: str) -> str:
    if kind == "string":
        return "TRUE"
    return (f"({f} = '' OR (regexp_full_match({f}, '{_PATTERNS[kind]}') "
            f"AND TRY_CAST({f} AS {_SQL_TYPES[kind]}) IS NOT NULL))")


def _values_ok(tag: str) -> str:
    cols = LAYOUTS[tag]
    checks = [f"fields[{len(cols) + 1}] IN ('25', '50', '75', '100')", "fields[1] <> ''"]
    checks += [_field_ok(f"fields[{i + 1}]", kind) for i, (_, kind) in enumerate(cols)]
    return " AND ".join(checks)


def parse_sql(tag: str) -> str:
    cols = LAYOUTS[tag]
    values = [f"CASE WHEN fields[{i + 1}] = '' THEN NULL ELSE "
              f"TRY_CAST(fields[{i + 1}] AS {_SQL_TYPES[kind]}) END AS {name}"
              for i, (name, kind) in enumerate(cols)]
    return (f"SELECT line_no, CAST(fields[{len(cols) + 1}] AS INTEGER) AS slice, "
            f"{', '.join(values)} FROM ({SPLIT_LINES_SQL}) "
            f"WHERE tag = '{tag}' AND len(fields) = {len(cols) + 2} AND {_values_ok(tag)}")


PARSE_REPLAY_NATION_SQL = parse_sql("nation")
PARSE_REPLAY_CUSTOMER_SQL = parse_sql("customer")
PARSE_REPLAY_ORDERS_SQL = parse_sql("orders")
PARSE_REPLAY_LINEITEM_SQL = parse_sql("lineitem")

_TAG_LIST = ", ".join(f"'{t}'" for t in TABLE_TAGS)
_COUNT_OK = " ".join(f"WHEN tag = '{t}' THEN len(fields) = {len(LAYOUTS[t]) + 2}"
                     for t in TABLE_TAGS)
_VALUES_OK = " ".join(f"WHEN tag = '{t}' THEN {_values_ok(t)}" for t in TABLE_TAGS)

QUARANTINE_REPLAY_LINES_SQL = f"""
SELECT line_no, line, reason FROM (
  SELECT line_no, line,
         CASE WHEN tag NOT IN ({_TAG_LIST}) THEN 'unknown_tag'
              WHEN NOT (CASE {_COUNT_OK} END) THEN 'field_count'
              WHEN NOT (CASE {_VALUES_OK} END) THEN 'bad_value' END AS reason
  FROM ({SPLIT_LINES_SQL}))
WHERE reason IS NOT NULL
"""

DEMUX_REPLAY_SQL = f"""
SELECT line_no, tag AS table_name, payload FROM ({SPLIT_LINES_SQL})
WHERE tag IN ({_TAG_LIST})
"""

REPLAY_UNKNOWN_TAGS_SQL = f"""
SELECT tag, COUNT(*) AS lines, MIN(line_no) AS first_line_no FROM ({SPLIT_LINES_SQL})
WHERE tag NOT IN ({_TAG_LIST}) GROUP BY tag
"""

REPLAY_DUPLICATE_LINES_SQL = """
SELECT line, COUNT(*) AS copies, MIN(line_no) AS first_line_no, MAX(line_no) AS last_line_no
FROM replay_lines GROUP BY line HAVING COUNT(*) >= 2
"""


def _keys_sql() -> str:
    parts = []
    for tag in TABLE_TAGS:
        first = LAYOUTS[tag][0][0]
        parent = PARENT_LINKS.get(tag)
        pk = f"CAST({parent[0]} AS BIGINT)" if parent else "CAST(NULL AS BIGINT)"
        parts.append(f"SELECT line_no, '{tag}' AS table_name, slice, CAST({first} AS BIGINT) "
                     f"AS key, {pk} AS parent_key FROM ({parse_sql(tag)})")
    return " UNION ALL ".join(parts)


VALID_KEYS_SQL = _keys_sql()

REPLAY_SLICE_BALANCE_SQL = f"""
SELECT table_name, slice, lines, distinct_keys,
       SUM(lines) OVER (PARTITION BY table_name ORDER BY slice) AS cumulative
FROM (SELECT table_name, slice, COUNT(*) AS lines, COUNT(DISTINCT key) AS distinct_keys
      FROM ({VALID_KEYS_SQL}) GROUP BY table_name, slice)
"""

_LINKS = " UNION ALL ".join(f"SELECT '{c}' AS child, '{p}' AS parent"
                            for c, (_, p, _) in PARENT_LINKS.items())

REPLAY_ORPHAN_ROWS_SQL = f"""
WITH v AS ({VALID_KEYS_SQL}), links AS ({_LINKS})
SELECT v.line_no, v.table_name, links.parent AS parent_table, v.parent_key AS missing_key
FROM v JOIN links ON v.table_name = links.child
WHERE v.parent_key IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM v p WHERE p.table_name = links.parent AND p.key = v.parent_key)
"""

REPLAY_CHILD_BEFORE_PARENT_SQL = f"""
WITH v AS ({VALID_KEYS_SQL}), links AS ({_LINKS}),
first AS (SELECT table_name, key, MIN(line_no) AS parent_line_no FROM v GROUP BY table_name, key)
SELECT v.line_no, v.table_name, v.parent_key, f.parent_line_no,
       f.parent_line_no - v.line_no AS gap
FROM v JOIN links ON v.table_name = links.child
JOIN first f ON f.table_name = links.parent AND f.key = v.parent_key
WHERE v.line_no < f.parent_line_no
"""

REPLAY_HEAD_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY line_no) - 1 AS BIGINT) AS row_no, line_no, line
FROM replay_lines ORDER BY line_no LIMIT 5
"""

NUMBER_REPLAY_LINES_SQL = """
SELECT line_no, CAST(ROW_NUMBER() OVER (ORDER BY line_no) - 1 AS BIGINT) AS row_no
FROM replay_lines
"""

REPLAY_LINE_AT_SQL = """
SELECT row_no, line_no, line FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY line_no) - 1 AS BIGINT) AS row_no, line_no, line
  FROM replay_lines) WHERE row_no = 75000
"""
