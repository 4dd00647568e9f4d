"""Reference SQL (DuckDB dialect) for the text-line jobs."""

from tidemark.plans.admissions_sql import FECHA_US

# Tokens of one line: trailing spaces removed, then split at each space; a
# non-empty line of only spaces has none.
_TOKENS = "(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END)"

_WORDS = f"SELECT received, unnest({_TOKENS}) AS word FROM text_lines WHERE port = 9999"

SOCKET_WORD_COUNT = f"SELECT word, count(*) AS count FROM ({_WORDS}) GROUP BY word"

WORD_COUNT_TOP = f"""
SELECT (row_number() OVER (ORDER BY count DESC, word))::INT AS rank, word, count
FROM ({SOCKET_WORD_COUNT}) ORDER BY count DESC, word LIMIT 50
"""

WORD_COUNT_WINDOWED = f"""
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 60000000) AS window_end, word, count(*) AS count
FROM (SELECT epoch_us(received) // 60000000 * 60000000 AS s, word FROM ({_WORDS}))
GROUP BY s, word
"""


def _field(name: str, json_types: str, cast: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{name}') IN ({json_types}) "
        f"THEN CAST(json_extract{'_string' if cast == 'VARCHAR' else ''}(j, '$.{name}') AS {cast}) END AS {name}"
    )


_STRINGY = "'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN'"

_PARSED = f"""
SELECT {_field('NSS', _STRINGY, 'VARCHAR')}, {_field('Nom', _STRINGY, 'VARCHAR')},
       CASE WHEN json_type(j, '$.DID') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.DID') AS INT) END AS DID,
       {_field('DNom', _STRINGY, 'VARCHAR')}, {_field('Fecha', _STRINGY, 'VARCHAR')}
FROM (SELECT CASE WHEN json_valid(trim(value)) AND json_type(trim(value)) = 'OBJECT' THEN trim(value)::JSON END AS j
      FROM text_lines WHERE port = 5555)
"""

SOCKET_ADMISSION_RECORDS = _PARSED

SOCKET_ADMISSION_DEPARTMENT_COUNTS = f"SELECT DID, count(*) AS count FROM ({_PARSED}) GROUP BY DID"

SOCKET_ADMISSION_SESSIONS = f"""
WITH r AS (SELECT DID, {FECHA_US} AS t FROM ({_PARSED})),
p AS (
  SELECT *, t + 10000000 AS z, max(t + 10000000) OVER (PARTITION BY DID ORDER BY t
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM r WHERE t IS NOT NULL),
s AS (
  SELECT *, sum(CASE WHEN reach IS NOT NULL AND t <= reach THEN 0 ELSE 1 END)
              OVER (PARTITION BY DID ORDER BY t RANGE UNBOUNDED PRECEDING) AS sid
  FROM p)
SELECT make_timestamp(min(t)) AS session_start, make_timestamp(max(z)) AS session_end, DID, count(*) AS count
FROM s GROUP BY DID, sid
"""

SOCKET_ADMISSIONS_TO_FILES = f"""
SELECT * FROM ({_PARSED})
WHERE NSS IS NOT NULL OR Nom IS NOT NULL OR DID IS NOT NULL OR DNom IS NOT NULL OR Fecha IS NOT NULL
"""

WORD_TRENDS = f"""
WITH counts AS (SELECT received::DATE AS day, word, count(*) AS n FROM ({_WORDS}) GROUP BY ALL),
totals AS (SELECT day, sum(n) AS total FROM counts GROUP BY day)
SELECT c.day, c.word, c.n, c.n / t.total, coalesce(b.n, 0) / p.total
FROM counts c JOIN totals t USING (day) LEFT JOIN totals p ON p.day = c.day - 1
LEFT JOIN counts b ON b.day = c.day - 1 AND b.word = c.word
WHERE c.n * 1000 >= t.total
"""
