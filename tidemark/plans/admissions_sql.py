"""Reference SQL (DuckDB dialect) for the admission jobs that have one exact
answer, over views named after the tables.  Times are computed in epoch
microseconds and turned into timestamps at the end."""

# Fecha as epoch microseconds when it is a strict admission time, else null.
FECHA_US = (
    "(CASE WHEN regexp_full_match(Fecha, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}(Z|[+-]\\d{2}(\\d{2})?)') "
    "THEN epoch_us(try_strptime(regexp_replace(Fecha, 'Z$', '+00'), '%Y-%m-%dT%H:%M:%S.%g%z')) END)"
)

COUNTS_BY_DEPARTMENT = """
SELECT DID, DNom, count(*) AS count FROM admissions GROUP BY DID, DNom
"""

COUNTS_RANKED = """
SELECT DID, count(DID) AS Accumulated FROM admissions GROUP BY DID
"""

TOTAL_COUNT = """
SELECT count(*) AS count FROM admissions
"""

DEPARTMENT_STATS = """
SELECT DID, DNom, count(*) AS countDID, sum(DID)::BIGINT AS sumDID, avg(DID) AS meanDID,
       stddev_samp(DID) AS stddevDID, count(DISTINCT DID) AS distinctDID,
       coalesce(list_sort(list(DID) FILTER (WHERE DID IS NOT NULL)), []::INT[]) AS collect_listDID
FROM admissions GROUP BY DID, DNom
"""

TUMBLING_COUNTS_10S = f"""
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       count(DNom) AS Suma_x_Dpt
FROM (SELECT DNom, {FECHA_US} // 10000000 * 10000000 AS s FROM admissions) WHERE s IS NOT NULL
GROUP BY s
"""

SLIDING_COUNTS_10S = f"""
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       count(DID) AS Suma_x_Dpt
FROM (SELECT DID, ({FECHA_US} // 5000000 - i) * 5000000 AS s FROM admissions, range(2) r(i))
WHERE s IS NOT NULL GROUP BY s
"""

WINDOW_COUNTS_BY_DEPARTMENT = f"""
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end, DID,
       count(*) AS count
FROM (SELECT DID, {FECHA_US} // 600000000 * 600000000 AS s FROM admissions) WHERE s IS NOT NULL
GROUP BY s, DID
"""

SLIDING_COUNTS_BY_DEPARTMENT = f"""
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, DID,
       count(*) AS count
FROM (SELECT DID, ({FECHA_US} // 5000000 - i) * 5000000 AS s FROM admissions, range(2) r(i))
WHERE s IS NOT NULL GROUP BY s, DID
"""


def _sessions(rows: str, key: str, extra: str = "", extra_cols: str = "") -> str:
    """Sessions over ``rows`` (columns t, z = t + gap, the key and extras):
    a row opens a session when it starts after every earlier row's reach."""
    return f"""
WITH p AS (
  SELECT *, max(z) OVER (PARTITION BY {key} ORDER BY t, z
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM ({rows})),
s AS (
  SELECT *, sum(CASE WHEN reach IS NOT NULL AND t <= reach THEN 0 ELSE 1 END)
              OVER (PARTITION BY {key} ORDER BY t, z RANGE UNBOUNDED PRECEDING) AS sid
  FROM p)
SELECT make_timestamp(min(t)) AS session_start, make_timestamp(max(z)) AS session_end,
       {key}, count(*) AS count{extra}
FROM s GROUP BY {key}, sid
"""


_TIMED = f"SELECT *, {FECHA_US} AS t FROM admissions"

DEPARTMENT_SESSIONS = _sessions(
    f"SELECT DID, t, t + 10000000 AS z FROM ({_TIMED}) WHERE t IS NOT NULL", "DID"
)

_GAP_SECONDS = "(CASE NSS WHEN '1009' THEN 10 WHEN '2001' THEN 30 WHEN '5000' THEN 50 ELSE 60 END)"

DEPARTMENT_SESSIONS_DYNAMIC_GAP = _sessions(
    f"SELECT DID, t, t + 1000000 * {_GAP_SECONDS} AS z FROM ({_TIMED}) WHERE t IS NOT NULL", "DID"
)


def _kept(lateness: str, extra_cols: str = "") -> str:
    """Timed admissions the 30-second watermark keeps when files arrive one
    per batch; ``lateness`` is an expression over t (and the row)."""
    return f"""
SELECT r.* FROM (SELECT *, {lateness} AS lt FROM ({_TIMED})) r
JOIN (
  SELECT a.src_file, b.upto - 30000000 AS cutoff
  FROM o a LEFT JOIN o b ON b.k = a.k - 2
) c USING (src_file)
WHERE r.t IS NOT NULL AND NOT coalesce(r.lt <= c.cutoff, false)
"""


_FILES = f"""
o AS (
  SELECT src_file, row_number() OVER (ORDER BY rc, src_file) AS k,
         max(fmax) OVER (ORDER BY rc, src_file ROWS UNBOUNDED PRECEDING) AS upto
  FROM (SELECT src_file, min(received) AS rc, max({FECHA_US}) AS fmax FROM admissions GROUP BY src_file))
"""

_FINAL_WM = f"(SELECT max({FECHA_US}) - 30000000 FROM admissions)"

SESSIONS_WATERMARKED = f"WITH {_FILES}, kept AS ({_kept('t + 10000000')})" + _sessions(
    "SELECT DID, t, t + 10000000 AS z FROM kept", "DID"
).replace("WITH p AS", ", p AS", 1)

SESSIONS_FINALIZED = f"SELECT * FROM ({SESSIONS_WATERMARKED}) WHERE epoch_us(session_end) <= {_FINAL_WM}"

DYNAMIC_SESSIONS_WATERMARKED = f"WITH {_FILES}, kept AS ({_kept('t + 1000000 * ' + _GAP_SECONDS)})" + _sessions(
    f"SELECT DID, t, t + 1000000 * {_GAP_SECONDS} AS z FROM kept", "DID"
).replace("WITH p AS", ", p AS", 1)

LATE_ROWS = f"""
WITH {_FILES},
c AS (SELECT a.src_file, b.upto - 30000000 AS cutoff FROM o a LEFT JOIN o b ON b.k = a.k - 2)
SELECT src_file, min(received) AS received,
       count(*) FILTER (WHERE t + 10000000 <= cutoff) AS late, count(*) AS rows
FROM ({_TIMED}) r JOIN c USING (src_file)
WHERE t IS NOT NULL
GROUP BY src_file
HAVING count(*) FILTER (WHERE t + 10000000 <= cutoff) > 0
"""

_WINDOW_END_10S = "((t // 10000000 + 1) * 10000000)"

WINDOW_COUNTS_APPEND = f"""
WITH {_FILES}, kept AS ({_kept(_WINDOW_END_10S)})
SELECT make_timestamp(t // 10000000 * 10000000) AS window_start,
       make_timestamp(t // 10000000 * 10000000 + 10000000) AS window_end, count(*) AS count
FROM kept GROUP BY t // 10000000
HAVING t // 10000000 * 10000000 + 10000000 <= {_FINAL_WM}
"""

WINDOW_COUNTS_UPSERT = f"""
WITH {_FILES}, kept AS ({_kept(_WINDOW_END_10S)})
SELECT make_timestamp(t // 10000000 * 10000000) AS window_start,
       make_timestamp(t // 10000000 * 10000000 + 10000000) AS window_end, DID, count(*) AS count
FROM kept GROUP BY t // 10000000, DID
"""

DEPARTMENT_PATIENTS = """
SELECT DID, coalesce(list_sort(list(NSS) FILTER (WHERE NSS IS NOT NULL)), []::VARCHAR[]) AS patients,
       count(*) AS count
FROM admissions GROUP BY DID
"""

TOP_PATIENTS = """
SELECT (row_number() OVER (ORDER BY count DESC, NSS))::INT AS rank, NSS, count
FROM (SELECT NSS, count(*) AS count FROM admissions WHERE NSS IS NOT NULL GROUP BY NSS)
ORDER BY count DESC, NSS LIMIT 10
"""

PATIENT_SESSIONS = f"""
WITH p AS (
  SELECT *, max(z) OVER (PARTITION BY NSS ORDER BY t, z
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM (SELECT NSS, DID, t, t + 1800000000 AS z FROM ({_TIMED}) WHERE t IS NOT NULL)),
s AS (
  SELECT *, sum(CASE WHEN reach IS NOT NULL AND t <= reach THEN 0 ELSE 1 END)
              OVER (PARTITION BY NSS ORDER BY t, z RANGE UNBOUNDED PRECEDING) AS sid
  FROM p)
SELECT NSS, make_timestamp(min(t)) AS session_start, make_timestamp(max(z)) AS session_end,
       count(*) AS count, count(DISTINCT DID) AS departments
FROM s GROUP BY NSS, sid
"""

SESSION_STATS = f"""
SELECT DID, count(*) AS sessions, sum(count)::BIGINT AS rows, avg(count) AS mean_rows,
       max(count) AS max_rows,
       avg((epoch_us(session_end) - epoch_us(session_start)) / 1000000.0) AS mean_seconds,
       stddev_samp(count) AS stddev_rows
FROM ({DEPARTMENT_SESSIONS}) GROUP BY DID
"""

DEPARTMENT_MISMATCH = """
SELECT a.DID, a.DNom, d.DNom AS canonical, count(*) AS count
FROM admissions a LEFT JOIN departments d ON a.DID = d.DID
WHERE NOT coalesce(a.DNom = d.DNom, false)
GROUP BY a.DID, a.DNom, d.DNom
"""

ADMISSION_ROWS = "SELECT NSS, Nom, DID, DNom, Fecha, src_file FROM admissions"

LIVE_TABLE_SQL = "SELECT DID, count(*) AS n FROM admissions GROUP BY DID"

VALIDATE_QUARANTINE = f"""
SELECT NSS, Nom, DID, DNom, Fecha, src_file,
       CASE WHEN reason IS NULL THEN make_timestamp(t) END AS event_time, reason
FROM (
  SELECT a.*, {FECHA_US} AS t,
         CASE WHEN NSS IS NULL OR Nom IS NULL OR DID IS NULL OR DNom IS NULL OR Fecha IS NULL THEN 'missing_field'
              WHEN DID NOT IN (SELECT DID FROM departments) THEN 'unknown_department'
              WHEN {FECHA_US} IS NULL THEN 'bad_time' END AS reason
  FROM admissions a)
"""

# Newest files first, five per micro-batch: batch b is cut off at the latest
# event time through batch b - 2.
_NEWEST_FILES = f"""
o AS (
  SELECT src_file, row_number() OVER (ORDER BY rc DESC, src_file DESC) AS k,
         max(fmax) OVER (ORDER BY rc DESC, src_file DESC ROWS UNBOUNDED PRECEDING) AS upto
  FROM (SELECT src_file, min(received) AS rc, max({FECHA_US}) AS fmax FROM admissions GROUP BY src_file))
"""

LATEST_FIRST_SESSIONS = f"""
WITH {_NEWEST_FILES},
kept AS (
  SELECT r.* FROM (SELECT *, t + 10000000 AS lt FROM ({_TIMED})) r
  JOIN (SELECT a.src_file, b.upto - 30000000 AS cutoff
        FROM o a LEFT JOIN o b ON b.k = ((a.k - 1) // 5 + 1 - 2) * 5) c USING (src_file)
  WHERE r.t IS NOT NULL AND NOT coalesce(r.lt <= c.cutoff, false))
""" + _sessions("SELECT DID, t, t + 10000000 AS z FROM kept", "DID").replace("WITH p AS", ", p AS", 1)
