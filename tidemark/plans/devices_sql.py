"""Reference SQL (DuckDB dialect) for the device action jobs."""

# ts as epoch microseconds when it has the device time shape, else null.
TS_US = (
    "(CASE WHEN regexp_full_match(ts, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2}(\\.\\d+)?)?Z?') "
    "THEN epoch_us(try_cast(CASE WHEN length(rtrim(ts, 'Z')) = 16 THEN rtrim(ts, 'Z') || ':00' "
    "ELSE rtrim(ts, 'Z') END AS TIMESTAMP)) END)"
)

_TIMED = f"SELECT *, {TS_US} AS t FROM device_actions"

ACTION_COUNTS = """
SELECT action, count(*) AS count FROM device_actions GROUP BY action
"""

ACTION_WINDOWS = f"""
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end, action,
       count(*) AS count
FROM (SELECT action, t // 600000000 * 600000000 AS s FROM ({_TIMED})) WHERE s IS NOT NULL
GROUP BY s, action
"""

ACTION_SLIDING = f"""
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end, action,
       count(*) AS count
FROM (SELECT action, (t // 300000000 - i) * 300000000 AS s FROM ({_TIMED}), range(2) r(i))
WHERE s IS NOT NULL GROUP BY s, action
"""

_FILES = f"""
o AS (
  SELECT src_file, row_number() OVER (ORDER BY rc, src_file) AS k,
         max(fmax) OVER (ORDER BY rc, src_file ROWS UNBOUNDED PRECEDING) AS upto
  FROM (SELECT src_file, min(received) AS rc, max({TS_US}) AS fmax FROM device_actions GROUP BY src_file)),
c AS (SELECT a.src_file, b.upto - 30000000 AS cutoff FROM o a LEFT JOIN o b ON b.k = a.k - 2)
"""

_FINAL_WM = f"(SELECT max({TS_US}) - 30000000 FROM device_actions)"

ACTION_WINDOWS_WATERMARKED = f"""
WITH {_FILES}
SELECT make_timestamp(t // 600000000 * 600000000) AS window_start,
       make_timestamp(t // 600000000 * 600000000 + 600000000) AS window_end, action, count(*) AS count
FROM ({_TIMED}) r JOIN c USING (src_file)
WHERE t IS NOT NULL AND NOT coalesce((t // 600000000 + 1) * 600000000 <= cutoff, false)
GROUP BY t // 600000000, action
HAVING t // 600000000 * 600000000 + 600000000 <= {_FINAL_WM}
"""


def _sessions(rows: str, extra: str) -> str:
    return f"""
WITH p AS (
  SELECT *, max(z) OVER (PARTITION BY id ORDER BY t, z
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM ({rows})),
s AS (
  SELECT *, sum(CASE WHEN reach IS NOT NULL AND t <= reach THEN 0 ELSE 1 END)
              OVER (PARTITION BY id ORDER BY t, z RANGE UNBOUNDED PRECEDING) AS sid
  FROM p)
SELECT id, make_timestamp(min(t)) AS session_start, make_timestamp(max(z)) AS session_end,
       count(*) AS count{extra}
FROM s GROUP BY id, sid
"""


DEVICE_SESSIONS = _sessions(
    f"SELECT id, action, t, t + 300000000 AS z FROM ({_TIMED}) WHERE t IS NOT NULL AND id IS NOT NULL",
    ", count(*) FILTER (WHERE action = 'open') AS opens, count(*) FILTER (WHERE action = 'close') AS closes",
)

DEVICE_SESSIONS_FINALIZED = f"""
SELECT * FROM ({_sessions(
    f"WITH {_FILES} SELECT id, t, t + 300000000 AS z FROM ({_TIMED}) r JOIN c USING (src_file) "
    "WHERE t IS NOT NULL AND id IS NOT NULL AND NOT coalesce(t + 300000000 <= cutoff, false)", "")})
WHERE epoch_us(session_end) <= {_FINAL_WM}
"""

VALIDATE = f"""
SELECT id, action, ts, src_file,
       CASE WHEN id IS NOT NULL AND action IN ('open', 'close') AND t IS NOT NULL THEN make_timestamp(t) END
         AS event_time,
       CASE WHEN id IS NULL THEN 'missing_id'
            WHEN action IS NULL OR action NOT IN ('open', 'close') THEN 'bad_action'
            WHEN t IS NULL THEN 'bad_time' END AS reason
FROM ({_TIMED})
"""

OPEN_CLOSE_PAIRS = f"""
WITH m AS (SELECT DISTINCT id, action, t FROM ({_TIMED}) WHERE id IS NOT NULL AND t IS NOT NULL),
n AS (SELECT id, action, t, min(t) FILTER (action = 'close') OVER (
        PARTITION BY id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS c FROM m)
SELECT id, make_timestamp(t) AS open_time, make_timestamp(c) AS close_time, (c - t) / 1e6 AS seconds
FROM n WHERE action = 'open'
"""

RETENTION = f"""
WITH used AS (SELECT DISTINCT id, make_timestamp(t)::DATE AS day FROM ({_TIMED}) WHERE t IS NOT NULL AND id IS NOT NULL),
began AS (SELECT id, min(day) AS first_date FROM used GROUP BY id),
cells AS (SELECT first_date, day, count(*) AS active FROM used JOIN began USING (id) GROUP BY ALL)
SELECT first_date, day, (SELECT count(*) FROM began b WHERE b.first_date = c.first_date), active FROM cells c
"""
