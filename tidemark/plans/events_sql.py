"""Reference SQL (DuckDB dialect) for the event-table jobs."""

TYPE_WINDOWS = """
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end, event_type,
       count(*) AS count, sum(value) AS value_sum
FROM (SELECT event_type, value, epoch_us(ts) // 600000000 * 600000000 AS s FROM events WHERE ts IS NOT NULL)
GROUP BY s, event_type
"""

TYPE_SESSIONS = """
WITH p AS (
  SELECT *, max(z) OVER (PARTITION BY event_type ORDER BY t, z
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM (SELECT event_type, value, epoch_us(ts) AS t, epoch_us(ts) + 900000000 AS z FROM events WHERE ts IS NOT NULL)),
s AS (
  SELECT *, sum(CASE WHEN reach IS NOT NULL AND t <= reach THEN 0 ELSE 1 END)
              OVER (PARTITION BY event_type ORDER BY t, z RANGE UNBOUNDED PRECEDING) AS sid
  FROM p)
SELECT event_type, make_timestamp(min(t)) AS session_start, make_timestamp(max(z)) AS session_end,
       count(*) AS count, sum(value) AS value_sum
FROM s GROUP BY event_type, sid
"""
