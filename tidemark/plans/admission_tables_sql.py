"""Reference SQL (DuckDB dialect) for the jobs of
:mod:`tidemark.plans.admission_tables`."""

from tidemark.plans.admissions_sql import FECHA_US

_TIMED = f"(SELECT * FROM (SELECT *, {FECHA_US} AS t FROM admissions) WHERE t IS NOT NULL)"

ARRIVAL_DELAYS = f"""
WITH d AS (SELECT make_timestamp(t)::DATE AS day, epoch_us(received) - t AS d FROM {_TIMED}),
r AS (SELECT day, d, count(*) OVER (PARTITION BY day ORDER BY d) AS upto, count(*) OVER (PARTITION BY day) AS n FROM d)
SELECT day AS event_date, count(*) AS rows, min(d) FILTER (upto * 100 >= n * 50) / 1e6 AS p50_seconds,
       min(d) FILTER (upto * 100 >= n * 95) / 1e6 AS p95_seconds,
       min(d) FILTER (upto * 100 >= n * 99) / 1e6 AS p99_seconds, max(d) / 1e6 AS max_seconds
FROM r GROUP BY day
"""

CLEAN_LOAD = f"""
SELECT a.NSS, a.Nom, a.DID, a.DNom, a.Fecha, d.DNom AS department, d.wing, d.floor,
       make_timestamp(t) AS event_time, make_timestamp(t)::DATE AS event_date, min(a.received) AS first_received
FROM {_TIMED} a JOIN departments d ON a.DID = d.DID
WHERE a.NSS IS NOT NULL AND a.Nom IS NOT NULL AND a.DNom IS NOT NULL
GROUP BY ALL
"""

DEPARTMENT_OCCUPANCY = f"""
SELECT make_timestamp(h) AS hour_start, make_timestamp(h + 3600000000) AS hour_end, wing, floor, count(*) AS count
FROM (SELECT t // 3600000000 * 3600000000 AS h, d.wing, d.floor FROM {_TIMED} a LEFT JOIN departments d ON a.DID = d.DID)
GROUP BY h, wing, floor
"""

PATIENT_LATEST = f"""
SELECT NSS, make_timestamp(t) AS event_time, DID, DNom, Nom FROM {_TIMED} WHERE NSS IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY NSS ORDER BY t DESC, received DESC, DID DESC NULLS LAST,
                           DNom DESC NULLS LAST, Nom DESC NULLS LAST) = 1
"""

SURGE_HOURS = f"""
WITH h AS (SELECT DID, t // 3600000000 AS h, count(*) AS n FROM {_TIMED} GROUP BY ALL),
u AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY DID ORDER BY h RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) / 24 AS usual FROM h)
SELECT DID, make_timestamp(h * 3600000000) AS hour_start, n AS count, usual, CASE WHEN usual > 0 THEN n / usual END AS ratio FROM u
"""

# Every timed row is copied into the 720 windows that hold it.
PEAK_HOURS = f"""
WITH held AS (
  SELECT DID, (t // 5000000 - i) * 5000000 AS s
  FROM (SELECT DID, {FECHA_US} AS t FROM admissions), range(720) r(i) WHERE t IS NOT NULL),
counts AS (SELECT DID, s, count(*) AS n FROM held GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY DID, s // 86400000000 ORDER BY n DESC, s) AS place FROM counts)
SELECT DID, make_timestamp(s)::DATE, make_timestamp(s), n FROM ranked WHERE place = 1
"""

_LOOSE_US = (
    "(CASE WHEN regexp_full_match(Fecha, ' *\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}(:?\\d{2})?) *') "
    "THEN epoch_us(try_strptime(regexp_replace(regexp_replace(trim(Fecha, ' '), 'Z$', '+00'), '(:\\d{2})([+-])', '\\1.0\\2'), '%Y-%m-%dT%H:%M:%S.%f%z')) END)"
)

REPAIR = f"""
WITH failing AS (
  SELECT DISTINCT NSS, Nom, DID, DNom, Fecha FROM admissions
  WHERE NSS IS NULL OR Nom IS NULL OR DID IS NULL OR DNom IS NULL OR Fecha IS NULL
     OR DID NOT IN (SELECT DID FROM departments) OR {FECHA_US} IS NULL),
named AS (SELECT lower(trim(DNom, ' ')) AS name, min(DID) AS by_name FROM departments GROUP BY 1 HAVING count(*) = 1),
found AS (
  SELECT f.*, coalesce(d.DID, by_name) AS new_DID, {_LOOSE_US} AS t
  FROM failing f LEFT JOIN (SELECT DID FROM departments) d ON f.DID = d.DID LEFT JOIN named ON name = lower(trim(f.DNom, ' '))),
judged AS (
  SELECT *, CASE WHEN NSS IS NULL OR Nom IS NULL THEN 'no_patient' WHEN new_DID IS NULL THEN 'no_department' WHEN t IS NULL THEN 'no_time' END AS reason
  FROM found)
SELECT NSS, Nom, DID, DNom, Fecha, CASE WHEN reason IS NULL THEN new_DID END, make_timestamp(CASE WHEN reason IS NULL THEN t END), reason FROM judged
"""
