"""Reference SQL (DuckDB) for the jobs of :mod:`tidemark.plans.patients`."""

from tidemark.plans.admissions_sql import FECHA_US

SILENT_PATIENTS = f"""
WITH timed AS (SELECT NSS, {FECHA_US} AS t FROM admissions),
seen AS (SELECT DISTINCT NSS, t FROM timed WHERE NSS IS NOT NULL AND t IS NOT NULL),
gaps AS (SELECT *, t + 86400000000 AS due, lead(t) OVER (PARTITION BY NSS ORDER BY t) AS back FROM seen)
SELECT NSS, make_timestamp(t), make_timestamp(due), make_timestamp(back) FROM gaps
WHERE CASE WHEN back IS NULL THEN due <= (SELECT max(t) FROM timed) ELSE back > due END
"""

REGISTRY = """
WITH counted AS (
  SELECT DISTINCT trim(NSS, ' ') AS NSS, nullif(regexp_replace(trim(upper(Nom), ' '), ' +', ' ', 'g'), '') AS name, DID, DNom, Fecha
  FROM admissions WHERE trim(NSS, ' ') <> ''),
names AS (SELECT NSS, name, count(*) AS n FROM counted GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY NSS ORDER BY name IS NULL, n DESC, name) AS place FROM names)
SELECT NSS, max(name) FILTER (place = 1), sum(n)::BIGINT, count(name), coalesce(max(n) FILTER (place = 1 AND name IS NOT NULL), 0)
FROM ranked GROUP BY NSS
"""

# Spans with the exact number of patients.
REACH_BY_PERIOD = f"""
WITH timed AS (SELECT DID, NSS, make_timestamp({FECHA_US})::DATE AS day FROM admissions WHERE {FECHA_US} IS NOT NULL),
days AS (SELECT DISTINCT DID, day FROM timed)
SELECT a.DID, a.day AS first_date, b.day AS last_date, count(DISTINCT NSS) AS patients, count(*) AS n_rows
FROM days a JOIN days b ON a.DID IS NOT DISTINCT FROM b.DID AND b.day BETWEEN a.day AND a.day + 6
JOIN timed t ON t.DID IS NOT DISTINCT FROM a.DID AND t.day BETWEEN a.day AND b.day
GROUP BY ALL
"""
