"""Reference SQL (DuckDB) for the jobs of :mod:`tidemark.plans.feeds`."""

DELIVERY_LEDGER = """
WITH held AS (
  SELECT received, src_file, {'a': NSS, 'b': Nom, 'c': DID, 'd': DNom, 'e': Fecha} AS admission, count(*) AS n
  FROM admissions GROUP BY ALL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY admission ORDER BY received, src_file) = 1 AS is_new FROM held),
files AS (
  SELECT received, src_file, sum(n)::BIGINT AS n_rows, count(*) FILTER (is_new) AS new_admissions, count(*) FILTER (NOT is_new) AS known
  FROM placed GROUP BY ALL)
SELECT received, src_file, row_number() OVER line, n_rows, new_admissions, known, sum(new_admissions) OVER line ::BIGINT
FROM files WINDOW line AS (ORDER BY received, src_file)
"""
