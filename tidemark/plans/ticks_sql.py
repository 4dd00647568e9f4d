"""Reference SQL (DuckDB dialect) for the tick jobs."""

RATE_TO_KAFKA = """
SELECT value::VARCHAR AS key,
       '{"timestamp":"' || strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z","value":' || value || '}' AS value
FROM ticks
"""

ALL_TICKS = "SELECT timestamp, value FROM ticks"
