"""Reference SQL (DuckDB) for jobs of :mod:`tidemark.plans.messages`."""

TOPIC_SNAPSHOT = """
SELECT topic, partition, key, value, "offset", timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS place FROM messages WHERE key IS NOT NULL)
WHERE place = 1 AND value IS NOT NULL
"""
