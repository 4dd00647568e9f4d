"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

# Process everything available now, in as many micro-batches as the source
# options ask for, then stop.
AVAILABLE_NOW = {"availableNow": True}

# Output modes: append emits each final row once; update emits the rows a
# batch changed; complete re-emits the whole result after every batch.
APPEND = "append"
UPDATE = "update"
COMPLETE = "complete"


def drain(query: StreamingQuery, timeout: float | None = None) -> StreamingQuery:
    """Wait for a bounded query to finish, however long it takes; fail if it
    fails.  With ``timeout`` it is stopped after so many seconds, and fails."""
    if timeout is None:
        query.awaitTermination()
        return query
    if not query.awaitTermination(timeout):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout}s")
    return query


def stop_after(query: StreamingQuery, batches: int) -> bool:
    """Stop a query once it has finished so many micro-batches, as a planned
    stop would.  A batch that has begun is cut off; the next run repeats it.
    Returns whether the query was still going."""
    while query.isActive:
        # Progress is also reported while no data comes.
        if len({p.batchId for p in query.recentProgress if p.numInputRows}) >= batches:
            query.stop()
            return True
        query.awaitTermination(0.05)
    drain(query)
    return False


def with_trigger(writer, trigger: dict | None):
    """Apply ``trigger`` keyword arguments to a ``DataStreamWriter``."""
    return writer.trigger(**trigger) if trigger else writer
