"""tidemark: event-stream analytics on Spark.

Composable DataFrame operators for admissions, device actions, text lines,
rate ticks and broker records.  Every operator takes and returns a
``DataFrame`` and accepts both batch and streaming frames unless its
docstring says otherwise.  ``tidemark.plans`` binds the operators to recorded
tables; ``tidemark.streaming`` runs them as continuous queries with sinks and
checkpoints.
"""

__version__ = "0.1.0"
