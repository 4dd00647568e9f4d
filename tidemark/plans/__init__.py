"""Jobs over recorded tables.

Every job is a function ``(spark, folder) -> DataFrame`` where ``folder``
holds one Parquet file per table (``admissions.parquet``, ...).  Aggregating
jobs return the final table a complete-mode stream would hold after all
input, computed as one batch plan over the whole history; watermarked jobs
replay the micro-batch watermark rules file by file (see
:mod:`tidemark.operators.lateness`).  Delivery jobs run a real bounded
stream into their sink and return what the sink holds.
"""
