"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` follows the layout described in ``sources.dataset`` and is never modified. A query that wraps a
job runs it in a new scratch directory under ``spark.checkpoint.dir`` and returns the output written there.
"""
