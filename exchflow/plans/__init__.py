"""Query plans, one module per feed or warehouse area.

Each public job takes ``(spark, root, ...)`` where ``root`` is the folder that
holds the landing tables as ``<name>.parquet``, and returns a lazy DataFrame.
The ``*_frame`` / plain transforms take DataFrames so files, streams and
tests share the same logic.
"""
