"""Composed jobs: each is a function of ``(spark, tables_dir, **parameters)``.

``tables_dir`` is the folder holding the input tables as ``<name>.parquet``.
"""
