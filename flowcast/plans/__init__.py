"""Whole jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding ``<table>.parquet`` for every input table.
"""
