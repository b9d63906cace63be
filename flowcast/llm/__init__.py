"""Preparing text for language-model training: deduplication, filtering, scoring, extraction and packing.

Each module holds one operator that takes and returns DataFrames, and the job that
applies it to a folder of tables.
"""
