"""Reusable DataFrame transforms.

Each operator takes DataFrames and column names and returns a DataFrame, so
they chain with ``DataFrame.transform``.  They avoid collecting data to the
driver and keep per-group state bounded: hot keys are pre-aggregated
map-side before any shuffle.
"""
