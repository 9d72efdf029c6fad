"""Operators that prepare text corpora for training language models.

Each module holds one operator.  They take and return DataFrames, read whole
texts, and keep every decision on the executors; :mod:`panelcast.llm.queries`
wires them to a folder of Parquet tables.
"""
