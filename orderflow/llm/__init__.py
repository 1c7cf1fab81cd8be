"""Preparation of text corpora for training language models.

Operators take and return DataFrames; :mod:`orderflow.llm.jobs` runs them over
a folder of Parquet tables. Nothing else in the library depends on this package.
"""
