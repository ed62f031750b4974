"""Preparation of language-model training data: one module per operation.

Each module works on plain DataFrames; ``jobs`` applies them to a folder of
Parquet tables.
"""
