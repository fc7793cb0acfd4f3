"""Operators that prepare a text corpus for training language models.

Each operator is a DataFrame transformation in its own module. `queries` applies them to a directory
of Parquet tables. Nothing else in the library depends on this package.
"""
