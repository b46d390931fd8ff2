"""Operators that prepare text corpora for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions and a
thin ``(spark, folder)`` job over a folder of Parquet tables. Nothing outside
this package depends on it.
"""
