"""Operators that prepare text corpora for language-model training.

Each module holds one operator of DataFrames, and ``jobs`` applies the operators to a folder
of corpus tables. Nothing outside this package imports it.
"""
