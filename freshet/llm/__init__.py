"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this package. Each operator takes and returns DataFrames;
``jobs`` applies them to the tables in a data directory.
"""
