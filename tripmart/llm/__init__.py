"""Operators that prepare text corpora for training language models.

Each module implements one operator with a generic interface. `queries` applies them to the standard
tables. Nothing else in the library depends on this package.
"""
