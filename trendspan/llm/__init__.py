"""Operators that prepare text corpora for language-model training.

Every module holds one operator with its general interface and, at its end,
the job that applies it to a data folder's tables.
"""
