"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames with at least ``doc_id`` and ``text``; other
columns are ignored unless the operator names them.
"""
