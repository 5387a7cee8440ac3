"""Operators that prepare large text collections for training language models.

Every operator takes and returns DataFrames. Unless its docstring says
otherwise, a document is a row with a ``doc_id`` and a ``text``; a NULL text
counts as empty, other columns are ignored, and an empty table gives an empty
result with the same columns.
"""
