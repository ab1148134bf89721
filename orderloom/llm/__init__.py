"""Operators that turn a raw corpus into training data for language models.

Document DataFrames have an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise, operators
add columns to their input, overwriting any with the same name. Nothing else in the library depends on this package.
"""
