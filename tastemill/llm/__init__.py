"""Operators that prepare a text corpus for training language models.

Each module implements one operator as DataFrame transformations. Operators ignore input columns
they do not reference. When input columns are passed through, a result column overwrites any input
column with the same name. Nothing else in the library depends on this package.
"""
