"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with ``doc_id bigint`` and ``text string``. Each operator reads only its documented columns,
so other columns can have any name. Nothing else in the library depends on this subpackage.
"""
