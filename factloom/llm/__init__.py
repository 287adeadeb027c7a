"""Operators that prepare a text corpus for language model training.

Each operator takes a DataFrame with `doc_id` and `text` and reads only its documented columns, so other columns can
have any name. Null text is treated as empty. Nothing outside this package depends on it.
"""
