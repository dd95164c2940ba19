"""Operators that prepare a text corpus for training language models.

Each takes DataFrames and returns a DataFrame; ``queries`` applies them to the tables in a data directory.
Documents have an integer ``doc_id`` and a ``text``. The rest of the library does not depend on this package.
"""
