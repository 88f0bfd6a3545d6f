"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Document operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless stated otherwise:

* null text is treated as empty, and text is never truncated, regardless of length;
* ``doc_id`` is not a unique key: rows with a null or duplicate ID, and exact duplicate rows, are separate documents;
* other columns are never read or overwritten, regardless of their names, and filters pass them through unchanged;
* empty input produces an empty result with the usual schema.
"""
