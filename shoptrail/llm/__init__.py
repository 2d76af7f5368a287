"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Reporting operators read only those two columns.
Operators that filter or rewrite documents pass all other columns through, regardless of name. All operators process
full texts of any length and return an empty result for an empty corpus.

Nothing else in the library imports this package.
"""
