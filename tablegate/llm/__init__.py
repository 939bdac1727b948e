"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, operators take *documents*: a DataFrame with a bigint ``doc_id`` and a
string ``text``. Other columns pass through, and output columns overwrite those of the same name.
A *word* is a maximal sequence of non-whitespace characters, where whitespace is the space
character and U+0009 to U+000D.

Nothing else in the library imports this package.
"""
