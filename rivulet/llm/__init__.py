"""Preparing text corpora for language-model training.

Each module holds one operator with a DataFrame interface; ``queries`` applies
them to whole landed tables. The rest of the library does not use this package.

Operators read only the columns they are told to and return either those
columns' ids with their results or, where they filter or rewrite documents, the
documents' own columns. A null text counts as an empty one unless an operator's
docstring says otherwise.
"""
