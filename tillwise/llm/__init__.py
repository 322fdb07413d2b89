"""Preparation of text corpora for language-model training.

Each module holds one operator (DataFrame in, DataFrame out) and the job that applies it to
a folder's tables.  Operators read only the columns they name; other columns of the input,
whatever they are called, are ignored or passed through as the operator's docstring says.
"""
