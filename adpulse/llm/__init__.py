"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and the job that applies it to
the ``documents`` or ``embeddings`` table of a data folder.
"""
