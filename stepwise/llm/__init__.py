"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; :mod:`stepwise.llm.queries`
applies them to the ``documents``, ``pages``, ``embeddings`` and ``labels``
tables of a folder.
"""
