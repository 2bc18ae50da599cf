"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; :mod:`marketgraph.llm.jobs`
applies them to the ``documents`` table of a dataset folder. Nothing else in
the library depends on this subpackage.
"""
